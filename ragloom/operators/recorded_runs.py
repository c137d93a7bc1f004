"""Score and compare evaluation runs that were recorded as traces tagged with a ``run_id``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators import judging
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.numbering import number_rows
from ragloom.operators.scoring import (
    RetrievalGroundedness,
    RetrievalRelevance,
    to_feedback,
)
from ragloom.operators.spans import RETRIEVER, TOOL
from ragloom.operators.tool_usage import compute_usage_verdicts
from ragloom.operators.traces import tag
from ragloom.sources.scratch import materialize

TOOL_USAGE = "tool_usage"


def run_feedback(
    raw_traces: DataFrame,
    spans: DataFrame,
    relevance: RetrievalRelevance = RetrievalRelevance(),
    groundedness: RetrievalGroundedness = RetrievalGroundedness(),
) -> DataFrame:
    """Return relevance, groundedness and tool usage feedback for every trace in a run, with its id as ``record_id``.

    Spans are filtered to the runs' traces first, so that no other traffic is parsed or sent to a judge.
    """
    run_traces = raw_traces.filter(tag("run_id").isNotNull())
    trace_keys = run_traces.select(
        F.col("request_id").alias("trace_id"), tag("run_id").alias("run_id")
    ).distinct()
    run_spans = skew_safe_join(
        spans.filter(F.col("span_type").isin(RETRIEVER, TOOL)),
        trace_keys,
        "trace_id",
        "left_semi",
    )
    run_spans = materialize(run_spans)

    relevance_by_trace = judging.judge_span_relevance(
        run_spans, relevance.judge
    ).groupBy("trace_id")
    groundedness_scores = judging.judge_trace_groundedness(
        run_traces, run_spans, groundedness.judge
    )
    scores = {
        relevance.name: relevance_by_trace.agg(
            F.avg("relevance").alias("score"), F.max("error").alias("error")
        ),
        groundedness.name: groundedness_scores.withColumnRenamed("grounded", "score"),
        TOOL_USAGE: compute_usage_verdicts(run_traces, run_spans).withColumnRenamed(
            "passed", "score"
        ),
    }
    feedback_dfs = [
        to_feedback(df.withColumnRenamed("trace_id", "record_id"), name)
        for name, df in scores.items()
    ]
    expected_keys = trace_keys.select(
        "run_id",
        F.col("trace_id").alias("record_id"),
        F.explode(F.lit(list(scores))).alias("scorer"),
    )
    return expected_keys.join(
        reduce(DataFrame.unionByName, feedback_dfs), ["record_id", "scorer"], "left"
    )


def compare_runs(
    raw_traces: DataFrame,
    spans: DataFrame,
    judge: judging.RelevanceJudge = judging.shares_query_words,
) -> DataFrame:
    """Count the records whose retrieval improved, regressed or tied between consecutive runs, ordered by ``run_id``.

    The first run has no baseline and is omitted. A record's score is its precision (relevant results over all
    results). Scores are compared as exact fractions.
    """
    tags = [tag(name).alias(name) for name in ("run_id", "record_id")]
    trace_keys = (
        raw_traces.select(F.col("request_id").alias("trace_id"), *tags)
        .dropna()
        .distinct()
    )
    judged_spans = judging.judge_span_relevance(
        skew_safe_join(spans, trace_keys, "trace_id", "left_semi"), judge
    )
    totals = [
        F.sum(name).cast("decimal(19,0)").alias(name)
        for name in ("n_relevant", "n_results")
    ]
    per_trace = judged_spans.groupBy("trace_id").agg(*totals)
    scores = materialize(
        trace_keys.join(per_trace, "trace_id", "left")
        .groupBy("run_id", "record_id")
        .agg(*totals)
    )

    runs = number_rows(scores.select("run_id").distinct(), ["run_id"], "place")
    previous_runs = runs.select(
        F.col("run_id").alias("previous_run_id"), (F.col("place") + 1).alias("place")
    )
    run_pairs = runs.join(previous_runs, "place").drop("place")

    score = F.when(F.col("n_results") > 0, F.struct("n_relevant", "n_results"))
    current_scores = skew_safe_join(
        scores.select("run_id", "record_id", score.alias("after")), run_pairs, "run_id"
    )
    previous_scores = scores.select(
        F.col("run_id").alias("previous_run_id"), "record_id", score.alias("before")
    )
    before, after = F.col("before"), F.col("after")
    scaled_delta = (
        after.n_relevant * before.n_results - before.n_relevant * after.n_results
    )
    mean_columns = {"mean_before": before, "mean_after": after}
    return (
        current_scores.join(previous_scores, ["previous_run_id", "record_id"], "left")
        .groupBy("run_id", "previous_run_id")
        .agg(
            F.count(scaled_delta).alias("n_paired"),
            F.count_if(scaled_delta > 0).alias("n_better"),
            F.count_if(scaled_delta < 0).alias("n_worse"),
            F.count_if(scaled_delta == 0).alias("n_same"),
            *[
                F.avg(
                    F.when(
                        scaled_delta.isNotNull(),
                        counts.n_relevant.cast("double") / counts.n_results,
                    )
                ).alias(name)
                for name, counts in mean_columns.items()
            ],
        )
    )
