"""Operators for the golden set: the questions and expected answers used to evaluate the assistant.

The record schema is ``inputs struct<question>, expectations struct<expected_response>``. Questions are always
matched exactly, including case and whitespace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.joins import skew_safe_join
from ragloom.operators.numbering import get_top_rows
from ragloom.operators.reviews import with_pending_counts

OUTCOME_COLUMNS = "trace_id string, approval_count bigint, expected_response string, outcome string, n_inserted bigint"


def to_golden_records(
    df: DataFrame, question: str = "question", answer: str = "expected_response"
) -> DataFrame:
    """Nest the question and answer columns into the golden record schema. Other columns pass through."""
    nested_columns = {
        "inputs": F.struct(F.col(question).alias("question")),
        "expectations": F.struct(F.col(answer).alias("expected_response")),
    }
    return df.withColumns(nested_columns).drop(question, answer)


def flatten_golden_records(golden: DataFrame) -> DataFrame:
    """Flatten golden records into ``question, expected_response``."""
    return golden.select("inputs.question", "expectations.expected_response")


def get_golden_questions(golden: DataFrame) -> DataFrame:
    """Return the distinct non-null questions."""
    return golden.select("inputs.question").dropna().distinct()


def get_golden_answers(golden: DataFrame) -> DataFrame:
    """Return one ``expected_response`` per non-null question, taking the maximum if its records conflict."""
    records = flatten_golden_records(golden).dropna(subset=["question"])
    return records.groupBy("question").agg(
        F.max("expected_response").alias("expected_response")
    )


def take_first_records(supplied: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample: the first ``limit`` supplied questions, sorted by text, as golden records."""
    sample_df = (
        supplied.dropna(subset=["request"])
        .orderBy("request", "question_id")
        .limit(limit)
    )
    return to_golden_records(sample_df, question="request")


def upsert_supplied_questions(golden: DataFrame, supplied: DataFrame) -> DataFrame:
    """Upsert supplied questions into the golden set and return ``question, expected_response, origin``.

    Uses the supplied answer with the highest ``question_id``, or the maximum answer if that column is absent. A null
    answer never overwrites a stored one. ``origin`` is inserted, updated or kept. Null questions are dropped.
    """
    answer = F.col("expected_response")
    sort_key = F.col("question_id") if "question_id" in supplied.columns else F.lit(0)
    stored_df = flatten_golden_records(golden).select(
        "question", answer.alias("stored"), F.lit(True).alias("known")
    )
    incoming_df = supplied.select(
        F.col("request").alias("question"),
        F.when(
            answer.isNotNull(),
            F.struct(sort_key.alias("place"), answer.alias("answer")),
        ).alias("offered"),
    )
    merged_df = (
        stored_df.unionByName(incoming_df, allowMissingColumns=True)
        .dropna(subset=["question"])
        .groupBy("question")
        .agg(*[F.max(name).alias(name) for name in ("stored", "known", "offered")])
    )
    origin = (
        F.when(F.isnull("known"), "inserted")
        .when(F.isnotnull("offered"), "updated")
        .otherwise("kept")
    )
    return merged_df.select(
        "question",
        F.coalesce("offered.answer", "stored").alias("expected_response"),
        origin.alias("origin"),
    )


def get_rows_missing_question(golden: DataFrame, supplied: DataFrame) -> DataFrame:
    """Return ``source, expected_response`` for the null-question rows that ``upsert_supplied_questions`` drops."""
    stored_df = flatten_golden_records(golden).filter(F.isnull("question"))
    incoming_df = supplied.filter(F.isnull("request"))
    return stored_df.select(
        F.lit("stored").alias("source"), "expected_response"
    ).unionByName(
        incoming_df.select(F.lit("supplied").alias("source"), "expected_response")
    )


def join_candidate_questions(
    candidates: DataFrame, traces: DataFrame, golden: DataFrame
) -> DataFrame:
    """Join each approved trace to its distinct questions, setting ``is_new`` for those not in the golden set."""
    candidate_questions = skew_safe_join(
        traces.select("trace_id", "question").distinct(), candidates, "trace_id"
    )
    golden_questions = get_golden_questions(golden).withColumn("is_new", F.lit(False))
    return skew_safe_join(
        candidate_questions, golden_questions, "question", "left"
    ).fillna(True, ["is_new"])


def get_latest_candidate_per_question(candidate_questions: DataFrame) -> DataFrame:
    """Return the most recently reviewed trace for each new question, with the number of candidate traces."""
    negated_timestamp = -F.unix_micros("submitted_at")
    latest = F.min(
        F.struct(
            negated_timestamp.alias("age"),
            "trace_id",
            "expected_response",
            "approval_count",
        )
    )
    return (
        candidate_questions.filter("is_new")
        .groupBy("question")
        .agg(latest.alias("best"), F.count("*").alias("n_candidates"))
        .select(
            "question",
            "best.trace_id",
            "best.expected_response",
            "best.approval_count",
            "n_candidates",
        )
    )


def merge_decisions(
    candidates: DataFrame, traces: DataFrame, golden: DataFrame
) -> DataFrame:
    """Build the input of a merge: the ``join_candidate_questions`` rows, plus each candidate with a null ``is_new``."""
    return join_candidate_questions(candidates, traces, golden).unionByName(
        candidates, allowMissingColumns=True
    )


def get_candidate_decisions(decisions: DataFrame) -> DataFrame:
    """Return the original candidate rows from the output of ``merge_decisions``."""
    return decisions.filter(F.isnull("is_new"))


def get_candidate_outcomes(decisions: DataFrame) -> DataFrame:
    """Return the merge ``outcome`` of every candidate: inserted, already_golden or no_trace."""
    n_new = F.count_if("is_new")
    outcome = (
        F.when(n_new > 0, "inserted")
        .when(F.count("is_new") > 0, "already_golden")
        .otherwise("no_trace")
    )
    return decisions.groupBy("trace_id", "approval_count", "expected_response").agg(
        outcome.alias("outcome"), n_new.alias("n_inserted")
    )


def get_top_uncovered_questions(
    traces: DataFrame, golden: DataFrame, reviews: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` questions not in the golden set by trace count, with their pending review counts."""
    trace_questions = traces.groupBy("question", "trace_id").agg(
        F.max("ts").alias("ts")
    )
    uncovered_df = (
        with_pending_counts(trace_questions, reviews)
        .groupBy("question")
        .agg(
            F.count("*").alias("n_traces"),
            F.max("ts").alias("last_asked"),
            F.sum("reviews").alias("pending_reviews"),
        )
        .join(get_golden_questions(golden), "question", "left_anti")
    )
    ranked_df = get_top_rows(uncovered_df, [F.desc("n_traces"), "question"], limit)
    return ranked_df.select(
        "question", "position", "n_traces", "last_asked", "pending_reviews"
    )
