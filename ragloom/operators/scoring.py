"""Scorers, their feedback schema, and aggregate metrics per evaluation run.

A record has ``record_id, inputs struct<question>, outputs struct<response>`` and ``expectations
struct<expected_response>``. Agent records may also have ``passages`` and ``calls``. A scorer has a ``name``
and maps a DataFrame of records to ``record_id, score, error``. A null score is never treated as 0.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.expressions import let
from ragloom.functions.guarded import safe_apply
from ragloom.functions.text import words
from ragloom.models.chat import ChatModel
from ragloom.operators import judging, prediction, tool_usage
from ragloom.operators.golden import get_golden_answers, to_golden_records
from ragloom.operators.joins import skew_safe_join
from ragloom.validation import require_non_blank

FEEDBACK_COLUMNS = {
    "record_id": "string",
    "scorer": "string",
    "score": "double",
    "rationale": "string",
    "model_error": "string",
    "error": "string",
    "details": "map<string,int>",
}


class Scorer(Protocol):
    """A metric computed over a DataFrame of records."""

    name: str

    def __call__(self, records: DataFrame) -> DataFrame:
        """Return ``record_id, score, error`` for every record."""


@dataclass(frozen=True)
class PythonScorer:
    """Scores each record with a numeric or boolean function of its ``inputs``, ``outputs`` and ``expectations``."""

    name: str
    function: Callable[..., float | bool | None]

    def __call__(self, records: DataFrame) -> DataFrame:
        outcome = safe_apply(
            self._score, F.struct("inputs", "outputs", "expectations"), "double"
        )
        scored = records.select("record_id", outcome.alias("outcome"))
        return scored.select(
            "record_id", F.col("outcome.result").alias("score"), "outcome.error"
        )

    def _score(self, record: Mapping[str, Mapping]) -> float | None:
        score = self.function(**record)
        return None if score is None else float(score)


@dataclass(frozen=True)
class ExpectationScorer:
    """Scores each record with a column expression that compares the response with the expected response.

    Sets ``error`` if the expected response is missing or the expression returns null. Spark cannot isolate an
    expression failure to one row, so use ``try_cast``, ``try_divide`` and similar functions, or a ``PythonScorer``.
    """

    name: str
    compare: Callable[[Column, Column], Column]

    def __call__(self, records: DataFrame) -> DataFrame:
        response = F.col("outputs.response")
        expected = F.col("expectations.expected_response")
        score = F.when(expected.isNotNull(), self.compare(response, expected)).try_cast(
            "double"
        )
        error = F.when(expected.isNull(), "the record has no expected response").when(
            F.isnull("score"), "no score"
        )
        return records.withColumn("score", score).select(
            "record_id", "score", error.alias("error")
        )


@dataclass(frozen=True)
class RetrievalRelevance:
    """Scores the fraction of a record's passages that are relevant to its question."""

    judge: judging.RelevanceJudge = judging.shares_query_words
    name: str = "retrieval_relevance"

    def __call__(self, records: DataFrame) -> DataFrame:
        retrievals = records.select(
            "record_id", F.col("inputs.question").alias("query"), "passages"
        )
        judgments = judging.relevance(retrievals, ["record_id"], self.judge)
        return judgments.select("record_id", F.col("relevance").alias("score"), "error")


@dataclass(frozen=True)
class RetrievalGroundedness:
    """Scores whether a record's passages support its response."""

    judge: judging.GroundednessJudge = judging.supports_answer_words
    name: str = "retrieval_groundedness"

    def __call__(self, records: DataFrame) -> DataFrame:
        answers = records.select("record_id", F.col("outputs.response").alias("answer"))
        with_counts = records.withColumn("n_passages", F.size("passages"))
        judgments = self.judge(
            answers,
            with_counts.select(
                "record_id", F.explode("passages").alias("content"), "n_passages"
            ),
        )
        return judgments.select("record_id", F.col("grounded").alias("score"), "error")


@dataclass(frozen=True)
class ToolUsage:
    """Scores whether a record's ``calls`` all succeeded and exactly match the tools that a judge marks as required.

    ``details`` holds the usage counts. If the judge fails on any tool, ``error`` is set and the score is null.
    """

    judge: ChatModel
    tools: Mapping[str, str] = field(default_factory=tool_usage.TOOL_CATALOGUE.copy)
    name: str = "tool_usage"

    def __call__(self, records: DataFrame) -> DataFrame:
        record_calls = records.select("record_id", "inputs.question", "calls")
        prompts = tool_usage.build_requirement_prompts(
            record_calls.select("question").distinct(), self.tools
        )
        verdicts = tool_usage.parse_requirements(
            prediction.answer(prompts, self.judge, question="prompt")
        )
        required_tools = F.collect_set(
            F.when(F.col("required"), F.col("tool_name"))
        ).alias("required")
        requirements = verdicts.groupBy("question").agg(
            required_tools, F.max("error").alias("error")
        )

        counts = F.when(
            F.isnull("error"),
            tool_usage.count_tool_usage(F.col("calls"), F.col("required")),
        )
        passed = (
            sum(
                F.col("details")[name]
                for name in ("n_incorrect", "n_failed", "n_missing")
            )
            == 0
        )
        rationale = F.when(passed, tool_usage.PASSED_RATIONALE).when(
            ~passed, tool_usage.FAILED_RATIONALE
        )
        with_counts = skew_safe_join(
            record_calls, requirements, "question", "left"
        ).withColumn("details", counts)
        return with_counts.select(
            "record_id",
            passed.alias("score"),
            rationale.alias("rationale"),
            "details",
            "error",
        )


def word_f1(response: Column, expected: Column) -> Column:
    """Compute word-level F1: twice the shared word count over the total word count, or 0 if there are no words."""

    def compute_f1(word_arrays: Column) -> Column:
        return F.try_divide(
            2 * F.size(F.array_intersect(word_arrays[0], word_arrays[1])),
            F.size(F.flatten(word_arrays)),
        )

    return F.zeroifnull(let(F.array(words(response), words(expected)), compute_f1))


def build_live_records(traces: DataFrame, golden: DataFrame) -> DataFrame:
    """Build a record from the latest row of each trace whose question has an exact match in the golden set."""
    latest = traces.groupBy("trace_id").agg(
        F.max(F.struct("ts", "question", "response")).alias("latest")
    )
    responses = latest.select(
        F.col("trace_id").alias("record_id"),
        "latest.question",
        F.struct("latest.response").alias("outputs"),
    )
    return to_golden_records(
        skew_safe_join(responses, get_golden_answers(golden), "question")
    )


def to_feedback(scores: DataFrame, scorer_name: str) -> DataFrame:
    """Cast scorer output to the ``FEEDBACK_COLUMNS`` schema. Missing columns become null and booleans 1 or 0."""
    with_scorer = scores.withColumn("scorer", F.lit(scorer_name))
    existing_columns = {name: F.col(name) for name in with_scorer.columns}
    return with_scorer.select(
        [
            F.lit(existing_columns.get(name)).cast(dtype).alias(name)
            for name, dtype in FEEDBACK_COLUMNS.items()
        ]
    )


def validate_scorers(scorers: Sequence[Scorer]) -> None:
    """Raise an error if ``scorers`` is empty or contains blank or duplicate names."""
    for scorer in scorers:
        require_non_blank(scorer_name=scorer.name)
    if not scorers or len({scorer.name for scorer in scorers}) < len(scorers):
        raise ValueError("there must be at least one scorer, and no name twice")


def score_records(records: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Run every scorer and union the feedback. Each scorer re-evaluates ``records``, so materialize them first."""
    validate_scorers(scorers)
    return reduce(
        DataFrame.unionByName,
        [to_feedback(scorer(records), scorer.name) for scorer in scorers],
    )


def run_metrics(feedback: DataFrame) -> DataFrame:
    """Compute the mean of non-null scores and the scored, unscored and error counts per run and scorer."""
    return feedback.groupBy("run_id", "scorer").agg(
        F.count("score").alias("n_scored"),
        F.count_if(F.isnull("score")).alias("n_unscored"),
        F.avg("score").alias("mean_score"),
        F.count("model_error").alias("n_model_errors"),
        F.count("error").alias("n_judge_errors"),
    )
