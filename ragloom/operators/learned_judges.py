"""Lightweight models trained on recorded labels, to score all traffic without a judge and route without keywords.

Each task has three steps: build ``examples`` from the traces, ``fit`` on the training split, and ``predict`` on all
examples. Predictions include ``label``, ``held_out`` and ``predicted`` for ``compute_held_out_metrics``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.payloads import QUESTION, with_parsed_payloads
from ragloom.functions.text import parse_judge_label, words
from ragloom.operators import classifiers
from ragloom.operators.spans import explode_results, get_first_retrievals
from ragloom.operators.tool_usage import TOOL_CATALOGUE, is_tool_required
from ragloom.operators.traces import get_assessments_by_name, tag
from ragloom.validation import require_at_least

# Distributed floating-point sums vary slightly between runs, so round probabilities to keep results reproducible.
_PROBABILITY_DECIMALS = 6


class LearningTask(Protocol):
    """A supervised learning task. Metrics are grouped by the columns in ``report_by``."""

    report_by: Sequence[str]

    def fit(self, training_examples: DataFrame) -> PipelineModel:
        """Fit a model on the training examples."""

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Apply a fitted or loaded model to examples."""


def is_held_out(trace_id: Column) -> Column:
    """Return whether a trace is in the test split: ids ending in 0 to 3, a quarter of all hexadecimal ids."""
    return F.substring(trace_id, -1, 1).isin("0", "1", "2", "3")


@dataclass(frozen=True)
class ToolRequirementTask:
    """Predicts which tools a request requires from its text."""

    tools: Sequence[str] = tuple(TOOL_CATALOGUE)
    report_by = ("tool_name",)

    def examples(self, raw_traces: DataFrame) -> DataFrame:
        """Return one row per trace, labelled for each tool by the last recorded judge reply."""
        labels = {
            label: is_tool_required(tool).cast("int")
            for label, tool in self._labels().items()
        }
        return _build_request_examples(raw_traces, labels)

    def fit(self, training_examples: DataFrame) -> PipelineModel:
        """Fit a binary classifier per tool, with balanced class weights because most tools are rarely required."""
        return classifiers.fit_text_model(
            training_examples, list(self._labels()), 2, balanced=True
        )

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return ``request_id, tool_name, label, held_out, probability, predicted``."""
        tool_predictions = [
            F.struct(F.lit(tool).alias("tool_name"), *_binary_prediction_columns(label))
            for label, tool in self._labels().items()
        ]
        return model.transform(examples).select(
            "request_id", F.inline(F.array(*tool_predictions))
        )

    def _labels(self) -> dict[str, str]:
        return {f"tool_{index}": tool for index, tool in enumerate(self.tools)}


@dataclass(frozen=True)
class RoutingTask:
    """Predicts a request's branch from its text. The first branch is the default."""

    branches: Sequence[str]
    report_by = ()

    def __post_init__(self) -> None:
        require_at_least(2, branches=len(self.branches))

    def examples(self, raw_traces: DataFrame) -> DataFrame:
        """Return one row per trace, labelled by its ``branch`` tag if that matches a known branch."""
        label = (
            F.nullifzero(
                F.array_position(F.lit(list(self.branches)), tag("branch"))
            ).cast("int")
            - 1
        )
        return _build_request_examples(raw_traces, {"branch": label})

    def fit(self, training_examples: DataFrame) -> PipelineModel:
        """Fit a classifier without class balancing, since overall accuracy is what matters for a router."""
        return classifiers.fit_text_model(
            training_examples, ["branch"], len(self.branches), balanced=False
        )

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return ``request_id, label, held_out, predicted``. Ties and requests with no words use the earliest branch."""
        probabilities = F.transform(
            vector_to_array(F.col("branch_probabilities")), _round_probability
        )
        argmax = (
            F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1
        )
        branch_names = F.lit(list(self.branches))
        predicted = F.get(
            branch_names, F.when(F.size("terms") > 0, argmax).otherwise(0)
        )
        return model.transform(examples).select(
            "request_id",
            F.get(branch_names, "branch").alias("label"),
            "held_out",
            predicted.alias("predicted"),
        )


@dataclass(frozen=True)
class ResultRelevanceTask:
    """Predicts whether a retrieved result is relevant from its word overlap with the query."""

    report_by = ()

    def examples(self, raw_traces: DataFrame, spans: DataFrame) -> DataFrame:
        """Return one row per result of each trace's first retrieval, labelled by the result's last judge reply."""

        def parse_verdict(assessment: Column) -> Column:
            label = parse_judge_label(assessment["reply"], "relevant", "not_relevant")
            return F.struct(
                assessment["result_no"].alias("result_no"),
                label.cast("int").alias("label"),
            )

        verdicts = F.transform(
            get_assessments_by_name("relevance_judge"), parse_verdict
        ).alias("verdicts")
        trace_verdicts = raw_traces.select(
            F.col("request_id").alias("trace_id"), verdicts
        ).distinct()
        retrievals = (
            get_first_retrievals(spans)
            .join(trace_verdicts, "trace_id")
            .withColumn("asked", words(F.col("query")))
        )
        results = explode_results(retrievals).withColumn(
            "found", words(F.col("content"))
        )
        result_verdicts = F.filter(
            "verdicts", lambda verdict: verdict.result_no == F.col("result_no")
        )
        return results.withColumn("shared", F.array_intersect("asked", "found")).select(
            "trace_id",
            "result_no",
            F.try_element_at(result_verdicts, F.lit(-1))["label"].alias("relevant"),
            is_held_out(F.col("trace_id")).alias("held_out"),
            *[
                F.zeroifnull(feature).alias(name)
                for name, feature in _overlap_features().items()
            ],
        )

    def fit(self, training_examples: DataFrame) -> PipelineModel:
        """Fit a classifier on the overlap features. With so few features, light regularization is enough."""
        feature_names = list(_overlap_features())
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        class_counts = classifiers.count_classes(training_examples, ["relevant"], 2)
        fitted_stages = classifiers.fit_classifiers(
            assembler.transform(training_examples),
            class_counts,
            n_features=len(feature_names),
            balanced=True,
            penalty=0.01,
        )
        return PipelineModel([assembler, *fitted_stages])

    def predict(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Return ``trace_id, result_no, label, held_out, probability, predicted``."""
        return model.transform(examples).select(
            "trace_id", "result_no", *_binary_prediction_columns("relevant")
        )


def compute_held_out_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and ``balanced_accuracy`` (mean per-class recall) on labelled held-out rows."""
    per_class = (
        predictions.filter(F.col("held_out") & F.isnotnull("label"))
        .groupBy(*group_cols, "label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("predicted") == F.col("label")).alias("n_right"),
        )
    )
    return per_class.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        (F.sum("n_right") / F.sum("n_rows")).alias("accuracy"),
        F.avg(F.col("n_right") / F.col("n_rows")).alias("balanced_accuracy"),
    )


def _build_request_examples(
    raw_traces: DataFrame, labels: dict[str, Column]
) -> DataFrame:
    parsed = with_parsed_payloads(raw_traces, asked=(QUESTION, "request"))
    text = F.coalesce("asked.text", "request").alias("text")
    deduplicated = parsed.select(
        "request_id", text, *[label.alias(name) for name, label in labels.items()]
    ).distinct()
    held_out = is_held_out(F.col("request_id")).alias("held_out")
    return deduplicated.select(
        "request_id",
        held_out,
        classifiers.hash_terms(F.col("text")).alias("terms"),
        *labels,
    )


def _overlap_features() -> dict[str, Column]:
    """Return word- and character-level overlap features. Character counts favor long words, which are rarer and more informative."""
    n_words = {name: F.size(name) for name in ("asked", "found", "shared")}
    n_chars = {name: F.length(F.array_join(name, "")) for name in n_words}
    return {
        "query_word_share": F.try_divide(n_words["shared"], n_words["asked"]),
        "query_letter_share": F.try_divide(n_chars["shared"], n_chars["asked"]),
        "content_word_share": F.try_divide(n_words["shared"], n_words["found"]),
        "log_shared_words": F.log1p(n_words["shared"]),
        "log_shared_letters": F.log1p(n_chars["shared"]),
    }


def _round_probability(probability: Column) -> Column:
    return F.round(probability, _PROBABILITY_DECIMALS)


def _binary_prediction_columns(label_col: str) -> list[Column]:
    probability = _round_probability(
        vector_to_array(F.col(f"{label_col}_probabilities"))[1]
    )
    return [
        (F.col(label_col) == 1).alias("label"),
        F.col("held_out"),
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    ]
