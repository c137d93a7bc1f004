"""Evaluation jobs: run an agent on the golden set, score answers and traces, and store the results per run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.identity import fingerprint_settings
from ragloom.models.chat import ChatModel
from ragloom.operators import golden, prediction, recorded_runs, scoring, tool_usage
from ragloom.operators.agents import Agent, run_agents
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.retrievers import Retriever
from ragloom.plans.curation import CurationTables, upsert_golden_set
from ragloom.plans.prediction import Persistence, run_cached_inference
from ragloom.sources.scratch import workspace
from ragloom.sources.tables import Warehouse
from ragloom.validation import require_non_blank

RETRIEVAL_SCORERS = (scoring.RetrievalRelevance(), scoring.RetrievalGroundedness())

# Source columns added to tool-usage feedback.
_TOOL_USAGE_SOURCE = {"source_type": "LLM_JUDGE", "source_id": "tool_usage_scorer"}


@dataclass(frozen=True)
class RetrievingAgent:
    """RAG agent that retrieves passages for each question and sends both to the model in a single user message."""

    retriever: Retriever
    model: ChatModel

    @property
    def identity(self) -> str:
        """Fingerprint of the agent, used in the cache key of stored answers."""
        return fingerprint_settings(self.retriever.identity, self.model.identity)

    def __call__(self, records: DataFrame) -> DataFrame:
        hits = self.retriever(
            records.select(F.col("question").alias("query"))
        ).withColumnRenamed("query", "question")
        return prediction.answer(
            prediction.with_context(records, hits, "question"),
            self.model,
            passages="passages",
        )


@dataclass(frozen=True)
class ToolCallingTeam:
    """Answers each record with a team of tool-calling agents, which receive only the ``question`` column."""

    agents: Sequence[Agent]
    routed: bool = False

    @property
    def identity(self) -> str:
        """Fingerprint of the team, used in the cache key of stored answers."""
        return fingerprint_settings(
            [agent.identity for agent in self.agents], self.routed
        )

    def __call__(self, records: DataFrame) -> DataFrame:
        return records.join(
            run_agents(records.select("question"), self.agents, routed=self.routed),
            "question",
        )


class RunResults:
    """Stores feedback per run, record and scorer, and metrics per run and scorer.

    Rescoring a run appends its feedback under a new revision. The small metrics table tracks each run's current
    revision, so one write switches both feedback and metrics atomically, without rewriting other runs' feedback.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feedback_table: str = "run_feedback",
        metrics_table: str = "run_metrics",
    ):
        self._feedback = warehouse.table(feedback_table)
        self._metrics = warehouse.table(metrics_table)

    def record(self, feedback: DataFrame) -> DataFrame:
        """Write feedback, superseding any previous results for the same runs, and return the written rows."""
        revision = F.lit(uuid4().hex)
        written_df = self._feedback.append(feedback.withColumn("revision", revision))
        metrics = scoring.run_metrics(written_df).withColumn("revision", revision)
        if previous_version := self._metrics.version():
            metrics = metrics.unionByName(
                self._metrics.read(previous_version).join(
                    metrics, "run_id", "left_anti"
                )
            )
        self._metrics.replace(metrics, only=previous_version)
        return written_df.drop("revision")

    def metrics(self) -> DataFrame:
        """Return the current metrics for every run."""
        return self._metrics.read().drop("revision")

    def feedback(self) -> DataFrame:
        """Return the current feedback for every run."""
        join_keys = ["run_id", "revision"]
        return skew_safe_join(
            self._feedback.read(), self._metrics.read(), join_keys, "left_semi"
        ).drop("revision")


def evaluate(
    warehouse: Warehouse,
    question_file: str,
    agent: Callable[[DataFrame], DataFrame],
    *,
    run_id: str,
    scorers: Sequence[scoring.Scorer] = RETRIEVAL_SCORERS,
    tables: CurationTables = CurationTables(),
    predictions_table: str = "run_predictions",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Upsert the question file into the golden set, run ``agent`` on every record, and score the answers.

    The agent takes rows with a ``question`` and adds ``answer`` and ``error``, plus ``passages`` for the retrieval
    scorers and ``calls`` for the tool-usage scorer. A rerun with the same ``run_id`` reuses cached answers, unless
    the agent has an ``identity`` that has changed. Agents with different output schemas need separate prediction
    tables. Returns the run's predictions with ``scores`` and ``details`` maps keyed by scorer name.
    """
    require_non_blank(run_id=run_id, question_file=question_file)
    scoring.validate_scorers(scorers)
    table = warehouse.table(predictions_table)

    upsert_golden_set(warehouse, question_file, tables=tables)
    records = golden.flatten_golden_records(warehouse.table(tables.golden).read())
    records = records.select(
        F.lit(run_id).alias("run_id"), F.sha2("question", 256).alias("record_id"), "*"
    )
    agent_fingerprint = getattr(agent, "identity", "")
    predictions = run_cached_inference(
        table, records, ["run_id", "record_id"], agent, agent_fingerprint, persistence
    )

    answered_df = predictions.filter(F.isnull("error")).withColumn(
        "outputs", F.struct(F.col("answer").alias("response"))
    )
    feedback = scoring.score_records(golden.to_golden_records(answered_df), scorers)
    failed_df = predictions.select(
        "record_id", F.col("error").alias("model_error")
    ).dropna()
    for scorer in scorers:
        feedback = feedback.unionByName(scoring.to_feedback(failed_df, scorer.name))
    written_df = RunResults(warehouse).record(
        feedback.withColumn("run_id", F.lit(run_id))
    )

    scores, details = (
        F.map_from_entries(F.collect_list(F.struct("scorer", name)))
        for name in ("score", "details")
    )
    scores_by_record = written_df.groupBy("record_id").agg(
        scores.alias("scores"), details.alias("details")
    )
    return predictions.join(scores_by_record, "record_id", "left")


def score_recorded_runs(
    warehouse: Warehouse,
    raw_traces: DataFrame,
    spans: DataFrame,
    relevance: scoring.RetrievalRelevance = scoring.RetrievalRelevance(),
    groundedness: scoring.RetrievalGroundedness = scoring.RetrievalGroundedness(),
) -> RunResults:
    """Score the runs found in the traces, leaving the stored results of other runs unchanged."""
    results = RunResults(warehouse)
    results.record(
        recorded_runs.run_feedback(raw_traces, spans, relevance, groundedness)
    )
    return results


def score_live_answers(
    warehouse: Warehouse,
    traces: DataFrame,
    golden_set: DataFrame,
    scorers: Sequence[scoring.Scorer],
    *,
    table: str = "live_feedback",
) -> DataFrame:
    """Score the live answers whose question is in the golden set, and store the feedback."""
    scoring.validate_scorers(scorers)
    with workspace(warehouse.spark) as materialize:
        records = materialize(scoring.build_live_records(traces, golden_set))
        return warehouse.table(table).replace(scoring.score_records(records, scorers))


def score_tool_usage(
    warehouse: Warehouse,
    raw_traces: DataFrame,
    spans: DataFrame,
    *,
    table: str = "tool_usage_feedback",
) -> DataFrame:
    """Compute each trace's tool-usage verdict and store it with the feedback source columns."""
    source_columns = {name: F.lit(value) for name, value in _TOOL_USAGE_SOURCE.items()}
    return warehouse.table(table).replace(
        tool_usage.compute_usage_verdicts(raw_traces, spans).withColumns(source_columns)
    )
