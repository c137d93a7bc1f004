"""Evaluation queries. Word-overlap judges are used in place of LLM judges."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.models import offline
from ragloom.models.chat import ChatModel
from ragloom.operators import judging, recorded_runs
from ragloom.operators.learned_judges import ResultRelevanceTask
from ragloom.operators.scoring import ExpectationScorer, ToolUsage, word_f1
from ragloom.operators.tool_usage import ANY_RETRIEVER
from ragloom.plans import evaluation
from ragloom.plans.training import train
from ragloom.queries.prediction import build_corpus_retriever, build_routed_agents
from ragloom.sources.inputs import input_path, read_input, create_scratch_warehouse
from ragloom.sources.tables import Warehouse

EXAMPLE_SCORERS = [
    ExpectationScorer("contains_expected", F.contains),
    ExpectationScorer("word_f1", word_f1),
]


def evaluate_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a retrieval agent's hits, answer, relevance and groundedness for each golden and evaluation question."""
    agent = evaluation.RetrievingAgent(
        build_corpus_retriever(spark, data_dir), offline.EXTRACTIVE_MODEL
    )
    warehouse = create_scratch_warehouse(spark, data_dir, "golden_set")
    scored = evaluation.evaluate(
        warehouse, input_path(data_dir, "eval_questions"), agent, run_id="first"
    )
    return scored.select(
        "question",
        F.size("chunk_ids").alias("n_hits"),
        "chunk_ids",
        "answer",
        *_retrieval_score_columns(),
    )


def evaluate_tool_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score routed agents on relevance, groundedness and tool usage for each golden and evaluation question."""
    team = evaluation.ToolCallingTeam(build_routed_agents(spark, data_dir), routed=True)
    judge = ChatModel(partial(offline.keyword_requirement, always=[ANY_RETRIEVER]))
    warehouse = create_scratch_warehouse(spark, data_dir, "golden_set")
    questions_path = input_path(data_dir, "eval_questions")
    scorers = [*evaluation.RETRIEVAL_SCORERS, ToolUsage(judge)]
    usage_details = F.col("details")["tool_usage"]
    return evaluation.evaluate(
        warehouse, questions_path, team, run_id="first", scorers=scorers
    ).select(
        "question",
        F.col("agent").alias("branch"),
        F.col("outcome").alias("status"),
        "chunk_ids",
        "answer",
        *_retrieval_score_columns(),
        *[
            usage_details[name].alias(name)
            for name in ("n_correct", "n_incorrect", "n_failed", "n_missing")
        ],
        (F.col("scores")["tool_usage"] == 1).alias("passed"),
    )


def retrieval_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of relevant results for each logged retrieval."""
    return judging.judge_span_relevance(
        read_input(spark, data_dir, "trace_spans", spread=True)
    ).drop("error")


def retrieval_groundedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each trace's answer is grounded in its retrieved context."""
    return judging.judge_trace_groundedness(
        *_read_traces_and_spans(spark, data_dir)
    ).drop("error")


def custom_scorer_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example scorers on production answers whose question is in the golden set."""
    traces = read_input(spark, data_dir, "production_traces")
    golden_set = read_input(spark, data_dir, "golden_set")
    feedback = evaluation.score_live_answers(
        Warehouse.scratch(spark), traces, golden_set, EXAMPLE_SCORERS
    )
    failed = F.isnotnull("error").alias("failed")
    return feedback.select(
        F.col("record_id").alias("trace_id"), "scorer", "score", failed
    )


def evaluation_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the recorded evaluation runs and return the stored mean score per run and scorer."""
    results = evaluation.score_recorded_runs(
        Warehouse.scratch(spark), *_read_traces_and_spans(spark, data_dir)
    )
    return results.metrics().select(
        "run_id", "scorer", "n_scored", "n_unscored", "mean_score"
    )


def compare_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recorded run's retrieval relevance with the previous run's, paired by record."""
    return recorded_runs.compare_runs(*_read_traces_and_spans(spark, data_dir))


def learn_relevance_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a judge and predict the relevance probability of each result in each trace's first retrieval."""
    task = ResultRelevanceTask()
    examples = task.examples(*_read_traces_and_spans(spark, data_dir))
    return train(
        Warehouse.scratch(spark), "relevance_judge", task, examples
    ).predictions


def _retrieval_score_columns() -> list[Column]:
    scores = F.col("scores")
    return [
        scores["retrieval_relevance"].alias("relevance"),
        (scores["retrieval_groundedness"] == 1).alias("grounded"),
    ]


def _read_traces_and_spans(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_traces = read_input(spark, data_dir, "raw_traces", spread=True)
    return raw_traces, read_input(spark, data_dir, "trace_spans", spread=True)
