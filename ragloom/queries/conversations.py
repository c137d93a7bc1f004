"""Queries on the agent's message log and request routing."""

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators import messages, routing
from ragloom.operators.learned_judges import RoutingTask
from ragloom.plans.training import train
from ragloom.sources.inputs import read_input
from ragloom.sources.tables import Warehouse
from ragloom.streaming.conversations import StreamingMessages, StreamingThreads
from ragloom.streaming.feeds import REPLAY_BATCHES, replay, build_replay_options

BRANCHES = ("billing", "search", "account")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch selected by the keyword router for each request."""
    return routing.route_by_keyword(_events(spark, data_dir), BRANCHES)


def learn_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a router on tagged traces and return the predicted branch for each trace."""
    task = RoutingTask(BRANCHES)
    examples = task.examples(read_input(spark, data_dir, "raw_traces", spread=True))
    result = train(Warehouse.scratch(spark), "router", task, examples)
    return result.predictions.withColumnRenamed("predicted", "branch")


def dedup_agent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent's messages with echoed inputs and duplicate events removed."""
    return messages.deduplicate_messages(_events(spark, data_dir))


def assemble_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each request's completed messages into one response, passing its custom inputs through."""
    return messages.responses(_events(spark, data_dir))


def thread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's numbered messages, keeping the latest version of each message id."""
    return messages.build_thread_histories(
        messages.thread_events(_events(spark, data_dir))
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log as a stream and return the agent's deduplicated messages."""
    return _replay_and_read(
        spark, data_dir, StreamingMessages(Warehouse.scratch(spark))
    )


def stream_thread_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log as a stream and return a summary of each conversation."""
    return _replay_and_read(
        spark,
        data_dir,
        StreamingThreads(Warehouse.scratch(spark), summarize_every=REPLAY_BATCHES),
    )


def _replay_and_read(
    spark: SparkSession, data_dir: str, job: StreamingMessages | StreamingThreads
) -> DataFrame:
    events = replay(spark, data_dir, "agent_events")
    options = build_replay_options(spark, data_dir, "agent_events")
    job.start(events, options).awaitTermination()
    return job.read()


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "agent_events")
