"""Queries that read, load and browse traces."""

from pyspark.sql import DataFrame, SparkSession

from ragloom.operators import browsing, spans, traces
from ragloom.operators.browsing import PageRequest
from ragloom.plans import curation
from ragloom.sources.inputs import read_input, create_scratch_warehouse
from ragloom.sources.tables import Warehouse
from ragloom.streaming.curation import StreamingTraces
from ragloom.streaming.feeds import replay, build_replay_options

SEARCH_TERMS = [
    "",
    "quota",
    "START.",
    "rate_limit",
    "100%",
    "user's",
    "café",
    "no such phrase",
]
PAGE_REQUESTS = [
    PageRequest(),
    PageRequest(page=3),
    PageRequest("quota", 1),
    PageRequest("start.", 1_000_000),
    PageRequest("rate_limit"),
]


def traces_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces of evaluation run ``run-02``, ranked newest first."""
    return traces.get_latest_tagged_traces(
        read_input(spark, data_dir, "raw_traces"), "run_id", "run-02"
    )


def extract_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user's question and the payload shape from each request payload."""
    return traces.questions(_read_raw_traces(spark, data_dir))


def extract_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the agent's answer and the payload shape from each response payload."""
    return traces.extract_answers(_read_raw_traces(spark, data_dir))


def trace_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traces by payload shape and expected flattening outcome."""
    return traces.audit_payloads(_read_raw_traces(spark, data_dir))


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each logged request into plain chat messages."""
    return traces.extract_chat_messages(_read_raw_traces(spark, data_dir))


def load_production_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the chat traces to the flattened trace table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "production_traces")
    curation.load_traces(
        warehouse, _read_raw_traces(spark, data_dir), tag="source", value="chat"
    )
    return warehouse.table("production_traces").read()


def stream_load_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw traces into a new flattened trace table and return it."""
    trace_table = StreamingTraces(Warehouse.scratch(spark))
    trace_table.start(
        replay(spark, data_dir, "raw_traces"),
        build_replay_options(spark, data_dir, "raw_traces"),
    ).awaitTermination()
    return trace_table.read()


def span_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each span's depth and path in its trace tree, and the agent that produced it."""
    return spans.resolve_tree_paths(read_input(spark, data_dir, "trace_spans"))


def search_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traces matching ``rate_limit``, where the underscore is a wildcard."""
    return browsing.search(
        read_input(spark, data_dir, "production_traces"), "rate_limit"
    )


def search_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching traces and result pages for each term in ``SEARCH_TERMS``."""
    return browsing.count_matches(
        read_input(spark, data_dir, "production_traces", spread=True), SEARCH_TERMS
    )


def pending_reviews_per_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace with its number of pending reviews."""
    production_traces = read_input(spark, data_dir, "production_traces")
    review_queue = read_input(spark, data_dir, "review_queue")
    return browsing.list_traces(production_traces, review_queue)


def browse_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages of the trace list specified by ``PAGE_REQUESTS``."""
    production_traces = read_input(spark, data_dir, "production_traces")
    review_queue = read_input(spark, data_dir, "review_queue")
    return browsing.browse(production_traces, review_queue, PAGE_REQUESTS)


def latest_trace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short preview of the 10 latest traces for spot-checking a load."""
    return browsing.preview(read_input(spark, data_dir, "production_traces"))


def _read_raw_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_traces", spread=True)
