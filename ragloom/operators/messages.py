"""Deduplicate the agent's message log into per-request responses and per-thread histories.

The log may contain duplicate rows, identified by ``request_id, seq``. Events within a request are ordered by
``seq`` alone, since timestamps and arrival order are unreliable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.joins import skew_safe_join
from ragloom.operators.numbering import number_within_groups

# Event types for a message sent by the client and for a complete message emitted by an agent step.
INPUT_EVENT = "input"
OUTPUT_DONE_EVENT = "response.output_item.done"

EVENT_KEY = ["request_id", "seq"]
# Identifies a message within a request. Messages without an id never match each other, so they are keyed by seq.
MESSAGE_KEY = ["request_id", "message_id", "unnamed_seq"]


def get_message_occurrences(events: DataFrame) -> DataFrame:
    """Return ``*MESSAGE_KEY, seq, role, content, is_input`` for every input and completed output. Supports streaming."""
    is_input = F.col("event_type") == INPUT_EVENT
    columns = {
        "unnamed_seq": F.when(F.isnull("message_id"), F.col("seq")),
        "content": F.when(~is_input, F.col("content")),
        "is_input": is_input,
    }
    return (
        _filter_complete_messages(events)
        .withColumns(columns)
        .select(*MESSAGE_KEY, "seq", "role", "content", "is_input")
    )


def first_sightings(rows: DataFrame) -> DataFrame:
    """Return the first occurrence of each ``MESSAGE_KEY`` and whether it ``is_input``. Supports streaming.

    Accepts events or occurrences, so results for parts of a log can be merged by applying it again.
    Inputs sort before outputs, so a single ``min`` determines both values without a join or a window.
    """
    occurrences = (
        get_message_occurrences(rows) if "event_type" in rows.columns else rows
    )
    occurrence = F.struct(
        (~F.col("is_input")).alias("reported"), "seq", "role", "content"
    )
    return (
        occurrences.groupBy(MESSAGE_KEY)
        .agg(F.min(occurrence).alias("first"))
        .select(
            *MESSAGE_KEY,
            "first.seq",
            "first.role",
            "first.content",
            (~F.col("first.reported")).alias("is_input")
        )
    )


def drop_echoed_inputs(first_occurrences: DataFrame) -> DataFrame:
    """Return ``request_id, seq, message_id, role, content`` for the first occurrences produced by the agent itself."""
    return first_occurrences.filter(~F.col("is_input")).select(
        "request_id", "seq", "message_id", "role", "content"
    )


def deduplicate_messages(events: DataFrame) -> DataFrame:
    """Return the output messages, dropping echoed inputs and keeping the first occurrence of each id per request."""
    return drop_echoed_inputs(first_sightings(events))


def responses(events: DataFrame) -> DataFrame:
    """Return each request's new messages in order as ``output_items``, and its custom inputs as ``custom_outputs``."""
    item = F.struct("seq", F.struct("message_id", "role", "content").alias("item"))
    items = deduplicate_messages(events).select("request_id", item.alias("entry"))
    custom_inputs = F.when(
        F.isnotnull("custom_inputs"), F.struct("seq", "custom_inputs")
    )
    combined = items.unionByName(
        events.select("request_id", custom_inputs.alias("custom")),
        allowMissingColumns=True,
    )
    return combined.groupBy("request_id").agg(
        F.count("entry").cast("int").alias("n_items"),
        F.sort_array(F.collect_list("entry"))["item"].alias("output_items"),
        F.min("custom")["custom_inputs"].alias("custom_outputs"),
    )


def last_inputs(events: DataFrame) -> DataFrame:
    """Return ``request_id, content`` for each request's last input message. The content is null if there is none."""
    last_input = F.max(
        F.when(F.col("event_type") == INPUT_EVENT, F.struct("seq", "content"))
    )
    return events.groupBy("request_id").agg(last_input["content"].alias("content"))


def thread_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated complete-message events with their ``thread_id``. Supports streaming.

    A request without a conversation id is treated as its own thread.
    """
    thread_id = F.coalesce("conversation_id", "request_id").alias("thread_id")
    messages = _filter_complete_messages(events).select(
        thread_id, *EVENT_KEY, "event_ts", "message_id", "role", "content"
    )
    return messages.dropDuplicates(EVENT_KEY)


def build_thread_histories(threaded_events: DataFrame) -> DataFrame:
    """Return every message from ``thread_events`` with its ``position`` in its thread, for threads of any length.

    Messages are ordered and numbered using only their keys, so their content is shuffled only once.
    """
    message_keys = _deduplicate_thread_messages(threaded_events, EVENT_KEY).drop(
        "opens", "last_ts"
    )
    numbered = number_within_groups(message_keys, "thread_id", ["place"], "position")
    with_content = numbered.join(
        threaded_events.select(*EVENT_KEY, "role", "content"), EVENT_KEY
    )
    return with_content.select(
        "thread_id", "position", "message_id", "role", "content", "n_versions"
    )


def summarize_threads(threaded_events: DataFrame) -> DataFrame:
    """Return request and message counts, and the first and last message, for each thread in ``thread_events``."""
    last_message = F.max_by(F.struct("role", "content"), "place")
    return (
        _deduplicate_thread_messages(threaded_events, ["role", "content"])
        .groupBy("thread_id")
        .agg(
            F.sum("opens").alias("n_requests"),
            F.count("*").alias("n_messages"),
            F.max("last_ts").alias("last_event_ts"),
            F.min_by("content", "place").alias("first_content"),
            last_message["role"].alias("last_role"),
            last_message["content"].alias("last_content"),
        )
    )


def _filter_complete_messages(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").isin(INPUT_EVENT, OUTPUT_DONE_EVENT))


def _deduplicate_thread_messages(
    threaded_events: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per message, with the sort key (``place``) of its first event and the ``columns`` of its last.

    ``opens`` counts the requests that start with the message, so requests per thread can be summed without a second
    pass.
    """
    request_key = ["thread_id", "request_id"]
    request_starts = threaded_events.groupBy(request_key).agg(
        F.min("event_ts").alias("started"), F.min("seq").alias("first_seq")
    )
    sort_key = F.struct("started", "request_id", "seq")
    return (
        skew_safe_join(threaded_events, request_starts, request_key)
        .groupBy(
            "message_id",
            "thread_id",
            F.when(F.isnull("message_id"), sort_key).alias("unnamed"),
        )
        .agg(
            F.min(sort_key).alias("place"),
            F.max_by(F.struct(*columns), sort_key).alias("last"),
            F.count("*").alias("n_versions"),
            F.count_if(F.col("seq") == F.col("first_seq")).alias("opens"),
            F.max("event_ts").alias("last_ts"),
        )
        .select(
            "thread_id",
            "place",
            "message_id",
            "last.*",
            "n_versions",
            "opens",
            "last_ts",
        )
    )
