"""Streaming jobs that incrementally maintain the agent's messages and thread histories."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ragloom.operators import messages
from ragloom.operators.joins import semi_join_with_pushdown
from ragloom.sources.tables import TableVersion, Warehouse
from ragloom.streaming.sinks import (
    MicroBatch,
    KeyedTable,
    ReducedTable,
    StreamOptions,
    append_and_compact,
    start,
    start_upserts,
)
from ragloom.validation import require_at_least

_EVENTS_VERSION_KEY = "events_version"


class StreamingMessages:
    """Maintains the deduplicated agent-generated messages from a stream of agent events.

    Each batch stores its first occurrence of each message id, and the earliest across batches takes precedence. A
    late-arriving input or an earlier output event therefore retracts the stored message. After a restart, the ids
    already seen are recovered from the table itself.
    """

    def __init__(self, warehouse: Warehouse, table: str = "live_messages"):
        self._sightings = ReducedTable(
            warehouse.table(table), messages.MESSAGE_KEY, messages.first_sightings
        )

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that upserts the first occurrence of each message in a batch."""
        return start_upserts(
            messages.get_message_occurrences(events), self._sightings, options
        )

    def read(self) -> DataFrame:
        """Return the current result of ``messages.deduplicate_messages``."""
        return messages.drop_echoed_inputs(self._sightings.read())


class StreamingThreads:
    """Maintains each thread's messages and summary from a stream of agent events.

    Messages are stored as table rows rather than as a single state value, so thread length is unbounded. A late
    event can reorder a whole request within its thread, so a summary must be recomputed from all of the thread's
    messages. To avoid doing that for a hot thread in every batch, summaries are materialized only every
    ``summarize_every`` batches, and those of threads updated since then are computed on read. Events are sorted by
    thread id, so reading a few threads does not require a full scan.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str = "live_threads",
        events_table: str = "thread_events",
        summarize_every: int = 16,
    ):
        require_at_least(1, summarize_every=summarize_every)
        self._summaries = KeyedTable(warehouse.table(table), ["thread_id"])
        self._events = warehouse.table(events_table)
        self._summarize_every = summarize_every

    def start(self, events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that appends deduplicated events. Previously seen keys are tracked in the state store."""
        thread_events = messages.thread_events(events)
        self._events.create(thread_events.schema.toNullable().toDDL())
        self._summaries.create(messages.summarize_threads(self._events.read()))
        return start(thread_events, self._events, self._store, options)

    def read(self) -> DataFrame:
        """Return the current result of ``messages.summarize_threads``."""
        stale_ids = self._touched_threads()
        return (
            self._summaries.read()
            .join(stale_ids, "thread_id", "left_anti")
            .unionByName(self._summarize(stale_ids))
        )

    def histories(self) -> DataFrame:
        """Return the current result of ``messages.build_thread_histories``."""
        return messages.build_thread_histories(self._events.read())

    def _store(self, batch: MicroBatch) -> None:
        append_and_compact(self._events, batch.rows, batch.receipt, order=["thread_id"])
        latest_version = self._events.version().number
        if latest_version - self._summarized().number >= self._summarize_every:
            self._summaries.upsert(
                self._summarize(self._touched_threads()),
                {_EVENTS_VERSION_KEY: latest_version},
            )

    def _summarized(self) -> TableVersion:
        """Return the events table version that the stored summaries reflect. Version 1 is the empty table."""
        return self._events.version(
            self._summaries.table.note(_EVENTS_VERSION_KEY) or 1
        )

    def _touched_threads(self) -> DataFrame:
        return (
            self._events.written_since(self._summarized())
            .select("thread_id")
            .distinct()
        )

    def _summarize(self, threads: DataFrame) -> DataFrame:
        return messages.summarize_threads(
            semi_join_with_pushdown(self._events.read(), threads, ["thread_id"])
        )
