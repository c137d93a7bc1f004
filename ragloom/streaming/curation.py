"""Streaming jobs that incrementally maintain the flattened trace table and the approved traces."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ragloom.operators import reviews, traces
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.tables import Warehouse
from ragloom.streaming.sinks import (
    MicroBatch,
    KeyedTable,
    StreamOptions,
    append_and_compact,
    start,
    start_upserts,
)


class StreamingTraces:
    """Maintains the flattened trace table from a stream of raw traces.

    Previously seen ids are tracked in the state store, so deduplication never scans the table. The query must
    therefore be the table's only writer.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: str = "live_traces",
        dropped_table: str = "dropped_traces",
    ):
        self._traces = warehouse.table(table).create(SCHEMAS["production_traces"])
        self._dropped = warehouse.table(dropped_table).create(
            "trace_id string, drop_reason string"
        )

    def start(self, raw_traces: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that appends each trace exactly once, to either the trace table or the dropped table."""
        return start(traces.flatten(raw_traces), self._traces, self._append, options)

    def read(self) -> DataFrame:
        """Return ``trace_id, question, response, ts`` for all complete traces processed so far."""
        return self._traces.read()

    def dropped(self) -> DataFrame:
        """Return ``trace_id, drop_reason`` for the dropped traces."""
        return self._dropped.read()

    def _append(self, batch: MicroBatch) -> None:
        with batch.cached() as flattened:
            if not batch.is_in(self._dropped):
                append_and_compact(
                    self._dropped, traces.dropped(flattened), batch.receipt
                )
            append_and_compact(self._traces, traces.complete(flattened), batch.receipt)


class StreamingConsensus:
    """Maintains the approved traces and their consensus answers from a stream of reviews."""

    def __init__(self, warehouse: Warehouse, table: str = "live_candidates"):
        self._candidates = KeyedTable(warehouse.table(table), ["trace_id"])

    def start(
        self, submissions: DataFrame, options: StreamOptions, min_approvals: int = 1
    ) -> StreamingQuery:
        """Start a query that keeps one count and one selected answer per trace in state, however late reviews arrive."""
        return start_upserts(
            reviews.compute_consensus(submissions, min_approvals),
            self._candidates,
            options,
        )

    def read(self) -> DataFrame:
        """Return the current result of ``reviews.compute_consensus``."""
        return self._candidates.read()
