"""Streaming jobs that monitor the agent's tool usage."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ragloom.operators import tool_usage
from ragloom.sources.tables import Warehouse
from ragloom.streaming.sinks import KeyedTable, StreamOptions, start_upserts


class StreamingToolUsage:
    """Maintains tool-usage feedback from separate streams of traces and spans."""

    def __init__(self, warehouse: Warehouse, table: str = "live_tool_usage"):
        self._feedback = KeyedTable(warehouse.table(table), ["trace_id"])

    def start(
        self, raw_traces: DataFrame, spans: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start a query that scores each fully judged trace on arrival and updates it when tool calls arrive late."""
        verdicts = tool_usage.compute_usage_verdicts(raw_traces, spans).dropna(
            subset=["mistakes"]
        )
        return start_upserts(verdicts, self._feedback, options)

    def read(self) -> DataFrame:
        """Return the current ``trace_id, mistakes, passed, rationale`` rows."""
        return self._feedback.read()


class StreamingToolFailures:
    """Maintains daily call and failure counts per tool."""

    def __init__(self, warehouse: Warehouse, table: str = "live_tool_failures"):
        self._counts = KeyedTable(warehouse.table(table), ["call_date", "tool_name"])

    def start(self, spans: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that counts each call once under its start date, however late it arrives."""
        return start_upserts(
            tool_usage.compute_daily_failure_rates(spans), self._counts, options
        )

    def read(self) -> DataFrame:
        """Return the current ``call_date, tool_name, n_calls, n_failed, failure_rate`` rows."""
        return self._counts.read()
