"""Exactly-once sinks for writing micro-batches to stored tables."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ragloom.operators.joins import semi_join_with_pushdown
from ragloom.sources.tables import CommitMetadata, Table
from ragloom.validation import require_at_least, require_non_blank

COMPACTION_FAN_IN = 16

_APPEND_COUNT_KEY = "appends"
_REVISION_COLUMN = "_revision"
_MAX_PARTITIONS = 2**31 - 1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a query. By default it processes all available data and stops.

    ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``. ``state_partitions`` cannot be changed
    after the first run, and defaults to the session's shuffle partition count.
    """

    checkpoint: str
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        require_non_blank(checkpoint=self.checkpoint)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, together with its stream id and batch id."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The commit metadata written with this batch's rows to make the write idempotent."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table, e.g. after a crash before checkpointing."""
        last_batch_id = table.note(self.stream)
        return last_batch_id is not None and last_batch_id >= self.number

    @contextmanager
    def cached(self) -> Iterator[DataFrame]:
        """Persist the batch's rows for the duration of a ``with`` block, so they are computed only once."""
        # Spark cannot self-join a cached plan that reports an output ordering. Coalescing clears that ordering.
        df = self.rows.coalesce(_MAX_PARTITIONS).persist()
        try:
            yield df
        finally:
            df.unpersist()


def append_and_compact(
    table: Table,
    df: DataFrame,
    metadata: CommitMetadata | None = None,
    *,
    fan_in: int = COMPACTION_FAN_IN,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    order: Sequence[str] = (),
) -> None:
    """Append rows and run tiered compaction, so the table does not accumulate one directory per batch.

    Every ``fan_in`` appends are compacted into one directory, every ``fan_in`` of those into another, and so on. Both
    the directory count and write amplification grow only logarithmically with the number of batches.
    Each file is sorted by the ``order`` columns.
    """

    def sort_partitions(unsorted_df: DataFrame) -> DataFrame:
        return unsorted_df.sortWithinPartitions(*order) if order else unsorted_df

    append_count = (table.note(_APPEND_COUNT_KEY) or 0) + 1
    table.append(
        sort_partitions(df), {**(metadata or {}), _APPEND_COUNT_KEY: append_count}
    )
    while append_count % fan_in == 0:
        version = table.version()
        to_compact = replace(version, folders=version.folders[-fan_in:])
        table.replace(
            sort_partitions(condense(table.read(to_compact))), only=to_compact
        )
        append_count //= fan_in


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only the changed rows, reads select the latest row per key, and compaction drops superseded
    rows. A null in one of the ``sticky`` columns preserves the previous value. Files are sorted by key, so looking
    up a few keys reads only a few Parquet pages.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        sticky: Sequence[str] = (),
        fan_in: int = COMPACTION_FAN_IN,
    ):
        require_at_least(2, fan_in=fan_in)
        self.table = table
        self._keys = list(keys)
        self._sticky = sticky
        self._fan_in = fan_in

    def create(self, template_df: DataFrame) -> None:
        """Create the table with the schema of ``template_df`` if it does not exist."""
        self.table.create(
            template_df.schema.toNullable().add(_REVISION_COLUMN, "long").toDDL()
        )

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Insert or update rows by key. Keys in ``df`` must be unique."""
        self.create(df)
        versioned = df.withColumn(
            _REVISION_COLUMN, F.lit(self.table.version().number).cast("long")
        )
        append_and_compact(
            self.table,
            versioned,
            metadata,
            fan_in=self._fan_in,
            condense=self._latest,
            order=self._keys,
        )

    def read(self, keys_of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the non-null keys in ``keys_of``."""
        stored = self.table.read()
        filtered = (
            stored
            if keys_of is None
            else semi_join_with_pushdown(stored, keys_of, self._keys)
        )
        return self._latest(filtered).select(stored.columns).drop(_REVISION_COLUMN)

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, aggregating each column separately to allow column pruning."""

        def latest_value(name: str) -> Column:
            revision = (
                F.when(F.isnotnull(name), F.col(_REVISION_COLUMN))
                if name in self._sticky
                else _REVISION_COLUMN
            )
            return F.max_by(name, revision).alias(name)

        return df.groupBy(self._keys).agg(
            *[latest_value(name) for name in df.columns if name not in self._keys]
        )


class ReducedTable(KeyedTable):
    """A keyed table whose current row per key is determined by a reduce function rather than by batch order.

    ``reduce`` must return one row per key and give the same result on partially reduced input, as a minimum does.
    The table then holds everything needed to merge later batches, so the streaming query can be stateless.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        fan_in: int = COMPACTION_FAN_IN,
    ):
        super().__init__(table, keys, fan_in=fan_in)
        self._reduce = reduce

    def upsert(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Merge ``df``, which may contain duplicate keys, with the stored rows using the reduce function."""
        super().upsert(self._reduce(df), metadata)

    def _latest(self, df: DataFrame) -> DataFrame:
        return self._reduce(df.drop(_REVISION_COLUMN)).withColumn(
            _REVISION_COLUMN, F.lit(None).cast("long")
        )


def start(
    stream: DataFrame,
    last_table: Table,
    write: Callable[[MicroBatch], None],
    options: StreamOptions,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write`` for each batch not yet committed to ``last_table``, which it must write last."""

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batches from a new checkpoint are not mistaken for replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = MicroBatch(batch_df, f"stream:{query_id}", batch_id)
        if batch.is_in(last_table):
            # Force evaluation with a no-op write: the state store is updated only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", options.checkpoint
    )
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, options.state_partitions or original_partitions)
    try:
        return (
            writer.trigger(**options.trigger).foreachBatch(write_idempotently).start()
        )
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def start_upserts(
    updates: DataFrame, target: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that syncs a keyed table with a streaming aggregation, upserting only each batch's updated keys.

    A ``ReducedTable`` performs the aggregation itself and takes unaggregated rows.
    """
    target.create(updates)
    return start(
        updates,
        target.table,
        lambda batch: target.upsert(batch.rows, batch.receipt),
        options,
        "update",
    )
