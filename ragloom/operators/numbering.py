"""Exact row numbering for tables and groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ragloom.sources.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def get_top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order`` with a 1-based ``position``. Each task emits only its top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, *, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, beginning at ``start``.

    Each task sorts and numbers one range partition. Only the partition sizes, one row per task, are moved to a
    single partition to compute the offsets.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = _freeze_ranges(sorted_rows.withColumn("_place", row_index))
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", _cumulative_offset(Window.orderBy("_range")))
    )
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_offset") + F.col("_place") + start).alias(name)
    )


def number_within_groups(
    df: DataFrame, group: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Assign consecutive 0-based row numbers by ``order`` within each non-null ``group``.

    A skewed group is split across range partitions that are numbered independently. Only the first and last group
    of a partition can extend into another, so at most two offsets per partition are broadcast.
    """
    partitioned = _freeze_ranges(df.repartitionByRange(group, *order))
    group_count = F.struct(group, "count")
    offsets = (
        partitioned.groupBy("_range", group)
        .count()
        .groupBy("_range")
        .agg(
            F.array_distinct(F.array(F.min(group_count), F.max(group_count))).alias(
                "edges"
            )
        )
        .select("_range", F.inline("edges"))
        .select(
            "_range",
            group,
            _cumulative_offset(Window.partitionBy(group).orderBy("_range")),
        )
    )
    row_index = (
        F.row_number().over(Window.partitionBy("_range", group).orderBy(*order)) - 1
    )
    with_offsets = partitioned.join(F.broadcast(offsets), ["_range", group], "left")
    return with_offsets.select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + row_index).alias(name)
    )


def _freeze_ranges(partitioned: DataFrame) -> DataFrame:
    # Range boundaries are sampled, so partition sizes and row numbers agree only if both read the same materialized rows.
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def _cumulative_offset(window: WindowSpec) -> Column:
    return (F.sum("count").over(window) - F.col("count")).alias("_offset")
