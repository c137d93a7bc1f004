"""Join helpers for skewed keys and for looking up a few keys in a large table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to push down to a scan. Larger key sets touch most files anyway.
MAX_PUSHED_KEYS = 1024


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split a hot key across tasks.

    AQE splits a skewed join partition only if both sides are read directly from a shuffle.
    A side that was just aggregated by the join key keeps its partitioning, which silently disables
    skew handling. Adding the key's hash to the join keys forces a shuffle on each side, unless one of them
    is small enough to broadcast.

    An inner join can split either side. Left, semi and anti joins split only the left, so put the skewed side there.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (left, right))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``df`` is shuffled rather than broadcast, regardless of its size.

    A broadcast is collected on the driver. If every batch of a job is small enough to broadcast, the entire
    dataset would pass through the driver.
    """
    return df.hint("merge")


def push_down_key_filter(table: DataFrame, key: str, values: Collection) -> DataFrame:
    """Filter ``table`` to the given key values if there are few enough to push down, otherwise return it unchanged.

    Predicate pushdown lets Parquet skip row groups without these values. Use this before a join on ``key``,
    whose result it does not change.
    """
    return (
        table.filter(F.col(key).isin(list(values)))
        if len(values) <= MAX_PUSHED_KEYS
        else table
    )


def semi_join_with_pushdown(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a stored table whose non-null keys occur in ``keys_df``.

    The scan is pruned on the first key with ``push_down_key_filter``.
    """
    key_values = (
        keys_df.select(keys[0])
        .distinct()
        .limit(MAX_PUSHED_KEYS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    return skew_safe_join(
        push_down_key_filter(table, keys[0], key_values),
        keys_df.select(*keys),
        keys,
        "left_semi",
    )
