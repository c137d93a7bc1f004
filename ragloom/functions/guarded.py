"""Apply Python functions to a column with per-row error handling, so that one bad value cannot fail a job."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Limits memory use: as Python objects, a page and its result take several times their serialized size.
_MAX_BATCH_SIZE = 256


def attempt(helper: Callable[..., Any], *arguments: Any) -> tuple[Any, str | None]:
    """Call ``helper`` and return ``(result, None)``, or ``(None, error_message)`` if it raises."""
    try:
        return helper(*arguments), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def safe_apply(
    helper: Callable[[Any], Any], column: Column, result_type: str
) -> Column:
    """Apply ``helper`` to each value and return ``struct(result, error)``. Nulls are skipped and yield two nulls."""
    return safe_apply_batches(
        lambda items: [attempt(helper, item) for item in items],
        column,
        result_type,
        _MAX_BATCH_SIZE,
    )


def safe_apply_batches(
    batch_fn: Callable[[list], list[tuple]],
    column: Column,
    result_type: str,
    batch_size: int | None = None,
) -> Column:
    """Like ``safe_apply``, but ``batch_fn`` maps the non-null values of an Arrow batch to ``(result, error)`` pairs.

    If ``batch_size`` is set, each Arrow batch is processed in slices of at most that many rows.
    """
    schema = StructType.fromDDL(f"result {result_type}, error string")
    arrow_type = to_arrow_type(schema)

    def process_slice(batch_slice: pa.Array) -> pa.Array:
        values = batch_slice.to_pylist()
        results = iter(batch_fn([item for item in values if item is not None]))
        return pa.array(
            [(None, None) if item is None else next(results) for item in values],
            arrow_type,
        )

    def process_batch(batch: pa.Array) -> pa.Array:
        if batch_size is None or len(batch) <= batch_size:
            return process_slice(batch)
        return pa.concat_arrays(
            [
                process_slice(batch.slice(start, batch_size))
                for start in range(0, len(batch), batch_size)
            ]
        )

    # Mark the UDF as nondeterministic, or Spark evaluates it a second time when filtering on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(column)
