"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unpack_struct(struct_col: Column) -> Column:
    """Expand the fields of a struct into top-level columns in a ``select``.

    Unlike ``struct_col.*``, this prevents predicate pushdown from duplicating the expression that builds the
    struct when a downstream filter references one of its fields.
    """
    return F.inline(F.array(struct_col))
