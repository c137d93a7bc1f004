"""Shared test helpers for building small tables, reading test data and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def data_dir(name: str) -> str:
    """Return the path of the named dataset directory under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_rows(dataset_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet table without using Spark."""
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def make_arrow_table(schema_ddl: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a DDL schema, making all columns nullable."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl).toNullable())
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples of Python values."""
    return sort_rows((df.select(*columns) if columns else df).toArrow().to_pylist())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them, rounding floats in the sort key so precision noise does not affect order."""
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(actual_df: DataFrame, expected: Iterable) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats to nine digits."""
    actual_rows = collect_sorted_tuples(actual_df)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, dataset_dir: str) -> None:
    """Assert that the columns and rows match the result of running ``sql`` in DuckDB on the dataset's tables."""
    with duckdb.connect() as connection:
        for table_path in Path(dataset_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
