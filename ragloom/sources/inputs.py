"""Readers for the input tables."""

import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ragloom.session import prepare_session
from ragloom.sources import files
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.tables import Warehouse
from ragloom.validation import require_non_blank

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
# Below this many compressed bytes, the overhead of another task outweighs the added parallelism.
_MIN_TASK_BYTES = 256 << 10


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a directory of Parquet tables."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema.

    Set ``spread`` to repartition a small input ahead of expensive per-row processing.
    """
    path = input_path(data_dir, name)
    df = prepare_session(spark).read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_scan(df, path) if spread else df


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition the scan of ``path`` if it may have too few row groups to use all cores. Large scans are unchanged."""
    spark = df.sparkSession
    size_bytes = files.size_in_bytes(spark, path)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    min_scan_tasks = max(len(df.inputFiles()), size_bytes // _ROW_GROUP_BYTES)
    return (
        df.repartition(target_partitions) if target_partitions > min_scan_tasks else df
    )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded from the named inputs, so a job can run without modifying them."""
    warehouse = Warehouse.scratch(spark)
    for name in table_names:
        warehouse.table(name).create(SCHEMAS[name], seed=input_path(data_dir, name))
    return warehouse


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a ``catalog.schema.table`` name or a Parquet path. An existing path takes precedence."""
    require_non_blank(source=source)
    is_table = re.fullmatch(r"\w+\.\w+\.\w+", source) and not files.exists(
        spark, source
    )
    return spark.table(source) if is_table else spark.read.parquet(source)


def read_question_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or table of questions, which must have string ``request`` and ``expected_response`` columns."""
    questions = read_source(spark, path)
    for name in ("request", "expected_response"):
        if name not in questions.columns or not isinstance(
            questions.schema[name].dataType, StringType
        ):
            raise ValueError(f"{path} needs a string column named {name}")
    return questions


@dataclass(frozen=True)
class TraceColumns:
    """Mapping from the four standard trace columns to their names in a source table."""

    trace_id: str = "trace_id"
    question: str = "question"
    response: str = "response"
    ts: str = "ts"

    def __post_init__(self) -> None:
        require_non_blank(**asdict(self))

    def select(self, traces: DataFrame) -> DataFrame:
        """Select the four trace columns, aliased to their standard names."""
        escaped_names = {
            alias: source_col.replace("`", "``")
            for alias, source_col in asdict(self).items()
        }
        return traces.select(
            [
                F.col(f"`{source_col}`").alias(alias)
                for alias, source_col in escaped_names.items()
            ]
        )
