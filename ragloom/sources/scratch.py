"""Materialize intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ragloom.sources import files, parquet

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories, keyed by (application ID, checkpoint directory).
_application_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(files.make_temp_dir(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_get_application_dir(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and return a DataFrame that reads the result.

    This truncates the lineage of iterative jobs and avoids recomputing expensive steps for each consumer.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose results are deleted when the context exits.

    DataFrames used after the block must not depend on those results, so write them to a table or ``materialize`` them.
    """
    with files.own_folder(spark, _get_application_dir(spark)) as temp_dir:
        yield lambda rows: _write_and_reload(rows, f"{temp_dir}/{uuid4().hex}")


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = files.make_temp_dir(spark, checkpoint_dir)
    return _application_dirs[cache_key]


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # Shuffle files are not needed after the write, but Spark would otherwise keep them until garbage collection.
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        parquet.create_writer(rows).save(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
