"""Streaming sources for the input tables: file streams and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from ragloom.session import prepare_session
from ragloom.sources import files, parquet
from ragloom.sources.inputs import input_path, read_input
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.scratch import new_scratch_path
from ragloom.streaming.sinks import StreamOptions
from ragloom.validation import require_at_least

REPLAY_BATCHES = 3

_INPUT_BYTES_PER_STATE_PARTITION = 1 << 20


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of ``table_name``."""
    reader = prepare_session(spark).readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batches: int = REPLAY_BATCHES,
    *,
    at_least: bool = False
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``batches`` micro-batches, to backfill a streaming job.

    With ``at_least``, ``batches`` is a lower bound unless the table has fewer rows than that. A table with enough
    files is read in place. Otherwise its rows are first copied to a scratch directory and split across more files.
    """
    require_at_least(1, batches=batches)

    def get_batch_size(total: int) -> int:
        return max(1, total // batches if at_least else math.ceil(total / batches))

    path = input_path(data_dir, table_name)
    df = read_input(spark, data_dir, table_name)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark)
        parquet.create_writer(df).option(
            "maxRecordsPerFile", get_batch_size(df.count())
        ).save(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_file_stream(
        spark, path, table_name, get_batch_size(len(df.inputFiles()))
    )


def build_replay_options(
    spark: SparkSession, data_dir: str, *table_names: str
) -> StreamOptions:
    """Build replay options with a new checkpoint and a state partition count scaled to the tables' total size."""
    total_bytes = sum(
        files.size_in_bytes(spark, input_path(data_dir, name)) for name in table_names
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state_partitions = min(
        shuffle_partitions, 1 + total_bytes // _INPUT_BYTES_PER_STATE_PARTITION
    )
    return StreamOptions(new_scratch_path(spark), state_partitions=state_partitions)
