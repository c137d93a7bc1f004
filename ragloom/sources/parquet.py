"""Shared Parquet writer configuration."""

from pyspark.sql import DataFrame, DataFrameWriter

_WRITE_OPTIONS = {
    # Keep row groups small: readers do expensive per-row work and cannot split a row group across tasks.
    "parquet.block.size": 4 << 20,
    # Output is only read after the write returns or a table version references it, so _SUCCESS is not needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def create_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that fails if the output directory exists, so it never overwrites data."""
    # Embedding values rarely repeat, and attempting dictionary encoding nearly doubles their write time.
    vector_cols = [name for name, dtype in df.dtypes if dtype == "array<float>"]
    encoding_options = {
        f"parquet.enable.dictionary#{name}.list.element": False for name in vector_cols
    }
    return df.write.format("parquet").options(**_WRITE_OPTIONS, **encoding_options)
