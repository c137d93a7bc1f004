"""Create a Spark session for the library, or configure an existing one."""

import io
import zipfile
from collections.abc import Mapping
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from ragloom.sources import files
from ragloom.sources.scratch import new_scratch_path

# Defaults that the jobs are designed around. Values already set on the session take precedence.
RUNTIME_SETTINGS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle later.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Python workers cannot spill, so limit Arrow batches of long texts by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The streaming jobs never evict keys, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# With one task per core, the files of a hot partition would be packed into a single task.
_SCAN_TASKS_PER_CORE = 4

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_prepared_sessions = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session in UTC. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("ragloom")
    if master:
        builder = builder.master(master)
    return prepare_session(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` and distribute this package to the executors. Repeated calls are no-ops."""
    if spark not in _prepared_sessions:
        scan_tasks = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        for key, value in {
            **RUNTIME_SETTINGS,
            "spark.sql.files.minPartitionNum": scan_tasks,
        }.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        _prepared_sessions.add(spark)
    if spark.sparkContext not in _prepared_sessions:
        _ship_package(spark)
        _prepared_sessions.add(spark.sparkContext)
    return spark


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that --py-files has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
