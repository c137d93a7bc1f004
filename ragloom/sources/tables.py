"""Versioned tables stored as immutable Parquet directories and tracked by numbered manifest files.

Plain Parquet cannot safely overwrite a table that is being read or recover from an interrupted write.
Each write therefore goes to a new directory and becomes visible only when the next manifest references it.
Data is never deleted, so a failed job leaves the previous version readable.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ragloom.session import prepare_session
from ragloom.sources import files, parquet
from ragloom.sources.catalog import CatalogName, parse_table_name, register_parquet_view
from ragloom.sources.scratch import new_scratch_path
from ragloom.validation import require_identifier, require_non_blank

CommitMetadata = Mapping[str, str | int | None]

_PARTITION_COLUMN = "partition_key"
_WRITE_DIR_PREFIX = "write="


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. ``notes`` holds commit metadata that tracks the progress of its writers."""

    number: int
    schema: dict
    partition_by: str | None
    folders: list[str]
    notes: dict


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet committed, so that a job can validate it first."""

    folder: str
    rows: DataFrame


class Table:
    """A versioned, single-writer table. Appends may run concurrently with a ``replace`` that specifies ``only``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        view: CatalogName | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = PurePosixPath(path).name
        self._partition_by = partition_by
        self._view = view
        self._newest_seen = 0

    @property
    def partition_by(self) -> str | None:
        """The table's partition column, or the configured one if the table does not exist yet."""
        current = self.version()
        return current.partition_by if current else self._partition_by

    def version(self, number: int | None = None) -> TableVersion | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        latest_number = self._newest_number()
        number = latest_number if number is None else number
        if not 1 <= number <= latest_number:
            return None
        return TableVersion(
            **json.loads(files.read_bytes(self.spark, self._pointer(number)))
        )

    def latest(self) -> TableVersion:
        """Return the latest version. Raise ``FileNotFoundError`` if the table does not exist."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.version() is not None

    def has_rows(self) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists() and not self.read().isEmpty()

    def note(self, key: str) -> str | int | None:
        """Return the latest commit metadata value for ``key``, or None if it is not set."""
        current = self.version()
        return current.notes.get(key) if current else None

    def create(self, schema_ddl: str, *, seed: str | None = None) -> "Table":
        """Create the table from a DDL schema if it does not exist. ``not null`` constraints are enforced on write.

        ``seed`` is a path to Parquet files with the initial data. They are referenced in place, never copied or modified.
        """
        if seed and self._partition_by:
            raise ValueError("a partitioned table cannot start from seed files")
        if not self.exists():
            data_paths = [files.qualify_path(self.spark, seed)] if seed else []
            self._publish(
                self._unpublished(StructType.fromDDL(schema_ddl)), data_paths, None
            )
        return self

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given version (the latest by default). Later writes do not affect it."""
        version = version or self.latest()
        return self._scan(version, version.folders).drop(_PARTITION_COLUMN)

    def read_with_files(self, version: TableVersion) -> DataFrame:
        """Read a version, adding a ``file`` column with each row's source file path."""
        return (
            self._scan(version, version.folders)
            .withColumn("file", F.col("_metadata.file_path"))
            .drop(_PARTITION_COLUMN)
        )

    def part_of(self, version: TableVersion, file_paths: Sequence[str]) -> TableVersion:
        """Return the version restricted to ``file_paths``, as reported by ``read_with_files``."""
        return replace(
            version,
            folders=sorted(
                unquote(file).removeprefix(f"{self.path}/") for file in file_paths
            ),
        )

    def written_since(self, base_version: TableVersion) -> DataFrame:
        """Return the current rows that were written after ``base_version``."""
        version = self.latest()
        new_paths = [
            data_path
            for data_path in version.folders
            if data_path not in base_version.folders
        ]
        return self._scan(version, new_paths).drop(_PARTITION_COLUMN)

    def read_partition(self, value: str | int) -> DataFrame:
        """Read the rows whose partition column equals ``value``, pruning all other partitions."""
        version = self.latest()
        if version.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        predicate = (F.col(_PARTITION_COLUMN) == _partition_dir_name(F.lit(value))) & (
            F.col(version.partition_by) == value
        )
        return (
            self._scan(version, version.folders)
            .filter(predicate)
            .drop(_PARTITION_COLUMN)
        )

    def draft(self, df: DataFrame, *, grouped: bool = False) -> StagedWrite:
        """Stage ``df`` without committing it. If the table exists, ``df`` must match its schema.

        Set ``grouped`` if ``df`` is already clustered by the partition column, to skip the rebalance shuffle.
        """
        version = self.version() or self._unpublished(df.schema.toNullable())
        df = _enforce_schema(df, StructType.fromJson(version.schema))
        write_dir = _WRITE_DIR_PREFIX + uuid4().hex
        if version.partition_by:
            keyed_df = df.withColumn(
                _PARTITION_COLUMN, _partition_dir_name(F.col(version.partition_by))
            )
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            keyed_df = (
                keyed_df if grouped else keyed_df.hint("rebalance", _PARTITION_COLUMN)
            )
            parquet.create_writer(keyed_df).partitionBy(_PARTITION_COLUMN).save(
                self._locate(write_dir)
            )
        else:
            parquet.create_writer(df).save(self._locate(write_dir))
        return StagedWrite(
            write_dir, self._scan(version, [write_dir]).drop(_PARTITION_COLUMN)
        )

    def append(
        self, data: DataFrame | StagedWrite, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Append ``data`` and record ``notes`` in one atomic commit. Return the appended rows as stored."""
        staged, current = self._ready(data)
        self._publish(current, [*current.folders, staged.folder], notes)
        return staged.rows

    def replace(
        self,
        data: DataFrame | StagedWrite,
        notes: CommitMetadata | None = None,
        *,
        only: TableVersion | None = None,
        sparing: TableVersion | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with ``data``. Return the new rows as stored.

        If ``only`` is given, just that version's rows are replaced and later appends are retained. The files
        in ``sparing``, a subset of the table returned by ``part_of``, are also retained.
        """
        staged, current = self._ready(data)
        replaced_paths = set((only or current).folders)
        if not replaced_paths <= set(current.folders):
            raise RuntimeError(
                f"{self.path} was replaced by another job after it was read"
            )
        retained_paths = [
            data_path
            for data_path in current.folders
            if data_path not in replaced_paths
        ]
        self._publish(
            current,
            [*retained_paths, *(sparing.folders if sparing else ()), staged.folder],
            notes,
        )
        return staged.rows

    def show_to_sql(self) -> None:
        """Refresh the table's catalog view, if it has one, to the latest version. Every commit does this automatically."""
        version = self._view and self.version()
        if not version:
            return
        managed_paths = [
            data_path
            for data_path in version.folders
            if data_path.startswith(_WRITE_DIR_PREFIX)
        ]
        sources = [
            (seed, [])
            for seed in version.folders
            if not seed.startswith(_WRITE_DIR_PREFIX)
        ]
        if self._scan(version, managed_paths).inputFiles():
            sources.append(
                (
                    self.path,
                    [
                        data_path if "/" in data_path else f"{data_path}/*"
                        for data_path in managed_paths
                    ],
                )
            )
        schema_dir = f"{self.path.rpartition('/')[0]}/_catalog"
        register_parquet_view(
            self.spark,
            self._view,
            StructType.fromJson(version.schema),
            sources,
            schema_dir,
        )

    def _pointer(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _newest_number(self) -> int:
        """Return the latest version number.

        Long-running streams produce many manifests, so list them once and then probe for newer ones.
        """
        if not self._newest_seen:
            manifest_path = files.find_last_glob_match(
                self.spark, f"{self.path}/_versions/*.json"
            )
            self._newest_seen = (
                int(PurePosixPath(manifest_path).stem) if manifest_path else 0
            )
        while files.exists(self.spark, self._pointer(self._newest_seen + 1)):
            self._newest_seen += 1
        return self._newest_seen

    def _unpublished(self, schema: StructType) -> TableVersion:
        return TableVersion(0, schema.jsonValue(), self._partition_by, [], {})

    def _ready(self, data: DataFrame | StagedWrite) -> tuple[StagedWrite, TableVersion]:
        staged = data if isinstance(data, StagedWrite) else self.draft(data)
        return staged, self.version() or self._unpublished(staged.rows.schema)

    def _publish(
        self, current: TableVersion, data_paths: list[str], notes: CommitMetadata | None
    ) -> None:
        number = current.number + 1
        merged_notes = {**current.notes, **(notes or {})}
        version = TableVersion(
            number, current.schema, current.partition_by, data_paths, merged_notes
        )
        files.create_file_atomically(
            self.spark, self._pointer(number), json.dumps(asdict(version)).encode()
        )
        self.show_to_sql()

    def _scan(self, version: TableVersion, data_paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        reader = self.spark.read
        if version.partition_by:
            schema = schema.add(_PARTITION_COLUMN, "string")
            reader = reader.option("basePath", self.path)
        return (
            reader.schema(schema)
            .parquet(*map(self._locate, data_paths))
            .select(schema.names)
        )

    def _locate(self, data_path: str) -> str:
        """Resolve a data path. Seed paths are absolute; managed paths are relative so a warehouse can be moved."""
        return (
            f"{self.path}/{data_path}"
            if data_path.startswith(_WRITE_DIR_PREFIX)
            else data_path
        )


class Warehouse:
    """A schema of named tables stored under ``<root>/<schema>``.

    A table named ``catalog.schema.table`` is stored under ``<root>/<catalog>.<schema>`` instead, and its latest
    version can be queried from SQL by that name.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = "assistant"):
        require_non_blank(root=root)
        self.spark = prepare_session(spark)
        self._root = files.qualify_path(spark, root)
        self.path = f"{self._root}/{require_identifier(schema)}"
        self._shown: set[CatalogName] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark))

    def create_schema(self) -> None:
        """Create the schema directory if it does not exist."""
        files.make_dirs(self.spark, self.path)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the named table, which need not exist. ``partition_by`` applies on the first write."""
        view = parse_table_name(name)
        if view is None:
            return Table(self.spark, f"{self.path}/{name}", partition_by)
        table = Table(self.spark, self._path_of(view), partition_by, view)
        if view not in self._shown:
            if not table.exists() and self.spark.catalog.tableExists(str(view)):
                raise ValueError(
                    f"{name} exists in the catalog, but is not a table of this warehouse"
                )
            # The catalog may be new, or a job may have failed between committing and refreshing the view.
            table.show_to_sql()
            self._shown.add(view)
        return table

    def read(self, name: str) -> DataFrame:
        """Load a table for read-only use. A three-part name may refer to any table in the catalog."""
        return (
            self.spark.table(str(parse_table_name(name)))
            if self.is_foreign(name)
            else self.table(name).read()
        )

    def is_foreign(self, name: str) -> bool:
        """Return whether ``name`` is a three-part name of a table that this warehouse does not manage."""
        view = parse_table_name(name)
        return view is not None and not files.exists(self.spark, self._path_of(view))

    def _path_of(self, view: CatalogName) -> str:
        return f"{self._root}/{view.catalog}.{view.schema}/{view.table}"


def _partition_dir_name(value: Column) -> Column:
    """Build a readable, path-safe directory name for any value, including empty, long and non-ASCII ones."""
    text = value.cast("string")
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9.]+", "-"), 1, 60)
    return F.concat_ws("-", slug, F.hex(F.xxhash64(text)))


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate column names and types immediately, and enforce ``not null`` constraints at write time."""
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if sorted(df.dtypes) != sorted(expected_dtypes.items()):
        raise ValueError(
            f"the table has the columns {expected_dtypes}, but the rows have {dict(df.dtypes)}"
        )

    def assert_not_null(name: str) -> Column:
        return F.coalesce(
            F.col(name), F.raise_error(f"column {name} must not be null")
        ).alias(name)

    return df.select(
        [
            field.name if field.nullable else assert_not_null(field.name)
            for field in schema
        ]
    )
