from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ragloom.sources import files
from ragloom.sources.inputs import read_question_file
from ragloom.sources.scratch import materialize, get_checkpoint_dir, workspace
from ragloom.sources.tables import Warehouse
from tests.support import SimulatedCrash, collect_sorted_tuples

TABLE_SCHEMA = "id int not null, name string"


def test_create_makes_empty_table_and_is_idempotent(warehouse, frame):
    table = warehouse.table("things")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create(TABLE_SCHEMA).exists() and not table.has_rows()
    table.append(frame("name string, id int", [("a", 1)]))
    assert collect_sorted_tuples(table.create(TABLE_SCHEMA).read()) == [(1, "a")]


def test_replace_from_own_snapshot_keeps_snapshot_readable(warehouse, frame):
    table = warehouse.table("things")
    snapshot_df = table.replace(frame(TABLE_SCHEMA, [(1, "a")]), {"first": 1})
    table.replace(snapshot_df.withColumn("name", F.upper("name")), {"second": "x"})
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "a")], [(1, "A")])
    assert (table.note("first"), table.note("second"), table.note("third")) == (
        1,
        "x",
        None,
    )


def test_interrupted_write_preserves_previous_version(warehouse, frame, stop_before):
    table = warehouse.table("things")
    table.replace(frame(TABLE_SCHEMA, [(1, "a")]))
    stop_before("things")
    with pytest.raises(SimulatedCrash):
        table.replace(frame(TABLE_SCHEMA, [(2, "b")]), {"done": 1})
    assert (
        collect_sorted_tuples(table.read()) == [(1, "a")] and table.note("done") is None
    )


@pytest.mark.parametrize(
    "columns", ["id int", "id int, name string, extra int", "id bigint, name string"]
)
def test_append_rejects_schema_mismatch(warehouse, frame, columns):
    with pytest.raises(ValueError, match="columns"):
        warehouse.table("things").create(TABLE_SCHEMA).append(frame(columns, []))


def test_append_rejects_nulls_in_non_nullable_columns(warehouse, frame):
    table = warehouse.table("things").create(TABLE_SCHEMA)
    with pytest.raises(Exception, match="column id must not be null"):
        table.append(frame(TABLE_SCHEMA, [(1, None), (None, "b")]))
    assert not table.has_rows()


def test_replacing_one_version_keeps_later_appends(warehouse, frame):
    table = warehouse.table("things")
    table.append(frame(TABLE_SCHEMA, [(1, "old")]))
    read_version = table.version()
    table.append(frame(TABLE_SCHEMA, [(2, "late")]))
    assert collect_sorted_tuples(table.written_since(read_version)) == [(2, "late")]
    table.replace(frame(TABLE_SCHEMA, [(1, "new")]), only=read_version)
    assert collect_sorted_tuples(table.read()) == [(1, "new"), (2, "late")]
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(frame(TABLE_SCHEMA, [(1, "stale")]), only=read_version)


def test_arbitrary_partition_values_round_trip_and_support_pruning(warehouse, frame):
    names = ["", "a", "A", "a/b=%", "検索" * 200, None]
    table = warehouse.table("things", partition_by="name")
    table.append(frame(TABLE_SCHEMA, enumerate(names)))
    table.append(frame(TABLE_SCHEMA, [(9, "a")]))
    assert collect_sorted_tuples(warehouse.table("things").read()) == [
        *enumerate(names),
        (9, "a"),
    ]
    assert collect_sorted_tuples(table.read_partition("")) == [(0, "")]

    for path in Path(table.path.removeprefix("file:")).glob(
        "*/partition_key=A-*/*.parquet"
    ):
        path.write_bytes(b"deliberately corrupted for the test")
    assert collect_sorted_tuples(table.read_partition("a")) == [(1, "a"), (9, "a")]


def test_seed_files_are_never_modified(spark, warehouse, frame, tmp_path):
    seed_path = str(tmp_path / "seed")
    frame(TABLE_SCHEMA, [(1, "a")]).write.parquet(seed_path)
    table = warehouse.table("things").create(TABLE_SCHEMA, seed=seed_path)
    table.append(frame(TABLE_SCHEMA, [(2, "b")]))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    table.replace(frame(TABLE_SCHEMA, []))
    assert collect_sorted_tuples(spark.read.parquet(seed_path)) == [(1, "a")]


@pytest.mark.parametrize("name", ["", " ", "../up", "a.b", "a..b", None])
def test_rejects_unsafe_names(spark, warehouse, tmp_path, name):
    with pytest.raises(ValueError):
        warehouse.table(name)
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), name)


def test_catalog_view_exposes_only_current_rows(spark, frame, tmp_path):
    name = "spark_catalog.shown.things"
    other_root = str(tmp_path / "elsewhere")
    table = Warehouse(spark, str(tmp_path)).table(name).create(TABLE_SCHEMA)
    assert collect_sorted_tuples(spark.table(name)) == []
    table.replace(frame(TABLE_SCHEMA, [(1, "old")]))
    table.replace(frame(TABLE_SCHEMA, [(1, "new")]))
    table.append(frame(TABLE_SCHEMA, [(2, "more")]))
    assert collect_sorted_tuples(spark.sql(f"SELECT * FROM {name}")) == [
        (1, "new"),
        (2, "more"),
    ]

    other_warehouse = Warehouse(spark, other_root)
    assert other_warehouse.read(name).count() == 2
    with pytest.raises(ValueError, match="not a table of this warehouse"):
        other_warehouse.table(name)
    spark.sql(f"DROP VIEW {name}")
    Warehouse(spark, str(tmp_path)).table(name)
    assert spark.table(name).count() == 2


def test_workspace_deletes_its_files_on_exit(spark):
    with workspace(spark) as store:
        paths = [
            Path(file.removeprefix("file://"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert all(path.exists() for path in paths)
    assert paths and not any(path.exists() for path in paths)


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "pointer")
    files.create_file_atomically(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.create_file_atomically(spark, path, b"second")
    assert files.read_bytes(spark, path) == b"first"


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "columns", ["request string", "request int, expected_response string"]
)
def test_question_file_requires_both_string_columns(spark, frame, tmp_path, columns):
    frame(columns, []).write.parquet(str(tmp_path / "questions"))
    with pytest.raises(ValueError, match="string column"):
        read_question_file(spark, str(tmp_path / "questions"))
