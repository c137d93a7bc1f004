import pytest

from ragloom.session import build_session
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.tables import Table, Warehouse
from tests import awkward
from tests.support import SimulatedCrash, data_dir, make_dataframe


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to catch dates that are mistakenly computed in the session time zone.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", {**options, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(tmp_path_factory):
    """Return a directory of shuffled sf0.01 tables with extra nulls, duplicates and edge-case rows."""
    target = tmp_path_factory.mktemp("tables")
    awkward.write_edge_case_tables(data_dir("sf0.01"), target)
    return str(target)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with a declared schema from dicts or tuples. Omitted keys are null."""

    def build(name, rows):
        return make_dataframe(spark, SCHEMAS[name], rows)

    return build


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: make_dataframe(spark, schema, rows)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that injects a one-time crash just before a write to the named table is committed."""

    def inject_crash(table_name, skip=0):
        original_publish = Table._publish
        remaining_commits = [skip]

        def publish_or_crash(self, current, folders, metadata):
            if self.path.endswith(f"/{table_name}") and folders:
                remaining_commits[0] -= 1
                if remaining_commits[0] == -1:
                    raise SimulatedCrash(table_name)
            original_publish(self, current, folders, metadata)

        monkeypatch.setattr(Table, "_publish", publish_or_crash)

    return inject_crash
