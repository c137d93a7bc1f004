"""Expose warehouse tables to SQL as views in the session catalog."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ragloom.validation import require_identifier


@dataclass(frozen=True)
class CatalogName:
    """A fully qualified ``catalog.schema.table`` name."""

    catalog: str
    schema: str
    table: str

    def __str__(self) -> str:
        return f"`{self.catalog}`.`{self.schema}`.`{self.table}`"


def parse_table_name(name: str | None) -> CatalogName | None:
    """Parse and lowercase a three-part table name. Return None for an unqualified name; raise for any other form."""
    parts = [require_identifier(part).lower() for part in (name or "").split(".")]
    if len(parts) not in (1, 3):
        raise ValueError(
            f"a table is named by one part or as catalog.schema.table, not {name!r}"
        )
    return CatalogName(*parts) if len(parts) == 3 else None


def register_parquet_view(
    spark: SparkSession,
    name: CatalogName,
    schema: StructType,
    sources: Sequence[tuple[str, Sequence[str]]],
    schema_dir: str,
) -> None:
    """Create or replace a view over the Parquet ``sources``, each a directory with optional relative glob patterns.

    If the catalog schema does not exist, it is created at ``schema_dir``. Store nothing else there, because
    dropping the schema deletes that directory.
    """
    columns = ", ".join(map(_quote_identifier, schema.names))
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    selects = [f"SELECT {null_columns} WHERE false"]
    for directory, patterns in sources:
        path = re.sub(r"([][{}*?\\])", r"\\\1", directory) + (
            f"/{{{','.join(patterns)}}}" if patterns else ""
        )
        selects.append(f"SELECT {columns} FROM parquet.{_quote_identifier(path)}")
    location = schema_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{name.catalog}`.`{name.schema}` LOCATION '{location}'"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(selects)}")


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
