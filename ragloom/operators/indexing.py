"""Keep a vector index in sync with its chunk table: compute diffs, apply change feeds and validate embeddings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions import vectors
from ragloom.functions.text import digest
from ragloom.models.embedding import Embedder, embed

CHUNK_VALUE_COLUMNS = ["retriever", "url", "content"]
KEPT = "kept"

# The change types that determine a row's next state, in increasing order of precedence within a commit.
_APPLIED_CHANGE_TYPES = ["delete", "insert", "update_postimage"]


def with_embeddings(
    chunks: DataFrame, model: Embedder, text: str = "content"
) -> DataFrame:
    """Add an ``embedding`` column computed from a text column."""
    return chunks.withColumn("embedding", embed(F.col(text), model))


def compute_sync_actions(
    chunks: DataFrame, index: DataFrame, key: str, text: str, must_embed: Column
) -> DataFrame:
    """Compare chunk and index fingerprints in one join, and return ``key, action`` and the index row's ``file``.

    The action is inserted, deleted, reembedded (the text differs or ``must_embed`` is true for the index row),
    relabelled (another column differs) or kept.
    """
    fingerprint = _fingerprint(
        text, [name for name in chunks.columns if name not in (key, text)]
    )
    stored_df = index.select(
        key, "file", fingerprint.alias("stored"), must_embed.alias("must_embed")
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("wanted"), "deleted")
        .when(
            F.col("must_embed")
            | ~F.col("wanted.text").eqNullSafe(F.col("stored.text")),
            "reembedded",
        )
        .when(F.col("wanted.labels") != F.col("stored.labels"), "relabelled")
        .otherwise(KEPT)
    )
    joined_df = chunks.select(key, fingerprint.alias("wanted")).join(
        stored_df, key, "full"
    )
    return joined_df.select(key, action.alias("action"), "file")


def synced(
    chunks: DataFrame,
    index: DataFrame,
    changes: DataFrame,
    model: Embedder,
    key: str,
    text: str,
) -> DataFrame:
    """Apply ``changes``, the sync actions other than kept, to a subset of the index rows.

    Only inserted and reembedded rows are sent to the model. Relabelled rows reuse their stored embedding.
    """
    reused_embeddings = index.select(key, "embedding").join(
        changes.filter(F.col("action") == "relabelled"), key, "left_semi"
    )
    needs_embedding = F.col("action") != "relabelled"
    embedding = F.when(
        needs_embedding, embed(F.when(needs_embedding, F.col(text)), model)
    ).otherwise(F.col("embedding"))
    upserts = (
        chunks.join(changes, key)
        .join(reused_embeddings, key, "left")
        .withColumn("embedding", embedding)
    )
    return index.join(changes, key, "left_anti").unionByName(upserts.drop("action"))


def summarize_freshness(
    chunks: DataFrame, index: DataFrame, key: str = "id", text: str = "content"
) -> DataFrame:
    """Count current, missing, stale and orphaned index rows per retriever, and flag whether it is ``ready``."""
    fingerprint = _fingerprint(
        text, [name for name in chunks.columns if name not in (key, text)]
    )
    expected = F.col("wanted")
    stored = F.col("stored")
    joined_df = chunks.select(key, fingerprint.alias("wanted")).join(
        index.select(key, fingerprint.alias("stored")), key, "full"
    )
    counts = joined_df.groupBy(
        F.coalesce(expected, stored)["labels"]["retriever"].alias("retriever")
    ).agg(
        F.count_if(expected == stored).alias("n_current"),
        F.count_if(stored.isNull()).alias("n_missing"),
        F.count_if(expected != stored).alias("n_stale"),
        F.count_if(expected.isNull()).alias("n_orphaned"),
    )
    return counts.withColumn(
        "ready", F.col("n_missing") + F.col("n_stale") + F.col("n_orphaned") == 0
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the values, ``commit_version`` and ``deleted`` flag of the latest change per id. Supports streaming."""
    return _get_latest_per_id(_with_change_precedence(changes))


def apply_changes(chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the chunk table, recording the ``commit_version`` that last modified each row.

    Stored rows and changes are ordered by that version, and a stored row without one is superseded by any change.
    The merge is therefore a single aggregation, and ids with many changes are partially aggregated before the shuffle.
    """
    row_versions = _with_change_precedence(changes).unionByName(
        chunks.withColumn("deleted", F.lit(False)), allowMissingColumns=True
    )
    return _get_latest_per_id(row_versions).filter(~F.col("deleted")).drop("deleted")


def validate_embeddings(index: DataFrame, dimensions: int) -> DataFrame:
    """Add a validation ``verdict`` for each embedding and, if it is usable, its ``norm``."""
    validated_df = index.withColumn(
        "verdict", vectors.verdict(F.col("embedding"), dimensions)
    )
    return validated_df.withColumn(
        "norm",
        F.when(F.col("verdict") == vectors.USABLE, vectors.norm(F.col("embedding"))),
    )


def _fingerprint(text: str, metadata_cols: Sequence[str]) -> Column:
    """Build a struct of the text digest and metadata columns. Struct comparison is field by field and null-safe."""
    return F.struct(
        digest(F.col(text)).alias("text"), F.struct(*metadata_cols).alias("labels")
    )


def _with_change_precedence(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("change_type").isin(_APPLIED_CHANGE_TYPES)).select(
        "id",
        *CHUNK_VALUE_COLUMNS,
        "commit_version",
        F.array_position(F.lit(_APPLIED_CHANGE_TYPES), F.col("change_type")).alias(
            "strength"
        ),
        (F.col("change_type") == "delete").alias("deleted"),
    )


def _get_latest_per_id(row_versions: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("commit_version", "strength", "deleted", *CHUNK_VALUE_COLUMNS)
    ).alias("newest")
    output_cols = [
        f"newest.{name}" for name in (*CHUNK_VALUE_COLUMNS, "commit_version", "deleted")
    ]
    return row_versions.groupBy("id").agg(latest).select("id", *output_cols)
