"""Index jobs: build, sync, validate and partition the vector index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions import vectors
from ragloom.functions.packing import ChunkSettings
from ragloom.functions.text import truncate_tokens, is_blank
from ragloom.models.embedding import Embedder
from ragloom.operators import indexing
from ragloom.operators.cell_search import CellIndex
from ragloom.operators.keyword_search import KeywordIndex, build_vocabulary
from ragloom.operators.topk import ranking_score
from ragloom.operators.vector_search import (
    NUM_RESULTS,
    find_nearest_chunks,
    with_chunk_columns,
)
from ragloom.plans.corpus import CorpusTables, Crawl, prepare_corpus, refresh_chunks
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.scratch import materialize, workspace
from ragloom.sources.tables import CommitMetadata, Warehouse
from ragloom.validation import require_non_blank

INDEX_TABLE = "chunk_index"
CELL_TABLE = "cell_index"
VERSIONED_CHUNK_SCHEMA = f"{SCHEMAS['doc_chunks']}, commit_version bigint"
LAST_COMMIT_VERSION = "last_commit_version"

_MODEL_KEY = "model"
_CHUNKS_VERSION_KEY = "chunks_version"
_CENTRES_VERSION_KEY = "centres_version"
_CELL_SOURCE_KEY = "divided"
_PROBE_TOKENS = 30


def read_indexable_chunks(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a chunk table, deriving a missing ``retriever`` column from ``host`` or, failing that, the table name."""
    chunks = warehouse.read(table)
    if "retriever" in chunks.columns:
        return chunks
    return chunks.withColumn(
        "retriever", F.col("host") if "host" in chunks.columns else F.lit(table)
    ).drop("host")


def build_index(
    warehouse: Warehouse,
    chunks: DataFrame,
    model: Embedder,
    *,
    key: str = "id",
    text: str = "content",
    table: str = INDEX_TABLE,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Embed all chunks into an index partitioned by retriever and return it. An existing index is returned as is."""
    require_non_blank(key=key, text=text)
    index = warehouse.table(table, partition_by="retriever")
    if index.exists():
        return index.read()
    _require_unique_key(chunks, key)
    return index.replace(
        indexing.with_embeddings(chunks, model, text),
        {_MODEL_KEY: model.name, **(notes or {})},
    )


def sync_index(
    warehouse: Warehouse,
    chunks: DataFrame,
    model: Embedder,
    *,
    key: str = "id",
    text: str = "content",
    table: str = INDEX_TABLE,
    notes: CommitMetadata | None = None,
    retry_failed: bool = False,
) -> DataFrame:
    """Incrementally sync the index with the chunks, building it if it does not exist, and return it.

    Only new and changed texts are embedded, plus previously failed ones if ``retry_failed`` is set. A different model
    name re-embeds everything. Only files that contain a changed row are rewritten. The new version is validated against
    the chunks before it is committed. Use ``get_last_sync_changes`` to see what changed.
    """
    require_non_blank(key=key, text=text)
    index = warehouse.table(table)
    if not index.exists():
        return build_index(
            warehouse, chunks, model, key=key, text=text, table=table, notes=notes
        )
    _require_unique_key(chunks, key)
    snapshot = index.version()
    has_failed = F.isnull("embedding") & ~is_blank(F.col(text))
    must_embed = F.lit(index.note(_MODEL_KEY) not in (None, model.name)) | (
        F.lit(retry_failed) & has_failed
    )
    with workspace(warehouse.spark) as store:
        actions = store(
            indexing.compute_sync_actions(
                chunks, index.read_with_files(snapshot), key, text, must_embed
            )
        )
        is_change = F.col("action") != indexing.KEPT
        changes = warehouse.table(f"{table}_changes").replace(
            actions.filter(is_change).drop("file")
        )
        files = (
            actions.dropna(subset=["file"])
            .groupBy("file")
            .agg(F.bool_or(is_change))
            .collect()
        )
    changed_files = index.part_of(
        snapshot, [file for file, has_changed in files if has_changed]
    )
    unchanged_files = index.part_of(
        snapshot, [file for file, has_changed in files if not has_changed]
    )

    staged = index.draft(
        indexing.synced(chunks, index.read(changed_files), changes, model, key, text)
    )
    updated_index = index.read(unchanged_files).unionByName(staged.rows)
    if (
        stale := indexing.summarize_freshness(chunks, updated_index, key, text)
        .filter(~F.col("ready"))
        .first()
    ):
        raise RuntimeError(
            f"the chunks changed while {table} was being synced: {stale}"
        )
    index.replace(
        staged,
        {_MODEL_KEY: model.name, _CHUNKS_VERSION_KEY: None, **(notes or {})},
        only=snapshot,
        sparing=unchanged_files,
    )
    return updated_index


def get_last_sync_changes(warehouse: Warehouse, table: str = INDEX_TABLE) -> DataFrame:
    """Return the key and ``action`` of every row changed by the last index sync."""
    return warehouse.table(f"{table}_changes").read()


def update_index(
    warehouse: Warehouse,
    model: Embedder,
    chunks_table: str,
    index_table: str = INDEX_TABLE,
) -> DataFrame:
    """Sync the index, unless the last sync used the same chunk table, table version and model."""
    index = warehouse.table(index_table)
    version = f"{chunks_table}:{warehouse.table(chunks_table).latest().number}"
    if (
        index.note(_CHUNKS_VERSION_KEY) == version
        and index.note(_MODEL_KEY) == model.name
    ):
        return index.read()
    chunks = read_indexable_chunks(warehouse, chunks_table)
    return sync_index(
        warehouse,
        chunks,
        model,
        table=index_table,
        notes={_CHUNKS_VERSION_KEY: version},
    )


def require_same_embedding_model(
    warehouse: Warehouse, model: Embedder, table: str = INDEX_TABLE
) -> None:
    """Refuse to search an index with another model than the one that it records. The hits would be arbitrary."""
    stored_model = (
        None if warehouse.is_foreign(table) else warehouse.table(table).note(_MODEL_KEY)
    )
    if stored_model not in (None, model.name):
        raise ValueError(
            f"{table} was embedded by {stored_model}, not by {model.name}; sync it first"
        )


def refresh_corpus(
    warehouse: Warehouse,
    crawl: Crawl,
    model: Embedder,
    *,
    run_id: str,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
    index_table: str = INDEX_TABLE,
) -> DataFrame:
    """Recrawl, re-chunk stale pages, re-embed stale chunks, and return the index.

    Changing the settings invalidates every page, and changing the model invalidates every chunk. Rerunning with the
    same ``run_id`` resumes from the first unfinished task.
    """
    require_non_blank(run_id=run_id)
    refresh_chunks(warehouse, crawl, settings, tables, run_id=run_id)
    return update_index(warehouse, model, tables.chunks, index_table)


def apply_change_feed(
    warehouse: Warehouse, changes: DataFrame, *, table: str = "doc_chunks"
) -> DataFrame:
    """Merge a change feed into a chunk table, record the last applied version, and return the table.

    No tombstones are kept for deleted ids. Use the streaming job for a feed that arrives in out-of-order batches.
    """
    chunks = warehouse.table(table).create(VERSIONED_CHUNK_SCHEMA)
    last_applied_version = F.greatest(
        F.max("commit_version"), F.lit(chunks.note(LAST_COMMIT_VERSION))
    )
    metadata = {LAST_COMMIT_VERSION: changes.agg(last_applied_version).first()[0]}
    return chunks.replace(indexing.apply_changes(chunks.read(), changes), metadata)


def validate_index(
    warehouse: Warehouse,
    index: DataFrame,
    *,
    dimensions: int,
    usable_table: str = "usable_index",
    quarantine_table: str = "index_quarantine",
) -> DataFrame:
    """Normalize and store valid embeddings, and quarantine the rest. Return both, with ``verdict`` and ``norm``."""
    usable = warehouse.table(usable_table)
    quarantine = warehouse.table(quarantine_table)
    validated = indexing.validate_embeddings(index, dimensions)
    is_valid = F.col("verdict") == vectors.USABLE
    normalized = validated.filter(is_valid).withColumn(
        "embedding", vectors.scale_vector(F.col("embedding"), F.col("norm"))
    )
    return usable.replace(normalized).unionByName(
        quarantine.replace(validated.filter(~is_valid))
    )


def partition_by_cell(
    warehouse: Warehouse,
    index: DataFrame,
    *,
    dimensions: int,
    n_cells: int | None = None,
    within: str | None = None,
    table: str = CELL_TABLE,
    notes: CommitMetadata | None = None,
) -> CellIndex:
    """Train cells, write their centroids to ``<table>_centres``, and lay out the index for per-cell reads.

    With an explicit ``n_cells``, each cell is a partition. Otherwise the cell count scales with the index, and rows are
    clustered by cell within the data files.
    """
    cell_table = warehouse.table(table, "cell" if n_cells else None)
    centroid_table = warehouse.table(f"{table}_centres")

    def store_rows(assigned: DataFrame) -> DataFrame:
        layout = {
            _CENTRES_VERSION_KEY: centroid_table.version().number,
            "dimensions": dimensions,
            "within": within,
        }
        return cell_table.replace(
            cell_table.draft(assigned, grouped=True), {**layout, **(notes or {})}
        )

    writers = {"store_cells": centroid_table.replace, "store_rows": store_rows}
    return CellIndex.build(index, dimensions, n_cells, within=within, **writers)


def load_cell_index(warehouse: Warehouse, table: str = CELL_TABLE) -> CellIndex:
    """Load the cell index with the version of the centroids that was used to assign its rows."""
    cell_table = warehouse.table(table)
    centroid_table = warehouse.table(f"{table}_centres")
    snapshot = cell_table.version()
    assigned = cell_table.read(snapshot)
    metadata = snapshot.notes
    centroids = centroid_table.read(
        centroid_table.version(metadata[_CENTRES_VERSION_KEY])
    )
    return CellIndex(centroids, assigned, metadata["dimensions"], metadata["within"])


def get_or_build_cell_index(
    warehouse: Warehouse,
    index_table: str = INDEX_TABLE,
    *,
    dimensions: int,
    within: str | None = None,
) -> CellIndex:
    """Return the cell index cached in ``<index_table>_cells``, rebuilding it if the index or the settings changed."""
    index = warehouse.table(index_table)
    table = f"{index_table}_cells"
    cache_key = f"{index.latest().number}:{dimensions}:{within}"
    if warehouse.table(table).note(_CELL_SOURCE_KEY) == cache_key:
        return load_cell_index(warehouse, table)
    options = {
        "dimensions": dimensions,
        "within": within,
        "table": table,
        "notes": {_CELL_SOURCE_KEY: cache_key},
    }
    return partition_by_cell(warehouse, index.read(), **options)


def build_keyword_index(
    warehouse: Warehouse, chunks: DataFrame, *, table: str = "vocabulary"
) -> KeywordIndex:
    """Compute and store the corpus term statistics, and return a keyword index backed by the stored table."""
    return KeywordIndex.build(
        chunks, warehouse.table(table).replace(build_vocabulary(chunks))
    )


def run_crawl_and_search(
    warehouse: Warehouse,
    crawl: Crawl,
    model: Embedder,
    *,
    run_id: str,
    k: int = NUM_RESULTS,
    recall: float = 1,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
    index_table: str = INDEX_TABLE,
) -> DataFrame:
    """Ingest, chunk and index every host, then search for each page using its leading tokens as the query.

    Returns ``probe_url, rank, url, chunk_no, score``. A page missing from its own hits has poor retrievability.
    By default the search is exact: each page is compared with every chunk of its host. A ``recall`` below 1 clusters
    each host into cells and probes a subset. It is a target, not a guarantee, and actual recall drops as a host grows.
    Rerunning with the same ``run_id`` resumes from the first unfinished task.
    """
    prepare_corpus(warehouse, crawl, run_id=run_id, settings=settings, tables=tables)
    chunks = update_index(warehouse, model, tables.chunks, index_table)

    probe_texts = chunks.filter(F.col("chunk_no") == 0).select(
        F.col("url").alias("probe_url"),
        "retriever",
        truncate_tokens(F.col("content"), _PROBE_TOKENS).alias("content"),
    )
    probes = materialize(indexing.with_embeddings(probe_texts, model).drop("content"))
    if recall == 1:
        hits = find_nearest_chunks(
            probes, chunks, dimensions=model.dimensions, k=k, keys=["probe_url"]
        )
    else:
        cell_index = get_or_build_cell_index(
            warehouse, index_table, dimensions=model.dimensions, within="retriever"
        )
        hits = cell_index.search(probes, recall=recall, k=k, keys=["probe_url"])
    return (
        with_chunk_columns(hits, chunks, ["url", "chunk_no"])
        .drop("id")
        .withColumn("score", ranking_score())
    )


def _require_unique_key(chunks: DataFrame, key: str) -> None:
    violations = (
        chunks.groupBy(key).count().filter(F.isnull(key) | (F.col("count") > 1))
    )
    if violation := violations.first():
        raise ValueError(
            f"{key} must be unique and never null, but {violation['count']} rows have {violation[key]}"
        )
