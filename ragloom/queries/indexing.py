"""Queries that build, sync and validate the vector index. A hashing embedder replaces the real embedding model."""

from pyspark.sql import DataFrame, SparkSession

from ragloom.models.embedding import HashingEmbedder
from ragloom.operators import indexing
from ragloom.plans import index as index_jobs
from ragloom.sources.inputs import input_path, read_input, create_scratch_warehouse
from ragloom.sources.schemas import EMBEDDING_DIMENSIONS
from ragloom.sources.tables import Warehouse
from ragloom.streaming.corpus import StreamingChunkTable, StreamingIndex
from ragloom.streaming.feeds import replay, build_replay_options

_MODEL = HashingEmbedder(EMBEDDING_DIMENSIONS)


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new vector index from all chunks."""
    chunks = read_input(spark, data_dir, "doc_chunks", spread=True)
    return index_jobs.build_index(Warehouse.scratch(spark), chunks, _MODEL)


def sync_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored index and return it with the action applied to each row."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    warehouse = create_scratch_warehouse(spark, data_dir, "chunk_index")
    synced = index_jobs.sync_index(warehouse, chunks, _MODEL).join(
        index_jobs.get_last_sync_changes(warehouse), "id", "left"
    )
    return synced.fillna(indexing.KEPT, ["action"]).select(
        *chunks.columns, "action", "embedding"
    )


def index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current, missing, stale and orphaned index rows per retriever."""
    return indexing.summarize_freshness(
        read_input(spark, data_dir, "doc_chunks"),
        read_input(spark, data_dir, "chunk_index"),
    )


def validate_index_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid embeddings and return the validation result for every stored embedding."""
    index = read_input(spark, data_dir, "chunk_index")
    validated = index_jobs.validate_index(
        Warehouse.scratch(spark), index, dimensions=EMBEDDING_DIMENSIONS
    )
    return validated.select("id", "retriever", "verdict", "norm")


def apply_chunk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the chunk table and return the updated table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table("doc_chunks").create(
        index_jobs.VERSIONED_CHUNK_SCHEMA, seed=input_path(data_dir, "doc_chunks")
    )
    return index_jobs.apply_change_feed(
        warehouse, read_input(spark, data_dir, "chunk_changes")
    )


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all chunks, apply their change feed as a stream and return the updated index."""
    index = StreamingIndex(Warehouse.scratch(spark), _MODEL)
    index.build(read_input(spark, data_dir, "doc_chunks", spread=True))
    changes = replay(spark, data_dir, "chunk_changes")
    index.start(
        changes, build_replay_options(spark, data_dir, "chunk_changes")
    ).awaitTermination()
    return index.read()


def stream_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in at least 20 micro-batches and return the stored chunk table."""
    chunk_table = StreamingChunkTable(Warehouse.scratch(spark))
    chunk_table.build(read_input(spark, data_dir, "doc_chunks"))
    changes = replay(spark, data_dir, "chunk_changes", batches=20, at_least=True)
    chunk_table.start(
        changes, build_replay_options(spark, data_dir, "chunk_changes")
    ).awaitTermination()
    return chunk_table.read()


def train_index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid index rows into 16 cells and return each row's cell and squared distance to its centroid."""
    index = read_input(spark, data_dir, "chunk_index")
    cell_index = index_jobs.partition_by_cell(
        Warehouse.scratch(spark), index, dimensions=EMBEDDING_DIMENSIONS, n_cells=16
    )
    return cell_index.rows.select(
        "id", "retriever", cell_index.rows.cell.cast("int"), "distance"
    )
