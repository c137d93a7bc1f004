"""Streaming jobs that maintain the chunk tables and vector index, and run vector search for incoming questions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ragloom.functions.packing import ChunkSettings
from ragloom.functions.text import digest, is_blank
from ragloom.models.embedding import Embedder, embed
from ragloom.operators import chunking, indexing
from ragloom.operators.vector_search import NUM_RESULTS, find_nearest_chunks
from ragloom.sources.tables import Warehouse
from ragloom.streaming.sinks import (
    MicroBatch,
    KeyedTable,
    StreamOptions,
    append_and_compact,
    start,
)

log = logging.getLogger(__name__)

_N_IDS_KEY = "n_ids"


class StreamingChunks:
    """Maintains a chunk table from a stream of documents.

    A page's chunks are stored in a single row, so an update replaces all of them atomically, even if it yields no
    chunks. The row also holds the text selected by deduplication (the greatest per URL), so the query is stateless
    and duplicate or superseded texts are never chunked.
    """

    def __init__(self, warehouse: Warehouse, table: str = "live_chunks"):
        self._pages = KeyedTable(warehouse.table(table), ["url"])

    def start(
        self,
        documents: DataFrame,
        options: StreamOptions,
        settings: ChunkSettings = ChunkSettings(),
    ) -> StreamingQuery:
        """Start a query that chunks each page that is new or whose text sorts after the stored text."""

        def chunk_updated_pages(batch: MicroBatch) -> None:
            stored = self._pages.read(keys_of=batch.rows).select(
                "url", F.col("text").alias("stored")
            )
            candidates = chunking.deduplicate_documents(batch.rows).join(
                stored, "url", "left"
            )
            updated_pages = candidates.filter(
                F.isnull("stored") | (F.col("text") > F.col("stored"))
            )
            self._pages.upsert(
                chunking.chunk_pages(updated_pages, settings, carried=["text"]),
                batch.receipt,
            )

        self._pages.create(chunking.chunk_pages(documents, settings, carried=["text"]))
        return start(documents, self._pages.table, chunk_updated_pages, options)

    def read(self) -> DataFrame:
        """Return ``id, url, chunk_no, content`` for the current chunks."""
        return chunking.resolve_id_collisions(
            chunking.explode_chunks(self._pages.read()).drop("n_tokens")
        )

    def failures(self) -> DataFrame:
        """Return ``url, error`` for pages whose current text could not be chunked."""
        return self._pages.read().select("url", "error").dropna()


class StreamingChunkTable:
    """Maintains a chunk table from its change feed, compacting it to keep reads fast as batches accumulate.

    The state store holds the latest change per id, including deletes, so older changes that arrive late are ignored.
    """

    def __init__(
        self, warehouse: Warehouse, table: str = "live_chunk_table", fan_in: int = 4
    ):
        self._chunks = KeyedTable(warehouse.table(table), ["id"], fan_in=fan_in)

    def build(self, chunks: DataFrame) -> None:
        """Load the initial snapshot of chunks, unless the table is already populated."""
        if not self._chunks.table.has_rows():
            cdc_defaults = {
                "commit_version": F.lit(None).cast("bigint"),
                "deleted": F.lit(False),
            }
            self._chunks.upsert(
                chunks.withColumns(cdc_defaults), {_N_IDS_KEY: chunks.count()}
            )

    def start(self, changes: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that applies each batch of changes and then logs ``reading_cost``."""
        latest_changes = indexing.get_latest_changes(changes)
        self._chunks.create(latest_changes)
        return start(latest_changes, self._chunks.table, self._apply, options, "update")

    def read(self) -> DataFrame:
        """Return ``id, retriever, url, content, commit_version`` for the current chunks."""
        return self._chunks.read().filter(~F.col("deleted")).drop("deleted")

    def reading_cost(self) -> tuple[int, int]:
        """Return the number of files and superseded rows that a read must scan, using only metadata."""
        stored = self._chunks.table.read()
        return len(stored.inputFiles()), stored.count() - (
            self._chunks.table.note(_N_IDS_KEY) or 0
        )

    def _apply(self, batch: MicroBatch) -> None:
        with batch.cached() as changes:
            n_new = changes.join(
                self._chunks.read(keys_of=changes), "id", "left_anti"
            ).count()
            self._chunks.upsert(
                changes,
                {
                    **batch.receipt,
                    _N_IDS_KEY: (self._chunks.table.note(_N_IDS_KEY) or 0) + n_new,
                },
            )
        log.info(
            "after batch %d a reader opens %d files with %d superseded rows",
            batch.number,
            *self.reading_cost(),
        )


class StreamingIndex:
    """Maintains a vector index from the chunk table's change feed.

    The state store holds the latest change per id, including deletes, so older changes that arrive late are ignored.
    Each batch detects changed content by looking up the stored content digests for its ids.
    """

    def __init__(
        self, warehouse: Warehouse, model: Embedder, table: str = "live_index"
    ):
        self._index = KeyedTable(warehouse.table(table), ["id"], sticky=["embedding"])
        self._model = model

    def build(self, chunks: DataFrame) -> None:
        """Index the initial snapshot of chunks, unless the index is already populated."""
        if not self._index.table.has_rows():
            snapshot = chunks.withColumns(
                {"deleted": F.lit(False), "digest": digest(F.col("content"))}
            )
            self._index.upsert(indexing.with_embeddings(snapshot, self._model))

    def start(self, changes: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that merges each batch into the index. Rows with unchanged content are not re-embedded."""
        content = F.when(~F.col("deleted"), F.col("content"))
        latest_changes = indexing.get_latest_changes(changes).drop("commit_version")
        latest_changes = latest_changes.withColumns(
            {"content": content, "digest": digest(content)}
        )
        self._index.create(indexing.with_embeddings(latest_changes, self._model))
        return start(latest_changes, self._index.table, self._merge, options, "update")

    def read(self) -> DataFrame:
        """Return ``id, retriever, url, content, embedding`` for the current index."""
        embedding = F.when(~is_blank(F.col("content")), F.col("embedding")).alias(
            "embedding"
        )
        return (
            self._index.read()
            .filter(~F.col("deleted"))
            .select("id", *indexing.CHUNK_VALUE_COLUMNS, embedding)
        )

    def _merge(self, batch: MicroBatch) -> None:
        with batch.cached() as changes:
            stored = self._index.read(keys_of=changes).select(
                "id", F.col("digest").alias("stored_digest")
            )
            new_content = F.when(
                ~F.col("digest").eqNullSafe(F.col("stored_digest")), F.col("content")
            )
            updates = changes.join(stored, "id", "left").withColumn(
                "embedding", embed(new_content, self._model)
            )
            self._index.upsert(updates.drop("stored_digest"), batch.receipt)


class StreamingHits:
    """Finds and stores the nearest chunks for a stream of questions."""

    def __init__(self, warehouse: Warehouse, table: str = "live_hits"):
        self._hits = warehouse.table(table)

    def start(
        self,
        questions: DataFrame,
        index: DataFrame,
        options: StreamOptions,
        *,
        dimensions: int,
        k: int = NUM_RESULTS,
        columns: Sequence[str] = (),
    ) -> StreamingQuery:
        """Search ``index`` for each batch. A small batch reads only its retrievers' rows and does not shuffle them."""

        def append_hits(batch: MicroBatch) -> None:
            hits = find_nearest_chunks(
                batch.rows, index, dimensions=dimensions, k=k, columns=columns
            )
            append_and_compact(self._hits, hits, batch.receipt)

        index_columns_ddl = (
            index.select(*dict.fromkeys(["id", *columns])).schema.toNullable().toDDL()
        )
        self._hits.create(
            f"question_id bigint, rank int, {index_columns_ddl}, score double"
        )
        return start(questions, self._hits, append_hits, options)

    def read(self) -> DataFrame:
        """Return the hits for all questions processed so far."""
        return self._hits.read()
