"""Retrievers that take text queries and return chunk content, for use by agents and evaluations."""

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.models.embedding import Embedder
from ragloom.operators.cell_search import CellIndex
from ragloom.operators.indexing import with_embeddings
from ragloom.operators.joins import prevent_broadcast
from ragloom.operators.keyword_search import KeywordIndex, build_vocabulary
from ragloom.operators.vector_search import (
    NUM_RESULTS,
    NamedRetriever,
    find_nearest_chunks,
    with_chunk_columns,
)
from ragloom.sources.scratch import materialize, workspace


class Retriever(Protocol):
    """Retrieves chunks for a batch of queries with one join. ``identity`` changes whenever the settings do."""

    identity: str

    def __call__(self, queries: DataFrame) -> DataFrame:
        """Return ``query, rank, id``, the configured columns and ``score`` of the top chunks per distinct query."""


@dataclass(frozen=True)
class KeywordRetriever:
    """Exact keyword search that needs no embedding model. Set ``name`` to search only that retriever's chunks."""

    index: KeywordIndex
    num_results: int = NUM_RESULTS
    columns: tuple[str, ...] = ("content",)
    name: str | None = None

    @classmethod
    def over(
        cls,
        chunks: DataFrame,
        num_results: int = NUM_RESULTS,
        within: str | None = None,
    ) -> "KeywordRetriever":
        """Index all chunks with non-null content. The index lasts for the lifetime of the application."""
        with workspace(chunks.sparkSession) as store:
            vocabulary = store(build_vocabulary(chunks))
            return cls(
                KeywordIndex.build(
                    chunks, vocabulary, within=within, depth=num_results
                ),
                num_results,
            )

    @classmethod
    def each_over(
        cls, chunks: DataFrame, configs: list[NamedRetriever]
    ) -> list["KeywordRetriever"]:
        """Build one retriever per config, scoped to the chunks with that retriever name. All share one index."""
        matching_chunks = chunks.filter(
            F.col("retriever").isin([config.name for config in configs])
        )
        base_retriever = cls.over(
            matching_chunks,
            max(config.num_results for config in configs),
            within="retriever",
        )
        return [replace(base_retriever, **vars(config)) for config in configs]

    @property
    def identity(self) -> str:
        """A string that identifies the search type and its settings."""
        return repr(("keywords", self.num_results, self.columns, self.name))

    def __call__(self, queries: DataFrame) -> DataFrame:
        # The search repeats the join key for every query word, so use a hash instead of the possibly long text.
        keyed_queries = queries.select("query", F.sha2("query", 256).alias("key"))
        scoped_queries = (
            keyed_queries.withColumn(self.index.within, F.lit(self.name))
            if self.index.within
            else keyed_queries
        )
        hits = self.index.search(
            scoped_queries,
            text="query",
            k=self.num_results,
            columns=self.columns,
            keys=["key"],
        )
        return keyed_queries.join(prevent_broadcast(hits), "key").drop("key")


@dataclass(frozen=True)
class VectorRetriever:
    """Exact vector search that compares every query with every chunk. The index must be embedded with ``model``."""

    index: DataFrame
    model: Embedder
    num_results: int = NUM_RESULTS
    columns: tuple[str, ...] = ("content",)

    @classmethod
    def over(
        cls, chunks: DataFrame, model: Embedder, **options: object
    ) -> "VectorRetriever":
        """Embed all chunks with non-null content. The index lasts for the lifetime of the application."""
        return cls(
            materialize(
                _embed_with_fallback(
                    chunks.dropna(subset=["content"]), model, "content"
                )
            ),
            model,
            **options
        )

    @property
    def identity(self) -> str:
        """A string that identifies the search type and its settings."""
        return repr(("vectors", self.model.name, self.num_results, self.columns))

    def __call__(self, queries: DataFrame) -> DataFrame:
        options = {
            "k": self.num_results,
            "columns": self.columns,
            "keys": ["query"],
            "within": None,
        }
        embedded_queries = materialize(
            _embed_with_fallback(queries, self.model, "query")
        )
        return find_nearest_chunks(
            embedded_queries, self.index, dimensions=self.model.dimensions, **options
        )


@dataclass(frozen=True)
class ApproximateRetriever:
    """Approximate nearest neighbour search that skips most of the index while targeting roughly ``recall``."""

    index: CellIndex
    model: Embedder
    recall: float
    num_results: int = NUM_RESULTS
    columns: tuple[str, ...] = ("content",)

    @property
    def identity(self) -> str:
        """A string that identifies the search type and its settings."""
        return repr(
            ("cells", self.model.name, self.recall, self.num_results, self.columns)
        )

    def __call__(self, queries: DataFrame) -> DataFrame:
        embedded_queries = materialize(
            _embed_with_fallback(queries, self.model, "query")
        )
        hits = self.index.search(
            embedded_queries, recall=self.recall, k=self.num_results, keys=["query"]
        )
        return with_chunk_columns(hits, self.index.rows, self.columns)


def _embed_with_fallback(df: DataFrame, model: Embedder, text: str) -> DataFrame:
    """Embed the ``text`` column, falling back to an all-ones vector so blank queries and chunks can still match."""
    default_embedding = F.array_repeat(F.lit(1).cast("float"), model.dimensions)
    return with_embeddings(df, model, text).withColumn(
        "embedding", F.coalesce("embedding", default_embedding)
    )
