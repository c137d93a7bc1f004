"""Exact batch nearest-neighbour search by cosine similarity over a table of questions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.vectors import is_valid_vector, to_unit_matrix
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.topk import SearchLimits, top_k
from ragloom.validation import require_at_least, require_non_blank

NUM_RESULTS = 5


@dataclass(frozen=True)
class NamedRetriever:
    """Configuration for one of an agent's retrievers: the index to query, and the chunk count and columns to return."""

    name: str
    num_results: int = NUM_RESULTS
    columns: tuple[str, ...] = ("content",)

    def __post_init__(self) -> None:
        require_non_blank(name=self.name)
        require_at_least(1, num_results=self.num_results)


def scope_column(within: str | None) -> Column:
    """Return the ``scope`` join key for questions and chunks: the ``within`` column, or a constant if it is None."""
    return (F.col(within).cast("string") if within else F.lit("")).alias("scope")


def cosine_scorer(item_vectors: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes double-precision cosine similarities in a single matrix multiplication."""
    item_matrix = to_unit_matrix(item_vectors).T
    return lambda query_vectors: to_unit_matrix(query_vectors) @ item_matrix


def find_nearest_chunks(
    questions: DataFrame,
    index: DataFrame,
    *,
    dimensions: int,
    k: int = NUM_RESULTS,
    columns: Sequence[str] = (),
    keys: Sequence[str] = ("question_id",),
    within: str | None = "retriever",
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return ``*keys, rank, id, *columns, score`` for the ``k`` chunks nearest to each question's ``embedding``.

    Each question is matched against the chunks with the same value in the ``within`` column, or against all
    chunks if ``within`` is None. Rows of either table without a valid embedding are ignored.
    """
    search_columns = {
        "group": F.col(within) if within else F.lit(0),
        "vector": F.when(
            is_valid_vector(F.col("embedding"), dimensions), F.col("embedding")
        ),
    }
    queries = questions.withColumns(search_columns)
    items = index.withColumns(search_columns)
    return with_chunk_columns(
        top_k(queries, items, cosine_scorer, keys=keys, k=k, limits=limits),
        index,
        columns,
    )


def with_chunk_columns(
    hits: DataFrame, chunks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the chunks' ``columns`` onto the final hits, so that the search itself never shuffles chunk text."""
    chunk_columns = [name for name in columns if name != "id"]
    if not chunk_columns:
        return hits
    hit_columns = [name for name in hits.columns if name != "score"]
    return skew_safe_join(hits, chunks.select("id", *chunk_columns), "id").select(
        *hit_columns, *chunk_columns, "score"
    )


def query_retrievers(
    questions: DataFrame,
    index: DataFrame,
    retrievers: Sequence[NamedRetriever],
    *,
    dimensions: int,
) -> DataFrame:
    """Run every question against every retriever in a single search, and return their hits without rank fusion.

    A column is null in the hits of any retriever that is not configured to return it.
    """
    names = [retriever.name for retriever in retrievers]
    if not names or len(set(names)) < len(names):
        raise ValueError("there must be at least one retriever, and no name twice")
    columns = sorted(
        {name for retriever in retrievers for name in retriever.columns} - {"id"},
        key=index.columns.index,
    )
    hits = find_nearest_chunks(
        questions.withColumn("retriever", F.explode(F.lit(names))),
        index.filter(F.col("retriever").isin(names)),
        dimensions=dimensions,
        k=max(retriever.num_results for retriever in retrievers),
        columns=columns,
        keys=("question_id", "retriever"),
    )

    def mask_column(column: str) -> Column:
        allowed_retrievers = [
            retriever.name for retriever in retrievers if column in retriever.columns
        ]
        return F.when(F.col("retriever").isin(allowed_retrievers), F.col(column)).alias(
            column
        )

    num_results = F.map_from_arrays(
        F.lit(names), F.lit([retriever.num_results for retriever in retrievers])
    )
    top_hits = hits.filter(F.col("rank") <= num_results[F.col("retriever")])
    return top_hits.select(
        "question_id", "retriever", "rank", "id", *map(mask_column, columns)
    )
