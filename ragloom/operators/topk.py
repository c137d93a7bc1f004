"""Exact top-k join: find the highest-scoring items in each query's group.

Query-item pairs are never materialized as rows. They are scored as matrices inside tasks, and only each
task's top ``k`` per query reach the final ranking. The join strategy depends on the size of the queries:

* If the queries fit within the broadcast threshold, they are broadcast and the items are scanned without a shuffle.
* Otherwise both sides are shuffled into tiles of bounded size, which spreads a skewed group across many tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ragloom.operators.joins import push_down_key_filter, skew_safe_join
from ragloom.sources.scratch import materialize
from ragloom.validation import require_at_least


class SparseScores(NamedTuple):
    """Scores of the candidate query-item pairs only, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray


# A scorer takes a batch of item vectors and returns a function that maps a batch of query vectors to
# a score matrix, with one row per query and one column per item.
ScoreFn = Callable[[pa.Array], np.ndarray | SparseScores]
ScoreFnFactory = Callable[[pa.Array], ScoreFn]

# Rank by score rounded to this many decimals, then by id, so floating-point noise cannot reorder tied items.
_SCORE_DECIMALS = 6

_MAX_SCORES_PER_BATCH = 2 << 20
_MAX_ITEM_BYTES_PER_BATCH = 5 << 20
_SEGMENT_SIZE = 64
_MAX_BROADCAST_GROUPS = 100_000


@dataclass(frozen=True)
class SearchLimits:
    """Broadcast threshold for queries in bytes, and the target number of query and item rows per tile."""

    broadcast_bytes: int = 16 << 20
    tile_queries: int = 8192
    tile_items: int = 16384


def top_k(
    queries: DataFrame,
    items: DataFrame,
    scorer: ScoreFnFactory,
    *,
    keys: Sequence[str],
    k: int,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return ``*keys, rank, id, score`` for the top ``k`` items per query, with ranks starting at 1.

    Queries have columns ``*keys, group, vector`` and items have ``id, group, vector``. A query with several rows
    searches several groups, and its results are ranked across them. Rows with a null group or vector are ignored.
    """
    require_at_least(1, k=k)
    queries = queries.select(*keys, "group", "vector").where(F.isnotnull("group"))
    items = items.select("id", "group", "vector").where(F.isnotnull("group"))
    schema = (
        StructType([*queries.select(*keys).schema, items.schema["id"]])
        .add("score", "double")
        .toNullable()
    )

    def search_fn(
        query_table: pa.Table, item_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for item_batch in _iter_item_batches(item_table):
            sorted_items = item_batch.sort_by("id")
            ids = sorted_items["id"].combine_chunks()
            score_fn = scorer(sorted_items["vector"].combine_chunks())
            yield from top_k_in_tile(query_table, ids, score_fn, keys, k)

    if _size_in_bytes(queries) <= limits.broadcast_bytes:
        candidates = _search_with_broadcast(
            _drop_null_vectors(queries), _drop_null_vectors(items), search_fn, schema
        )
    else:
        candidates = _search_in_tiles(queries, items, search_fn, schema, keys, limits)
    return ranked(candidates, keys, k)


def ranked(scored_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return ``*keys, rank, id, score`` for each query's top ``k`` rows, breaking ties by ascending id."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(ranking_score().desc(), "id")
    )
    return scored_df.select(*keys, rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def ranking_score() -> Column:
    """Return ``score`` rounded to the ranking precision, so that it is non-increasing with rank."""
    return F.rint(F.col("score") * 10**_SCORE_DECIMALS) / 10**_SCORE_DECIMALS


def _drop_null_vectors(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("vector"))


def _size_in_bytes(queries: DataFrame) -> int:
    element_type = queries.schema["vector"].dataType.elementType
    element_bytes = 8 * len(element_type) if isinstance(element_type, StructType) else 8
    key_text = F.concat_ws(
        "",
        *[F.col(name).cast("string") for name in queries.columns if name != "vector"],
    )
    row_bytes = (
        F.size("vector").cast("long") * element_bytes
        + F.octet_length(key_text)
        + 8 * len(queries.columns)
    )
    return _drop_null_vectors(queries).agg(F.sum(row_bytes)).first()[0] or 0


def _search_with_broadcast(
    queries: DataFrame, items: DataFrame, search_fn: Callable, schema: StructType
) -> DataFrame:
    queries_by_group = dict(_split_by_group(queries.toArrow()))
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries_by_group)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, group_items in _split_by_group(pa.table(batch)):
                if group in broadcast_queries.value:
                    yield from search_fn(broadcast_queries.value[group], group_items)

    return push_down_key_filter(items, "group", queries_by_group).mapInArrow(
        search_partition, schema
    )


def _split_by_group(table: pa.Table) -> Iterator[tuple[object, pa.Table]]:
    groups = table["group"].to_pandas()
    group_tables = map(table.take, groups.groupby(groups).indices.values())
    return (
        (group_table["group"][0].as_py(), group_table) for group_table in group_tables
    )


def _search_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    search_fn: Callable,
    schema: StructType,
    keys: Sequence[str],
    limits: SearchLimits,
) -> DataFrame:
    """Search each group as a grid of tiles.

    Each query is hashed to one grid row and each item to one grid column, so every pair is scored exactly once.
    """
    combined_df = queries.select("group", F.lit(True).alias("asks")).unionByName(
        items.select("group", F.lit(False).alias("asks"))
    )
    grid_sizes = combined_df.groupBy(F.xxhash64("group").alias("grid")).agg(
        F.ceil(F.count_if("asks") / limits.tile_queries).alias("row"),
        F.ceil(F.count_if(~F.col("asks")) / limits.tile_items).alias("column"),
    )
    grid_sizes = materialize(grid_sizes.where(F.least("row", "column") > 0))
    can_broadcast = grid_sizes.count() <= _MAX_BROADCAST_GROUPS

    def group_by_tile(
        df: DataFrame, hash_keys: Sequence[str], hash_axis: str, replication_axis: str
    ) -> GroupedData:
        df = _drop_null_vectors(df).withColumn("grid", F.xxhash64("group"))
        df = (
            df.join(F.broadcast(grid_sizes), "grid")
            if can_broadcast
            else skew_safe_join(df, grid_sizes, "grid")
        )
        df = df.withColumn(hash_axis, F.pmod(F.xxhash64(*hash_keys), F.col(hash_axis)))
        df = df.withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
        )
        return df.drop("grid").groupBy("group", "row", "column")

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        batches = list(search_fn(query_table, item_table))
        return (
            pa.Table.from_batches(batches)
            if batches
            else to_arrow_schema(schema).empty_table()
        )

    tiles = group_by_tile(queries, keys, "row", "column").cogroup(
        group_by_tile(items, ["id"], "column", "row")
    )
    return tiles.applyInArrow(search_tile, schema)


def _iter_item_batches(items: pa.Table) -> Iterator[pa.Table]:
    """Split items into batches by byte size.

    Tiles are sized by row count, so batching is needed to bound the memory a scorer uses to copy long vectors.
    """
    batch_size = (
        max(items.num_rows * _MAX_ITEM_BYTES_PER_BATCH // items["vector"].nbytes, 1)
        if items.num_rows
        else 1
    )
    return (
        items.slice(start, batch_size) for start in range(0, items.num_rows, batch_size)
    )


def top_k_in_tile(
    queries: pa.Table, ids: pa.Array, score: ScoreFn, keys: Sequence[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``*keys, id, score`` for each query's top ``k`` items within a task. ``ids`` must be sorted ascending."""
    for batch in queries.combine_chunks().to_batches(
        max(_MAX_SCORES_PER_BATCH // len(ids), 1)
    ):
        rows, columns, scores = top_k_pairs(score(batch["vector"]), k)
        hit_columns = {"id": ids.take(columns), "score": pa.array(scores, pa.float64())}
        yield pa.record_batch(
            {key: batch[key].take(rows) for key in keys} | hit_columns
        )


def top_k_pairs(scores: np.ndarray | SparseScores, k: int) -> SparseScores:
    """Return each row's top ``k`` entries by rounded score, breaking ties by ascending column index."""
    if isinstance(scores, SparseScores):
        order = np.lexsort(
            (scores.columns, -np.rint(scores.scores * 10**_SCORE_DECIMALS), scores.rows)
        )
        rows = scores.rows[order]
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        return SparseScores(*(array[top_indices] for array in scores))
    columns = _top_k_columns(scores, k)
    rows = np.repeat(np.arange(len(scores)), columns.shape[1])
    return SparseScores(rows, columns.ravel(), scores[rows, columns.ravel()])


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` rounded scores, breaking ties by ascending index.

    The top ``k`` always lie in the ``k`` segments with the highest maxima, so one pass prunes the other segments.
    """
    n_rows, n_cols = scores.shape
    if n_cols <= 2 * k * _SEGMENT_SIZE:
        return _stable_top_k_indices(scores, k)
    segment_maxima = np.maximum.reduceat(
        scores, np.arange(0, n_cols, _SEGMENT_SIZE), axis=1
    )
    segment_starts = (
        np.sort(_stable_top_k_indices(segment_maxima, k), axis=1) * _SEGMENT_SIZE
    )
    columns = (segment_starts[:, :, None] + np.arange(_SEGMENT_SIZE)).reshape(
        n_rows, -1
    )
    candidate_scores = np.where(
        columns < n_cols,
        np.take_along_axis(scores, columns.clip(max=n_cols - 1), 1),
        -np.inf,
    )
    return np.take_along_axis(columns, _stable_top_k_indices(candidate_scores, k), 1)


def _stable_top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    n_cols = scores.shape[1]
    sort_keys = np.arange(n_cols) - np.rint(scores * 10**_SCORE_DECIMALS) * n_cols
    return np.argpartition(sort_keys, min(k, n_cols) - 1, axis=1)[:, :k]
