"""Exact top-k inner product search using a dual-tree traversal of query and data cover trees.

Node pairs are pruned with the upper bound from Curtin and Ram (2014).
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm.batches import lengths_to_bounds, flatten_lists
from ragloom.llm.cover_tree import CoverTree
from ragloom.sources.scratch import materialize
from ragloom.validation import require_at_least

_NO_SCORE = np.iinfo(np.int64).min
# The traversal splits node pairs down to roughly this tile size, then scores each tile with one matrix product.
_TILE_QUERIES, _TILE_POINTS = 128, 1024


def quantize(vector: Column, steps: int) -> Column:
    """Map each component to ``floor(steps * x)``, or to null if it is null, non-finite or overflows 64 bits."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: x * steps)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    *,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 8192,
    leaf_size: int = 16,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. They are hash-partitioned into blocks of about
    ``block_rows`` rows, and each block is indexed once. Every (query tree, data tree) pair is searched independently
    and emits at most ``k`` rows per query. With ``skip_own_id``, rows with the query's own id are excluded.

    Ranks start at 1, and ties go to the smaller ``vec_id``. A row is dropped if its id, its vector or any component
    is null, or if its squared norm overflows 64 bits. Shorter vectors are zero-padded. Rows are deduplicated, and
    queries with the same id share one result list. An empty input produces no rows. Other columns are ignored.
    """
    require_at_least(1, k=k, block_rows=block_rows, leaf_size=leaf_size)

    def search_block_pair(query_side: pa.Table, data_side: pa.Table) -> pa.Table:
        trees = [
            CoverTree.from_bytes(tree)
            for side in (query_side, data_side)
            for tree in side["tree"].to_pylist()
        ]
        result = (
            DualTreeSearch(*trees, k, skip_own_id).run()
            if len(trees) == 2
            else np.empty((3, 0), np.int64)
        )
        return pa.table(list(result), names=["query_id", "vec_id", "score"])

    query_trees, n_query_blocks = _index(queries, "query_block", block_rows, leaf_size)
    data_trees, n_data_blocks = _index(data, "data_block", block_rows, leaf_size)
    query_side = query_trees.withColumn(
        "data_block", F.explode(F.sequence(F.lit(0), F.lit(n_data_blocks - 1)))
    )
    data_side = data_trees.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    pairs = query_side.groupBy("query_block", "data_block").cogroup(
        data_side.groupBy("query_block", "data_block")
    )
    hits = pairs.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class DualTreeSearch:
    """Top-``k`` search of one query tree against one data tree. ``scored`` counts the pairs that were not pruned."""

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool
    ) -> None:
        # Extra dimensions on one side only multiply zero padding, and dropping them keeps the node radii valid.
        n_dims = min(queries.points.shape[1], data.points.shape[1])
        self._queries, self._data = (
            replace(tree, points=tree.points[:, :n_dims]) for tree in (queries, data)
        )
        self._k = min(k, len(data.ids))
        self._skip_own_id = skip_own_id
        self._scores = np.full((len(queries.ids), self._k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)
        max_abs_score = np.prod(
            [tree.centre_norms[0] + tree.radius[0] for tree in (queries, data)]
        )
        self._exact_type = np.float64 if max_abs_score < 2.0**52 else np.int64
        self._rounding = max_abs_score * 1e-9
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of all hits."""
        queries, data = self._queries, self._data
        stack = [(np.zeros(1, np.intp), np.zeros(1, np.intp))]
        while stack:
            query_nodes, data_nodes = self._prune(*stack.pop())
            if len(query_nodes) > 1 and queries.size[query_nodes].sum() > _TILE_QUERIES:
                stack += [(half, data_nodes) for half in np.array_split(query_nodes, 2)]
            elif (
                queries.size[query_nodes].sum() > _TILE_QUERIES
                and queries.fan_out[query_nodes[0]] > 1
            ):
                stack.append((queries.children(query_nodes), data_nodes))
            elif len(data_nodes) > 1 and data.size[data_nodes].sum() > _TILE_POINTS:
                # Visit the more promising half first, so that its scores can prune the other half.
                stack += [
                    (query_nodes, half)
                    for half in reversed(np.array_split(data_nodes, 2))
                ]
            elif (queries.fan_out[query_nodes] > 1).any() or (
                data.fan_out[data_nodes] > 1
            ).any():
                stack.append((queries.children(query_nodes), data.children(data_nodes)))
            elif len(query_nodes):
                query_rows = queries.members(query_nodes)
                data_rows = data.members(data_nodes)
                for start in range(0, len(query_rows), _TILE_QUERIES):
                    self._score(query_rows[start : start + _TILE_QUERIES], data_rows)
        row, col = np.nonzero(self._scores > _NO_SCORE)
        return queries.ids[row], self._ids[row, col], self._scores[row, col]

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the nodes of pairs whose bound reaches the query node's lowest kth score, best data nodes first."""
        queries, data = self._queries, self._data
        kth_scores = self._scores[queries.members(query_nodes), -1]
        thresholds = np.minimum.reduceat(
            kth_scores, lengths_to_bounds(queries.size[query_nodes])[:-1]
        )
        products = queries.centres[query_nodes] @ data.centres[data_nodes].T
        upper_bounds = (
            products
            + np.outer(
                queries.radius[query_nodes],
                data.centre_norms[data_nodes] + data.radius[data_nodes],
            )
            + np.outer(queries.centre_norms[query_nodes], data.radius[data_nodes])
        )
        is_candidate = upper_bounds + self._rounding >= thresholds[:, None]
        order = np.argsort(-products.max(0), kind="stable")
        return (
            query_nodes[is_candidate.any(1)],
            data_nodes[order][is_candidate.any(0)[order]],
        )

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        """Score the query rows against the data rows and update each query's top k."""
        k, ids = self._k, self._data.ids[data_rows]
        left = self._queries.points[query_rows]
        right = self._data.points[data_rows]
        scores = (
            left.astype(self._exact_type) @ right.astype(self._exact_type).T
        ).astype(np.int64)
        self.scored += scores.size
        if self._skip_own_id:
            scores[self._queries.ids[query_rows, None] == ids] = _NO_SCORE
        scores = np.hstack([self._scores[query_rows], scores])
        row, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
        hit_ids = np.where(
            col < k,
            self._ids[query_rows[row], col.clip(max=k - 1)],
            ids[(col - k).clip(min=0)],
        )
        order = np.lexsort((hit_ids, ~scores[row, col], row))
        top_k = order[
            np.searchsorted(row, np.arange(len(query_rows)))[:, None] + np.arange(k)
        ]
        self._scores[query_rows], self._ids[query_rows] = (
            scores[row[top_k], col[top_k]],
            hit_ids[top_k],
        )


def _index(
    df: DataFrame, block_col: str, block_rows: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return a materialized table with one serialized ``tree`` per block, and the number of blocks."""

    def build_tree(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        values, bounds = flatten_lists(table["vector"])
        has_value = np.arange(np.diff(bounds).max()) < np.diff(bounds)[:, None]
        points = np.zeros(has_value.shape, np.int64)
        points[has_value] = values
        tree = CoverTree.build(table["vec_id"].to_numpy(), points, leaf_size)
        return pa.table({block_col: table[block_col][:1], "tree": [tree.to_bytes()]})

    n_blocks = max(1, -(-df.count() // block_rows))
    typed = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    ).distinct()
    bucketed = valid.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_blocks)).cast("int")
    )
    return (
        materialize(
            bucketed.groupBy(block_col).applyInArrow(
                build_tree, f"{block_col} int, tree binary"
            )
        ),
        n_blocks,
    )
