"""Partition a vector index into cells using hierarchical k-means on unit vectors.

Cells form a tree whose depth depends on the number of cells, and each centroid is stored as a DataFrame row. To split
a cell, its vectors are packed into bounded-size blocks. Each block is clustered independently, the weighted centroids
are reclustered (Guha et al. 2003), and Lloyd's iterations then run over all blocks until convergence. Unlike MLlib's
k-means, no step depends on row order or partitioning, so the same vectors always produce the same cells.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ragloom.functions.vectors import to_arrow_vectors, is_valid_vector, to_unit_matrix
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import Materializer
from ragloom.validation import require_at_least

# An internal node reserves ``span`` consecutive cell IDs starting at ``cell``, which are divided among its children.
_NODE_KEYS = ["scope", "cell", "span"]
_NODE_SCHEMA = "scope string, cell bigint, span bigint"
# Partial aggregates of a cell's rows for each centroid in ``centres``. ``moved`` counts the rows that changed cluster.
_CLUSTER_STATS_SCHEMA = f"{_NODE_SCHEMA}, block bigint, centres array<double>, sums array<double>, sizes array<double>, moved bigint"

_MIN_CELL_ROWS = 64
_SEED_CANDIDATES = 6
_LOCAL_ITERATIONS = 100
# Refinement stops when at most this fraction of rows is closer to another cell's mean than to its own.
_CONVERGENCE_THRESHOLD = 0.03
_EPSILON = 1e-12


@dataclass(frozen=True)
class CellConfig:
    """Clustering settings: target rows per cell, maximum children per cell, and rows a task clusters at once.

    If ``cell_rows`` is unset, cell size scales with the index. With a fixed size, a question's neighbors spread across
    more cells as the index grows, and routing a question to a small cell costs far more than scoring that cell's rows.
    """

    cell_rows: int | None = None
    fan_out: int = 256
    block_rows: int = 2048

    def __post_init__(self) -> None:
        if self.cell_rows is not None:
            require_at_least(1, cell_rows=self.cell_rows)
        require_at_least(2, fan_out=self.fan_out)
        require_at_least(2 * self.fan_out, block_rows=self.block_rows)

    def n_cells(self, n_rows: Column) -> Column:
        """Return the target number of leaf cells for ``n_rows`` rows."""
        if self.cell_rows:
            return F.ceil(n_rows / self.cell_rows)
        return F.ceil(F.least(n_rows / _MIN_CELL_ROWS, F.cbrt(n_rows * _MIN_CELL_ROWS)))

    def parts(self, span: int) -> int:
        """Return the number of children for a cell that must eventually split into ``span`` leaf cells."""
        return (
            span
            if span <= self.fan_out
            else min(self.fan_out, -(-4 * span // self.fan_out))
        )


def filter_valid_embeddings(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep the rows whose ``embedding`` is a valid, non-zero vector."""
    return df.where(is_valid_vector(F.col("embedding"), dimensions))


def partition_into_cells(
    vectors: DataFrame, n_cells: int | None, shape: CellConfig, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Cluster the valid ``id, embedding`` rows of each ``scope`` into at most ``n_cells`` (set by ``shape`` if None).

    Returns two DataFrames. The first is the tree, as ``level, scope, parent, cell, centre, size``. The second maps each
    ``id`` to its leaf ``cell`` (zero-based within its scope), the ``cell_size`` and its squared ``distance`` from the mean.
    """
    members = vectors.withColumn("cell", F.lit(0).cast("bigint"))
    span = F.lit(n_cells).cast("bigint") if n_cells else shape.n_cells(F.count("*"))
    nodes = store(
        members.groupBy("scope", "cell").agg(
            span.alias("span"), F.count("*").alias("size")
        )
    )
    levels = []
    while True:
        n_rows, max_size, max_span = (
            nodes.agg(F.sum("size"), F.max("size"), F.max("span")).fillna(0).first()
        )
        if levels and max_span <= 1:
            return reduce(DataFrame.unionByName, levels), members.select(
                "id", "cell", "cell_size", "distance"
            )
        block_id = F.pmod(
            F.xxhash64("id"), F.ceil(F.col("size") / shape.block_rows)
        ).alias("block")
        sorted_rows = F.sort_array(F.collect_list(F.struct("id", "embedding"))).alias(
            "rows"
        )
        members_with_size = skew_safe_join(
            members.select("scope", "cell", "id", "embedding"), nodes, ["scope", "cell"]
        )
        blocks = store(
            members_with_size.groupBy(*_NODE_KEYS, block_id).agg(sorted_rows)
        )

        clusters = _cluster_blocks(
            blocks, n_rows, -(-max_size // shape.block_rows), shape, store
        )
        nodes = store(
            _flat_map_rows(
                clusters,
                _build_child_cells,
                f"{_NODE_SCHEMA}, parent bigint, centre array<double>, size bigint",
            )
        )
        levels.append(
            nodes.select(
                F.lit(len(levels)).alias("level"),
                "scope",
                "parent",
                "cell",
                "centre",
                "size",
            )
        )
        member_schema = f"{vectors.schema.toNullable().toDDL()}, cell bigint, cell_size bigint, distance double"
        members = _flat_map_rows(
            skew_safe_join(blocks, clusters.drop("block"), _NODE_KEYS),
            _assign_to_cells,
            member_schema,
        )


def _cluster_blocks(
    blocks: DataFrame,
    n_rows: int,
    max_blocks: int,
    shape: CellConfig,
    store: Materializer,
) -> DataFrame:
    """Run k-means to convergence and return one row of cluster statistics for each cell being split."""
    fan_in = shape.block_rows // shape.fan_out

    def tree_reduce(stats: DataFrame, merge_fn: Callable[[dict], dict]) -> DataFrame:
        partial_stats = F.sort_array(
            F.collect_list(F.struct("block", "centres", "sums", "sizes", "moved"))
        ).alias("parts")
        n_blocks = max_blocks
        while n_blocks > 1:
            grouped = stats.groupBy(
                *_NODE_KEYS, F.expr(f"block div {fan_in}").alias("block")
            ).agg(partial_stats)
            stats = _flat_map_rows(grouped, merge_fn, _CLUSTER_STATS_SCHEMA)
            n_blocks = -(-n_blocks // fan_in)
        return store(stats)

    def run_lloyd_iteration(stats: DataFrame) -> DataFrame:
        return tree_reduce(
            _flat_map_rows(
                skew_safe_join(blocks, stats.drop("block"), _NODE_KEYS),
                _refine_centroids,
                _CLUSTER_STATS_SCHEMA,
            ),
            _merge_cluster_stats,
        )

    seeds = tree_reduce(
        _flat_map_rows(blocks, partial(_seed_centroids, shape), _CLUSTER_STATS_SCHEMA),
        partial(_merge_seeds, shape),
    )
    if max_blocks <= 1:
        return seeds
    current_stats = run_lloyd_iteration(seeds)
    while (next_stats := run_lloyd_iteration(current_stats)).agg(
        F.sum("moved")
    ).first()[0] > _CONVERGENCE_THRESHOLD * n_rows:
        current_stats = next_stats
    return current_stats


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], dict], schema_ddl: str
) -> DataFrame:
    """Expand each row into the rows returned by ``func``. Columns that ``func`` omits are copied from the input row."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(dict, batch.to_struct_array()):
                computed_cols = func(row)
                n_rows = len(next(iter(computed_cols.values())))
                passthrough_cols = {
                    name: pa.repeat(row[name], n_rows)
                    for name in schema.names
                    if name not in computed_cols
                }
                yield pa.RecordBatch.from_pydict(
                    computed_cols | passthrough_cols, schema
                )

    return df.mapInArrow(map_batches, schema_ddl)


def _seed_centroids(shape: CellConfig, row: dict) -> dict:
    points = _embedding_matrix(row)
    return _fit_k_means(points, np.ones(len(points)), shape.parts(row["span"].as_py()))


def _merge_seeds(shape: CellConfig, row: dict) -> dict:
    _, means, sizes = map(
        np.concatenate, zip(*map(_get_non_empty_clusters, row["parts"].values))
    )
    return _fit_k_means(means, sizes, shape.parts(row["span"].as_py()))


def _refine_centroids(row: dict) -> dict:
    points, (centroids, means, _) = _embedding_matrix(row), _get_non_empty_clusters(row)
    labels = _find_nearest_centres(points, means)
    return _compute_cluster_stats(
        points,
        np.ones(len(points)),
        means,
        labels,
        (labels != _find_nearest_centres(points, centroids)).sum(),
    )


def _merge_cluster_stats(row: dict) -> dict:
    partial_stats = row["parts"].values
    totals = {
        name: [np.sum(partial_stats.field(name).to_numpy(False), axis=0)]
        for name in ("sums", "sizes", "moved")
    }
    return {"centres": partial_stats.field("centres")[:1], **totals}


def _build_child_cells(row: dict) -> dict:
    """Build the non-empty child cells, dividing the parent's ID range by size. An unsplittable cell becomes a leaf."""
    centroids, _, sizes = _get_non_empty_clusters(row)
    n_spare_ids = (
        max(min(row["span"].as_py(), sizes.sum()) - len(sizes), 0)
        if len(sizes) > 1
        else 0
    )
    spans = 1 + np.diff(
        np.cumsum(sizes) * n_spare_ids // sizes.sum(), prepend=0
    ).astype(np.int64)
    id_cols = {
        "cell": row["cell"].as_py() + np.cumsum(spans) - spans,
        "parent": pa.repeat(row["cell"], len(spans)),
    }
    return {
        **id_cols,
        "span": spans,
        "centre": to_arrow_vectors(centroids),
        "size": sizes.astype(np.int64),
    }


def _assign_to_cells(row: dict) -> dict:
    points, (centroids, means, _), children = (
        _embedding_matrix(row),
        _get_non_empty_clusters(row),
        _build_child_cells(row),
    )
    labels = _find_nearest_centres(points, centroids)
    members = row["rows"].values
    return {
        "id": members.field("id"),
        "embedding": members.field("embedding"),
        "cell": children["cell"][labels],
        "cell_size": children["size"][labels],
        "distance": np.square(points - means[labels]).sum(axis=1),
    }


def _embedding_matrix(row: dict) -> np.ndarray:
    return to_unit_matrix(row["rows"].values.field("embedding"))


def _get_non_empty_clusters(tally: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centroids, member means and sizes of the non-empty clusters."""
    centroids, sums, sizes = (
        tally[name].values.to_numpy() for name in ("centres", "sums", "sizes")
    )
    centroids, sums = (
        values.reshape(len(sizes), -1)[sizes > 0] for values in (centroids, sums)
    )
    return centroids, sums / sizes[sizes > 0, None], sizes[sizes > 0]


def _compute_cluster_stats(
    points: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    labels: np.ndarray,
    n_reassigned: int,
) -> dict:
    flat_indices = labels[:, None] * points.shape[1] + np.arange(points.shape[1])
    sums = np.bincount(
        flat_indices.ravel(), (points * weights[:, None]).ravel(), centroids.size
    )
    sizes = np.bincount(labels, weights, len(centroids))
    return {
        "centres": [centroids.ravel()],
        "sums": [sums],
        "sizes": [sizes],
        "moved": [n_reassigned],
    }


def _find_nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) / 2 - points @ centroids.T).argmin(axis=1)


def _fit_k_means(points: np.ndarray, weights: np.ndarray, n_clusters: int) -> dict:
    """Cluster one block using greedy k-means++ seeding (Arthur and Vassilvitskii, 2007) and Lloyd's iterations."""
    squared_norms = np.square(points).sum(axis=1)

    def compute_costs(indices: np.ndarray) -> np.ndarray:
        return weights * (
            squared_norms[indices, None]
            - 2 * points[indices] @ points.T
            + squared_norms
            - _EPSILON
        ).clip(0)

    rng = np.random.default_rng(0)
    seed_indices = [weights.argmax()]
    (costs,) = compute_costs(np.array(seed_indices))
    while len(seed_indices) < n_clusters and costs.any():
        candidates = rng.choice(len(points), _SEED_CANDIDATES, p=costs / costs.sum())
        candidate_costs = np.minimum(costs, compute_costs(candidates))
        best = candidate_costs.sum(axis=1).argmin()
        seed_indices.append(candidates[best])
        costs = candidate_costs[best]

    centroids = points[seed_indices]
    previous_labels = None
    for _ in range(_LOCAL_ITERATIONS):
        labels = _find_nearest_centres(points, centroids)
        stats = _compute_cluster_stats(points, weights, centroids, labels, 0)
        if np.array_equal(labels, previous_labels):
            break
        (sums,), (sizes,) = stats["sums"], stats["sizes"]
        centroids = sums.reshape(centroids.shape)[sizes > 0] / sizes[sizes > 0, None]
        previous_labels = labels
    return stats
