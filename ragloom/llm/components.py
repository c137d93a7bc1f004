"""Connected components of an edge list, by iterative contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import Materializer

_MAX_BUFFERED_BATCHES = 50


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``node, label`` for each node of the edges ``a, b``. Nodes share a label if and only if connected.

    In each iteration, tasks first compute the components of their local edges. Each node then takes the lowest-ranked
    node in any of its local components as its leader, and nodes with the same leader are contracted. Ranks are hashes
    that change every iteration, so even a path graph converges in a logarithmic number of iterations. No task needs
    to hold a whole component.
    """
    label_history = []
    for iteration in count():
        ranks = [
            F.xxhash64(F.lit(iteration), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ]
        local_leaders = edges.select("a", "b", *ranks).mapInArrow(
            _label_local_components, "node bigint, leader bigint, rank bigint"
        )
        label_history.append(
            materializer(
                local_leaders.groupBy("node").agg(
                    F.min_by("leader", "rank").alias("label")
                )
            )
        )
        a, b = F.col("a"), F.col("b")
        contracted_edges = relabelled(
            relabelled(edges, "a", label_history[-1]), "b", label_history[-1]
        ).filter(a != b)
        edges = materializer(
            contracted_edges.select(
                F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = relabelled(previous_labels, "label", labels)
    return materializer(labels) if label_history else labels


def relabelled(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label. Nodes without a label are left unchanged."""
    lookup = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return (
        skew_safe_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component, within each bounded group of edge batches."""
    for batch_group in batched(batches, _MAX_BUFFERED_BATCHES):
        table = pa.Table.from_batches(batch_group)
        endpoints, ranks = (
            np.concatenate([table[a], table[b]])
            for a, b in (("a", "b"), ("rank_a", "rank_b"))
        )
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        nodes = nodes[rank_order]
        ranks = ranks[first_indices][rank_order]
        roots = _find_component_roots(
            *np.argsort(rank_order)[inverse_indices].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch(
            [nodes, nodes[roots], ranks[roots]], names=["node", "leader", "rank"]
        )


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
