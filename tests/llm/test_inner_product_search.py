"""Tests for dual-tree maximum inner product search, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.llm.cover_tree import CoverTree
from ragloom.llm.inner_product_search import (
    DualTreeSearch,
    quantize,
    top_inner_products,
)
from tests.support import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, data, k):
    hits = []
    for query_id, query in queries:
        ranked = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(hits)


def make_clustered_vectors(count, dim, noise):
    rng = np.random.default_rng(count)
    centres = rng.integers(-100, 100, (40, dim))
    return centres[rng.integers(0, 40, count)] + rng.integers(
        -noise, noise + 1, (count, dim)
    )


@pytest.mark.parametrize("width, noise", [(2, 1), (8, 3), (32, 100)])
def test_top_k_matches_brute_force_with_many_ties(frame, cluttered, width, noise):
    points = make_clustered_vectors(4500, width, noise)
    points[::3] = points[0]
    data = list(enumerate(points.tolist()))
    input_dfs = (
        cluttered(frame(VECTORS_SCHEMA, rows), "score", "tree")
        for rows in (data[::25], data)
    )
    hits_df = top_inner_products(
        *input_dfs, k=5, skip_own_id=True, block_rows=2500, leaf_size=4
    )
    assert collect_sorted_tuples(hits_df) == brute_force_top_k(data[::25], data, 5)


def test_cover_tree_invariants_hold_and_search_prunes_most_pairs():
    points = make_clustered_vectors(8000, 8, 3)
    data_tree, query_tree = (
        CoverTree.build(np.arange(len(vectors)), vectors, 8)
        for vectors in (points, points[:2000])
    )
    for node, radius in enumerate(data_tree.radius):
        members = data_tree.members(np.array([node]))
        assert (
            np.linalg.norm(
                data_tree.points[members] - data_tree.centres[node], axis=1
            ).max()
            <= radius
        )
        assert (
            data_tree.members(data_tree.children(np.array([node]))).tolist()
            == members.tolist()
        )
    search = DualTreeSearch(
        query_tree, CoverTree.from_bytes(data_tree.to_bytes()), 3, skip_own_id=False
    )
    query_ids, hit_ids, _ = search.run()
    expected = np.argsort(-(points[query_ids[::3]] @ points.T), axis=1, kind="stable")[
        :, :3
    ]
    assert hit_ids.tolist() == expected.ravel().tolist()
    assert search.scored < 0.25 * 2000 * 8000


def test_handles_edge_case_vectors_and_empty_input(frame):
    large_value = 3_000_000_001
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [1 << 40]),
    ]
    data_df = frame(VECTORS_SCHEMA, [*rows, (7, [large_value, 0, 5])])
    hits_df = top_inner_products(
        frame(VECTORS_SCHEMA, [(1, [large_value, 1]), (4, None)]),
        data_df,
        k=9,
        block_rows=2,
    )
    assert collect_sorted_tuples(hits_df) == [
        (1, 1, 7, large_value * large_value),
        (1, 2, 2, 3 * large_value),
        (1, 3, 1, large_value + 2),
        (1, 4, 3, 0),
    ]
    assert (
        collect_sorted_tuples(top_inner_products(data_df, data_df.limit(0), k=1)) == []
    )
    assert (
        collect_sorted_tuples(top_inner_products(data_df.limit(0), data_df, k=1)) == []
    )


def test_quantize_rounds_down_and_returns_null_for_unrepresentable_values(frame):
    vectors_df = frame(
        "v array<float>", [([0.5, -0.001, None, math.nan, -math.inf, 3e38],), (None,)]
    )
    assert collect_sorted_tuples(vectors_df.select(quantize(F.col("v"), 256))) == [
        (None,),
        ((128, -1, None, None, None, None),),
    ]
