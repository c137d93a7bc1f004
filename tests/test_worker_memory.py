import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ragloom.functions.guarded import safe_apply, safe_apply_batches
from ragloom.functions.vectors import to_arrow_vectors, to_unit_matrix
from ragloom.operators.topk import SearchLimits, top_k
from ragloom.operators.vector_search import cosine_scorer
from tests.support import collect_sorted_tuples


def test_vector_normalization_allocates_single_copy():
    matrix = np.random.default_rng(0).normal(size=(10_000, 64))
    vectors = to_arrow_vectors(matrix)
    tracemalloc.start()
    try:
        normalized = to_unit_matrix(vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        normalized, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    assert peak_bytes < 1.5 * matrix.nbytes


def test_splitting_into_sub_batches_preserves_row_alignment(spark):
    value_col = F.when(F.col("id") != 300, F.col("id"))
    batch_size_col = safe_apply_batches(
        lambda batch: [(len(batch), None)] * len(batch), value_col, "int", 100
    )
    df = spark.range(0, 1000, 1, 1).select(
        "id", safe_apply(lambda x: 1000 // x, value_col, "int").alias("it")
    )
    assert (
        collect_sorted_tuples(df.select(batch_size_col["result"]))
        == [(None,)] + [(99,)] * 99 + [(100,)] * 900
    )
    assert collect_sorted_tuples(
        df.select("id", "it.result", F.isnotnull("it.error"))
    ) == [
        (row_id, None if row_id in (0, 300) else 1000 // row_id, row_id == 0)
        for row_id in range(1000)
    ]


def test_high_dimensional_vectors_are_scored_in_bounded_batches(frame):
    def size_checking_scorer(item_vectors):
        assert item_vectors.nbytes < 6 << 20
        return cosine_scorer(item_vectors)

    vectors = np.random.default_rng(0).normal(size=(900, 1024)).tolist()
    rows = [(key, "host", vector) for key, vector in enumerate(vectors)]
    items_df = frame("id long, group string, vector array<double>", rows)
    queries_df = frame("key long, group string, vector array<double>", rows[99::100])
    hits_df = top_k(
        queries_df,
        items_df,
        size_checking_scorer,
        keys=["key"],
        k=1,
        limits=SearchLimits(broadcast_bytes=0),
    )
    assert collect_sorted_tuples(hits_df, "key", "id") == [
        (key, key) for key in range(99, 900, 100)
    ]
