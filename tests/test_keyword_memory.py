import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ragloom.operators import keyword_search
from ragloom.operators.keyword_search import (
    KeywordIndex,
    _Postings,
    _ShardScorer,
    build_vocabulary,
)
from ragloom.operators.topk import top_k_in_tile
from tests.support import collect_sorted_tuples


def test_memory_is_bounded_for_long_questions_with_tied_scores():
    terms = list(range(200))
    ids = pa.array(range(1000))
    weights = pa.table({"term": terms, "weight": [3.0] * 200})
    postings = _Postings.of(
        pa.table({"id": ids, "terms": [terms] * 1000}), ids, weights, 200.0
    )
    questions = pa.table({"key": range(50), "vector": [terms] * 50})
    tracemalloc.start()
    try:
        hits = pa.Table.from_batches(
            top_k_in_tile(questions, ids, _ShardScorer(postings, 5, None), ["key"], 5)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits["id"].to_pylist() == list(range(5)) * 50
    np.testing.assert_allclose(hits["score"], 600)
    assert peak_bytes < 40 << 20


def test_memory_is_bounded_for_shard_with_many_frequent_terms():
    ids = pa.array(range(32_000))
    weights = pa.table({"term": range(1000), "weight": [3.0] * 1000})
    terms = pa.ListArray.from_arrays(
        np.arange(32_001) * 40, np.arange(32_000 * 40) % 1000
    )
    postings = _Postings.of(pa.table({"id": ids, "terms": terms}), ids, weights, 40.0)
    questions = pa.table(
        {
            "key": range(25),
            "vector": [list(range(40 * key, 40 * key + 4)) for key in range(25)],
        }
    )
    tracemalloc.start()
    try:
        hits = pa.Table.from_batches(
            top_k_in_tile(questions, ids, _ShardScorer(postings, 5, None), ["key"], 5)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert hits["id"].to_pylist() == [
        key + 25 * rank for key in range(25) for rank in range(5)
    ]
    np.testing.assert_allclose(hits["score"], 12)
    assert peak_bytes < 60 << 20


def test_small_batch_of_long_questions_is_split_across_tasks(table, monkeypatch):
    def grouped_spy(df, keys):
        if "vector" in df.columns:
            terms_per_group.extend(
                row[-1]
                for row in original_grouped(df, keys)
                .agg(F.sum(F.size("vector")))
                .collect()
            )
        return original_grouped(df, keys)

    terms_per_group = []
    original_grouped = keyword_search._grouped
    monkeypatch.setattr(keyword_search, "_grouped", grouped_spy)
    # The questions are synthetic test data.
    long_text = " ".join(f"w{term_id}" for term_id in range(2000))
    questions_df = table(
        "eval_questions",
        [(key, f"{long_text} topic{key % 2}", None, "r") for key in range(300)],
    )
    chunks_df = table(
        "doc_chunks", [(key, "r", None, f"w1 topic{key}") for key in range(2)]
    )
    hits_df = KeywordIndex.build(chunks_df, build_vocabulary(chunks_df)).search(
        questions_df, k=1
    )
    assert collect_sorted_tuples(hits_df, "question_id", "id") == [
        (key, key % 2) for key in range(300)
    ]
    assert sum(terms_per_group) == 300 * 2001 and max(terms_per_group) < 300_000
