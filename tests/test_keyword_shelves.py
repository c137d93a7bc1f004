import numpy as np
import pyarrow as pa
import pytest

from ragloom.operators import keyword_search
from ragloom.operators.keyword_search import KeywordIndex, _Postings, build_vocabulary
from tests.support import collect_sorted_tuples


def test_hits_in_earlier_shards_prune_candidates_in_later_shards(spark, table):
    # The texts and questions are synthetic test data.
    rng = np.random.default_rng(0)
    vocabulary = [f"w{term_id}" for term_id in range(100)]
    texts = [
        " ".join(rng.choice(vocabulary, length)) for length in rng.integers(5, 40, 1600)
    ]
    chunks_df = table(
        "doc_chunks", [(key, "r", None, text) for key, text in enumerate(texts)]
    )
    questions_df = table(
        "eval_questions",
        [(key, " ".join(rng.choice(vocabulary, 6)), None, "r") for key in range(50)],
    )
    single_shard_index, multi_shard_index = (
        KeywordIndex.build(chunks_df, build_vocabulary(chunks_df), shard_chunks=size)
        for size in (1600, 100)
    )
    scored_pairs = spark.sparkContext.accumulator(0)
    columns = ("question_id", "rank", "id", "score")
    assert collect_sorted_tuples(
        multi_shard_index.search(questions_df, scored_pairs=scored_pairs), *columns
    ) == collect_sorted_tuples(single_shard_index.search(questions_df), *columns)
    assert scored_pairs.value < 0.7 * 50 * 16 * 5


@pytest.mark.parametrize("k", [1, 5, 40])
def test_shard_group_search_returns_exact_top_k_including_ties(k, monkeypatch):
    monkeypatch.setattr(keyword_search, "_LOOKUPS_AT_ONCE", 200)
    rng = np.random.default_rng(0)
    n_chunks = 1500
    n_terms = 300
    doc_pool = [rng.zipf(1.3, length) % n_terms for length in rng.integers(0, 30, 500)]
    docs = [doc_pool[i] for i in rng.integers(0, len(doc_pool), n_chunks)]
    question_terms = [
        np.unique(rng.zipf(1.3, length) % n_terms)
        for length in [*rng.integers(0, 15, 200), 2000]
    ]
    term_freq = np.array([np.bincount(doc, minlength=n_terms) for doc in docs])
    idf = np.log1p(n_chunks / ((term_freq > 0).sum(axis=0) + 0.5))
    term_scores = (
        idf
        * 2.2
        * term_freq
        / (term_freq + 1.2 * (0.25 + 0.75 * term_freq.sum(axis=1, keepdims=True) / 15))
    )

    def build_shard(ids):
        shard_docs = pa.table({"id": ids, "terms": [docs[key] for key in ids]})
        postings = _Postings.of(
            shard_docs,
            pa.array(ids),
            pa.table({"term": range(n_terms), "weight": idf}),
            15.0,
        )
        return {"ids": ids, "postings": postings.packed()}

    ids_per_shard = np.split(rng.permutation(n_chunks), [3, 700, 720, 1100])
    shard_group = pa.Table.from_pylist(
        [build_shard(np.sort(ids)) for ids in ids_per_shard]
    )
    results = (
        keyword_search._search_shard_group(
            pa.array(question_terms), shard_group, k, None
        )
        .to_pandas()
        .round(6)
    )
    results = results.sort_values(["score", "id"], ascending=[False, True])
    for row, terms in enumerate(question_terms):
        scores = term_scores[:, terms].sum(axis=1).round(6)
        expected_ids = np.argsort(-scores, kind="stable")[:k]
        hits = results[results["row"] == row][:k]
        assert hits["id"].tolist() == expected_ids.tolist()
        np.testing.assert_allclose(hits["score"], scores[expected_ids])
