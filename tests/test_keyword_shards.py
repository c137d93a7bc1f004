import math
from collections import Counter

import numpy as np

from ragloom.operators.keyword_search import KeywordIndex, build_vocabulary
from tests.support import assert_same_rows


def test_large_shards_are_stored_as_single_rows_and_match_reference_bm25(table):
    rng = np.random.default_rng(0)
    docs = [
        Counter(f"w{term_id}" for term_id in rng.zipf(1.3, length))
        for length in rng.integers(0, 30, 2999)
    ]
    docs.append(Counter({"w2": 300}))
    doc_freq = Counter(term for doc in docs for term in doc)
    avg_doc_length = np.mean([doc.total() for doc in docs])
    question_terms = [
        {f"w{term_id}" for term_id in rng.zipf(1.3, 6)} for _ in range(40)
    ] + [set(), {"w2"}, set(doc_freq)]

    def compute_bm25(term, doc):
        idf = math.log(1 + (len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        return (
            idf
            * doc[term]
            * 2.2
            / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length))
        )

    expected = []
    for question_id, terms in enumerate(question_terms):
        scores = [
            round(
                float(sum(compute_bm25(term, doc) for term in doc if term in terms)), 6
            )
            for doc in docs
        ]
        top_ids = sorted(range(len(docs)), key=lambda chunk_id: -scores[chunk_id])[:5]
        expected += [
            (question_id, rank, chunk_id, scores[chunk_id])
            for rank, chunk_id in enumerate(top_ids, 1)
        ]
    chunks_df = table(
        "doc_chunks",
        [
            (chunk_id, "r", None, " ".join(doc.elements()))
            for chunk_id, doc in enumerate(docs)
        ],
    )
    questions_df = table(
        "eval_questions",
        [
            (question_id, " ".join(terms), None, "r")
            for question_id, terms in enumerate(question_terms)
        ],
    )
    index = KeywordIndex.build(
        chunks_df, build_vocabulary(chunks_df), shard_chunks=1500
    )
    assert index.shards.count() == 2
    assert_same_rows(index.search(questions_df), expected)


def test_hits_are_unique_for_shards_without_terms_and_duplicate_rows(table):
    chunks_df = table(
        "doc_chunks",
        [
            (1, "blank", None, "?"),
            (2, "blank", None, ""),
            *[(3, "twice", None, "ships")] * 2,
        ],
    )
    questions_df = table(
        "eval_questions",
        [(1, "ships", None, "blank"), *[(2, "ships", None, "twice")] * 2],
    )
    hits_df = KeywordIndex.build(chunks_df, build_vocabulary(chunks_df)).search(
        questions_df
    )
    assert_same_rows(hits_df.drop("score"), [(1, 1, 1), (1, 2, 2), (2, 1, 3)])
