"""Tests for the Jaccard similarity join with grouped prefix filtering, checked against brute force."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from ragloom.llm.components import connected_components
from ragloom.llm.jaccard_join import find_near_duplicates
from ragloom.llm.shingles import SimilarityConfig
from ragloom.sources.scratch import materialize
from tests.llm.texts import generate_random_text
from tests.support import settings, collect_sorted_tuples


def brute_force_components(texts, similarity):
    """Compute ``(doc_id, n_shingles, component_id, n_links)`` rows by comparing every pair of texts."""
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    component_ids, link_counts, threshold = (
        list(range(len(texts))),
        Counter(),
        Fraction(str(similarity.threshold)),
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold:
            link_counts.update([left_id, right_id])
            low, high = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = (
                [low if label == high else label for label in component_ids]
                if low < high
                else component_ids
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in range(len(texts))
    ]


def corpus():
    """Build a test corpus for near-duplicate detection.

    It contains chains of successive edits, a large cluster with outliers, exact duplicates,
    shared boilerplate, and short texts drawn from a tiny vocabulary.
    """
    rng = random.Random(0)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = [
                f"x{rng.randrange(40)}"
            ] * rng.randint(0, 1)
        return " ".join(words)

    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a\xa0b",
        "a\tb",
        "a b",
        *[generate_random_text(0, 50)] * 60,
    ]
    for seed in range(1, 6):
        texts.append(generate_random_text(seed, 40 * seed))
        for _ in range(25):
            texts.append(apply_random_edits(texts[-1], 1))
    texts += [
        apply_random_edits(generate_random_text(6, 120), rng.randint(1, 4))
        for _ in range(200)
    ]
    texts += [
        f"{generate_random_text(7, 40)} {generate_random_text(seed, seed % 9)}"
        for seed in range(100, 160)
    ]
    texts += [generate_random_text(seed, seed % 12, 3) for seed in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, count_links, cell_weight",
    [
        (SimilarityConfig(3, 0.9), False, 5_000),
        (SimilarityConfig(), True, 10_000),
        (SimilarityConfig(1, 0.5), False, 1 << 18),
    ],
)
def test_components_and_link_counts_match_brute_force(
    docs, cluttered, similarity, count_links, cell_weight
):
    texts = corpus()
    docs_df = cluttered(docs(texts), "size", "block", "label")
    result_df = find_near_duplicates(
        docs_df,
        similarity,
        count_links=count_links,
        block_bytes=50_000,
        cell_weight=cell_weight,
    )
    assert collect_sorted_tuples(result_df) == [
        row[: 3 + count_links] for row in brute_force_components(texts, similarity)
    ]


def test_threshold_is_inclusive_and_edge_case_rows_are_handled(docs):
    ten_words = generate_random_text(1, 10).split()
    long_text = generate_random_text(2, 300_000, 10**9)
    rows = [
        (9, " ".join(ten_words)),
        (8, " ".join(ten_words[:9])),
        (7, " ".join(ten_words[:8])),
        (None, " ".join(ten_words)),
        (None, None),
    ]
    rows += [
        (-1, long_text),
        (5, f"{long_text} end"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (4, "b"),
        (6, "b"),
    ]
    assert collect_sorted_tuples(
        find_near_duplicates(docs(rows), SimilarityConfig(1, 0.9)),
        "doc_id",
        "component_id",
    ) == [
        *[(None, None)] * 2,
        *[(-1, -1), (3, 3), (4, 3), (4, 3), (5, -1), (6, 3), (7, 7), (8, 8), (9, 8)],
    ]
    assert collect_sorted_tuples(find_near_duplicates(docs([]))) == []


def test_connected_components_handles_long_chain_and_skewed_star_across_partitions(
    spark, frame
):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(-1, -n) for n in range(2, 900)]
    edges_df = frame("a bigint, b bigint", [*chain_edges, *star_edges, (999, 999)])
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        labels = dict(
            collect_sorted_tuples(
                connected_components(edges_df.repartition(3), materialize),
                "node",
                "label",
            )
        )
    assert sorted(Counter(labels.values()).values()) == [1, 301, 899]
    assert labels[0] == labels[300] != labels[-1] == labels[-899]
