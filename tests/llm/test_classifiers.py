"""Tests for language identification and quality scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ragloom.llm import transducers
from ragloom.llm.batches import flatten_bytes
from ragloom.llm.languages import PhraseCounter, train_language_model
from ragloom.llm.quality import train_quality_model, term_weights
from ragloom.llm.transducers import Chunks
from tests.llm.texts import generate_random_text, generate_edge_case_texts
from tests.support import collect_sorted_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, label int"


def find_greedy_phrases(text, sample):
    phrase_count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        phrase_count, start = phrase_count + 1, stop
    return phrase_count


@pytest.mark.parametrize(
    "sample",
    [
        "",
        "abracadabra",
        generate_random_text(1, 300, 50),
        "a" * 1001 + "b" + "ab" * 333,
    ],
)
def test_phrase_counts_match_reference_greedy_parse(sample):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abrcw1 ", k=length))
        for length in (0, 1, 2, 255, 256, 257, 3000)
    ]
    texts += [
        sample,
        "a" * 40_000,
        generate_random_text(2, 2000, 50),
        "ab" * 20_000,
        sample * 3,
    ]
    counts = transducers.sum_outputs(
        PhraseCounter.of(sample.encode()), Chunks.of(*flatten_bytes(pa.array(texts)))
    )
    assert counts.tolist() == [find_greedy_phrases(text, sample) for text in texts]


def test_language_prediction_handles_edge_cases(frame, docs, cluttered):
    english = "the cat sat on the mat with another cat"
    german = "die katze saß auf der matte und schläft"
    labelled_rows = [
        (1, english, "en"),
        (1, english, "en"),
        (None, german, "de"),
        (3, "zzz", None),
        (4, None, "fr"),
    ]
    model = train_language_model(
        cluttered(frame(LABELLED_DOCS_SCHEMA, labelled_rows), "lot")
    )
    assert sorted(model.counters) == ["de", "en"]

    mostly_german = "the cat " * 1000 + "die katze " * 100_000
    rows = [
        (1, "THE CAT!!"),
        (1, "THE CAT!!"),
        (2, mostly_german),
        (3, ""),
        (4, "12 😀"),
        (5, "ж"),
        (None, None),
    ]
    predictions = collect_sorted_tuples(
        model.predict(cluttered(docs(rows), "score", "lang")),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in predictions] == [
        "und",
        "en",
        "en",
        "de",
        "und",
        "und",
        "de",
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        [0, 1, 1, 1, 0, 0, 0.5], abs=1e-3
    )
    assert collect_sorted_tuples(model.predict(docs([]))) == []


def test_training_sample_is_bounded_when_all_ids_are_null(frame):
    rng = random.Random(0)
    rows = [(None, "".join(rng.choices("abcdefgh", k=20)), "en") for _ in range(3000)]
    counter = train_language_model(
        frame(LABELLED_DOCS_SCHEMA, rows), examples=10
    ).counters["en"]
    sampled_count = sum(counter.walk(list(text.encode())) == 1 for _, text, _ in rows)
    assert 0 < sampled_count < 30


def test_byte_budgets_limit_training_sample_size(frame):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("abcdefgh", k=99)), ("en", "de")[n % 2])
        for n in range(1000)
    ]
    for total_bytes, expected_count in ((2000, 20), (100_000, 1000)):
        model = train_language_model(
            frame(LABELLED_DOCS_SCHEMA, rows),
            examples=500,
            sample_bytes=50_000,
            total_sample_bytes=total_bytes,
        )
        assert (
            sum(
                model.counters[lang].walk(list(text.encode())) == 1
                for _, text, lang in rows
            )
            == expected_count
        )
    assert (
        collect_sorted_tuples(
            model.predict(frame(LABELLED_DOCS_SCHEMA, rows)),
            "doc_id",
            "text",
            "lang_pred",
        )
        == rows
    )


def test_language_is_undetermined_without_training_labels(frame, docs):
    assert collect_sorted_tuples(
        train_language_model(frame(LABELLED_DOCS_SCHEMA, [])).predict(docs(["text"])),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_term_weights_are_independent_of_batching():
    texts = generate_edge_case_texts(60)
    assert np.array_equal(
        term_weights(pa.array(texts)),
        np.vstack([term_weights(pa.array([text])) for text in texts]),
    )


def test_quality_score_matches_cosine_weighted_knn(docs, frame, cluttered):
    # Deliberately corrupt every third text to create low-quality examples.
    texts = [
        generate_random_text(n, 60, 30).replace(
            " ", " | " if n % 3 == 0 else " ", n % 50 + 10
        )
        for n in range(150)
    ]
    labels_df = frame(
        LABELS_SCHEMA,
        [
            *[(n, int(n % 3 > 0)) for n in range(120)],
            (0, 0),
            (1, None),
            (2, 7),
            (None, 1),
            (999, 1),
        ],
    )
    model = train_quality_model(
        cluttered(docs(texts), "label", "weights"), labels_df, examples=100
    )
    assert len(model.labels) == 100

    latent_vectors = (term_weights(pa.array(texts)) - model.centre) @ model.basis
    expected = []
    for similarities in (
        latent_vectors
        / np.linalg.norm(latent_vectors, axis=1, keepdims=True)
        @ model.vectors.T
    ):
        nearest_indices = np.argsort(-similarities)[:7]
        expected.append(
            np.average(
                model.labels[nearest_indices], weights=similarities[nearest_indices]
            )
        )
    scored_df = model.score(cluttered(docs(texts), "score"), neighbours=7)
    scores = [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]
    assert scores == pytest.approx(expected)
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(120, 150))


def test_quality_score_handles_edge_cases_and_tied_neighbours(docs, frame):
    train_df = docs(["same", "same", "same", "same", None, "!!!", (5, "!!!")])
    model = train_quality_model(
        train_df, frame(LABELS_SCHEMA, enumerate([1, 1, 1, 0, 0, 1]))
    )
    scored_df = model.score(
        docs([(1, "same"), (1, "same"), (2, ""), (None, None)]), neighbours=1
    )
    assert [
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx([0, 0.75, 0.75, 0])
    assert 0 <= model.score(docs([generate_random_text(0, 500_000)])).first().score <= 1
    assert collect_sorted_tuples(model.score(docs([]))) == []
    assert collect_sorted_tuples(
        train_quality_model(docs([]), frame(LABELS_SCHEMA, [])).score(docs(["text"])),
        "score",
    ) == [(0.5,)]
