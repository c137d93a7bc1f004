"""Tests for token counting, encoding and decoding, with the ``tokenizers`` package as the reference."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ragloom.llm import bpe, queries
from ragloom.llm.token_counts import TokenCounter, count_tokens
from ragloom.llm.vocabulary import Vocabulary, vocabulary_path
from ragloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.llm.texts import LONG_TEXTS, generate_edge_case_texts
from tests.support import get_executed_plan, collect_sorted_tuples

BYTE_VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)
WORD_VOCABULARY_PATH = vocabulary_path(queries.WORD_VOCABULARY)
TEXTS = [None, "", "same", "same", *generate_edge_case_texts(1500), *LONG_TEXTS]


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def counter_and_library():
    return TokenCounter(
        Vocabulary.read(BYTE_VOCABULARY_PATH), max_states=200
    ), Tokenizer.from_file(BYTE_VOCABULARY_PATH)


def test_token_counts_match_reference_without_shuffle(docs, cluttered):
    counts_df = count_tokens(
        cluttered(docs(TEXTS), "n_tokens"), BYTE_VOCABULARY_PATH
    ).select("doc_id", "n_tokens")
    assert collect_sorted_tuples(counts_df) == list(
        enumerate(map(len, reference_token_ids(BYTE_VOCABULARY_PATH, TEXTS)))
    )
    assert "Exchange" not in get_executed_plan(counts_df)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8"), max_size=400), min_size=1, max_size=5
    )
)
def test_token_counts_match_reference_under_frequent_state_eviction(
    counter_and_library, texts
):
    counter, reference_tokenizer = counter_and_library
    expected = [
        len(reference_tokenizer.encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert counter.count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY_PATH, BYTE_VOCABULARY_PATH])
def test_encode_and_decode_match_reference(docs, cluttered, vocabulary):
    round_trip_df = bpe.decode(
        bpe.encode(cluttered(docs(TEXTS), "ids", "decoded"), vocabulary), vocabulary
    )
    expected_ids = reference_token_ids(vocabulary, TEXTS)
    expected_texts = Tokenizer.from_file(vocabulary).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert collect_sorted_tuples(round_trip_df, "doc_id", "ids", "decoded") == list(
        zip(range(len(expected_ids)), map(tuple, expected_ids), expected_texts)
    )
    if vocabulary == BYTE_VOCABULARY_PATH:
        assert expected_texts == [text or "" for text in TEXTS]


def test_decode_skips_invalid_token_ids(frame):
    ids_df = frame(
        "n int, ids array<bigint>",
        enumerate([None, [], [64, None, -1, 1 << 40, 60_000, 65], [172]]),
    )
    assert collect_sorted_tuples(
        bpe.decode(ids_df, BYTE_VOCABULARY_PATH), "n", "decoded"
    ) == [(0, ""), (1, ""), (2, "ab"), (3, "\ufffd")]


def test_apply_merges_prefers_leftmost_on_ties_and_skips_stale_merges():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11)}
    assert bpe.apply_merges([1, 1, 1], merges) == [11, 1]
    assert bpe.apply_merges([1, 1, 2, 3], merges) == [11, 23]
    assert bpe.apply_merges([], merges) == []


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(docs):
    docs_df = docs([(None, "a b"), (1, "a"), (1, "a")])
    assert collect_sorted_tuples(
        count_tokens(docs_df, BYTE_VOCABULARY_PATH), "doc_id", "n_tokens"
    ) == [(None, 2), (1, 1), (1, 1)]
    assert collect_sorted_tuples(
        bpe.encode(docs_df, BYTE_VOCABULARY_PATH), "doc_id", "ids"
    ) == [(None, (64, 275)), (1, (64,)), (1, (64,))]
    assert (
        collect_sorted_tuples(
            bpe.decode(
                bpe.encode(
                    count_tokens(docs([]), BYTE_VOCABULARY_PATH), BYTE_VOCABULARY_PATH
                ),
                BYTE_VOCABULARY_PATH,
            )
        )
        == []
    )


def test_word_cache_resets_when_full_and_returns_correct_ids():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], TOKEN_IDS_TYPE)

    cache = WordCache(encode_as_lengths, capacity=3)
    for text, expected in [
        ("a bb bb", [1, 3, 3]),
        ("a bb", [1, 3]),
        ("ccc  d\ne", [3, 3, 2]),
        ("a", [1]),
    ]:
        assert cache.encode(pa.array([text])).to_pylist() == [expected]
    assert cache_misses == ["a", " bb", "ccc", "  d", "\ne", "a"]


def test_rejects_unsupported_vocabularies(docs, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(docs([]), WORD_VOCABULARY_PATH)
    path = tmp_path / "dropout.json"
    path.write_text(
        json.dumps({"added_tokens": [], "model": {"type": "BPE", "dropout": 0.1}})
    )
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(docs([]), str(path))
