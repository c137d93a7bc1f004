import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ragloom.functions import packing
from ragloom.functions.packing import ChunkSettings
from tests import brute_force

WORD_SEPARATORS = ("\n\n", "\n", " ")
texts = st.lists(
    st.sampled_from(["a", "bc", " ", " ", "\n", "\n\n", "\t", "\xa0"]), max_size=120
).map("".join)


def make_numbered_text(count, start=1):
    return " ".join(str(number) for number in range(start, start + count))


@pytest.mark.parametrize(
    ("sections", "expected"),
    [([4, 6, 1, 12, 3], [10, 1, 12, 3]), ([6, 6, 6], [6, 6, 6]), ([], [])],
)
def test_sections_are_merged_up_to_half_the_chunk_size(sections, expected):
    blocks = packing.merge_sections(
        [make_numbered_text(size) for size in sections], ChunkSettings(20, 0, 0)
    )
    assert [n_tokens for _, n_tokens, _ in blocks] == expected


def test_long_line_is_split_into_overlapping_chunks():
    chunks = packing.chunks(make_numbered_text(25), ChunkSettings(10, 0, 2))
    assert chunks == [
        (make_numbered_text(10), 10),
        (make_numbered_text(10, 9), 10),
        (make_numbered_text(9, 17), 9),
    ]


def test_overlap_shrinks_to_fit_next_line():
    chunks = packing.chunks(
        f"a b c\nd\ne\n{make_numbered_text(9)}", ChunkSettings(10, 0, 3)
    )
    assert [content for content, _ in chunks] == [
        "a b c\nd\ne",
        f"e\n{make_numbered_text(9)}",
    ]


def test_word_is_split_only_if_it_exceeds_chunk_size():
    assert packing.chunks("x" * 50, ChunkSettings(10, 0, 2)) == [("x" * 50, 1)]
    char_level_settings = ChunkSettings(
        4, 0, 1, tokenizer=lambda pieces: [len(piece) for piece in pieces]
    )
    assert packing.chunks("abcdefghi", char_level_settings) == [
        ("abcd", 4),
        ("defg", 4),
        ("ghi", 3),
    ]


@given(texts, st.integers(2, 12), st.integers(0, 11))
@settings(max_examples=500, deadline=None)
def test_matches_brute_force_chunking(text, max_tokens, overlap):
    overlap = min(overlap, max_tokens - 1)
    chunks = packing.chunks(
        text, ChunkSettings(max_tokens, 0, overlap), WORD_SEPARATORS
    )
    assert chunks == [
        (chunk, brute_force.size(chunk))
        for chunk in brute_force.chunk_text(text, max_tokens, overlap)
    ]


@given(texts, st.integers(2, 12))
@settings(deadline=None)
def test_zero_overlap_preserves_each_token_exactly_once(text, max_tokens):
    chunks = packing.chunks(text, ChunkSettings(max_tokens, 0, 0), WORD_SEPARATORS)
    assert [token for content, _ in chunks for token in content.split()] == text.split()


@pytest.mark.parametrize(
    "sizes", [(0, 0, 0), (10, -1, 0), (10, 0, -1), (10, 10, 0), (10, 0, 10)]
)
def test_chunk_settings_rejects_invalid_sizes(sizes):
    with pytest.raises(ValueError):
        ChunkSettings(*sizes)
