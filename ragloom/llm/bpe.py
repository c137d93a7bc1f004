"""Encode a text column into BPE token ids, and decode token ids back into text."""

import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.batches import (
    lengths_to_bounds,
    unflatten_lists,
    sanitize_text,
    with_computed_columns,
)
from ragloom.llm.vocabulary import Vocabulary, token_bytes
from ragloom.llm.word_cache import TOKEN_IDS_TYPE, WordCache

_DELETED = -1
# Words in varied contexts, to check that a vocabulary pre-tokenizes them the same way alone and within a text.
_PROBE_WORDS = ("It's", " 12", "  (Ab)", "\nc.", " \n\n d", " e")


def encode(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """Add ``ids``: the full text encoded as by ``tokenizers``, without added tokens, truncation or padding.

    ``vocabulary`` is the path to a BPE file, which must be available on every executor. A special token's string
    within a text is encoded as that token. Null and empty texts produce no ids. Each row is encoded independently,
    regardless of its length or other columns, so duplicate rows are preserved and empty input gives empty output.
    An existing ``ids`` column is replaced.
    """
    Vocabulary.read(vocabulary)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "ids array<int>",
        lambda texts: [_load_encoder(vocabulary).encode(texts)],
    )


def decode(df: DataFrame, vocabulary: str, *, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the token strings, including special tokens, joined as by ``tokenizers``.

    A byte-level vocabulary restores the original text, with U+FFFD for invalid UTF-8. A vocabulary without a decoder
    joins tokens with spaces. Null and unknown ids are skipped, and a null list decodes to an empty string. An
    existing ``decoded`` column is replaced.
    """
    _load_token_bytes(vocabulary)
    id_lists = F.coalesce(F.col(ids).try_cast("array<int>"), F.array())
    return with_computed_columns(
        df, id_lists, "decoded string", lambda block: [_decode_ids(block, vocabulary)]
    )


def round_trip(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """Encode and then decode a text to show the model's view of it. Both steps share one Python worker per task."""
    _load_token_bytes(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _load_encoder(vocabulary).encode(texts)
        return [ids, _decode_ids(ids, vocabulary)]

    return with_computed_columns(
        docs, sanitize_text(text), "ids array<int>, decoded string", encode_and_decode
    )


def apply_merges(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties. ``merges`` maps a pair to (rank, merged id).

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale heap entries are skipped when
    popped (lazy deletion), so n symbols take O(n log n).
    """
    heap = [
        (merge, index)
        for index, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # Append a sentinel that acts as the neighbour at both ends and never merges.
    symbols = [*symbols, _DELETED]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols)))
    while heap:
        merge, left = heappop(heap)
        right = next_index[left]
        if merges.get((symbols[left], symbols[right])) is not merge:
            continue
        symbols[left], symbols[right] = merge[1], _DELETED
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if left_merge := merges.get((symbols[predecessor], merge[1])):
            heappush(heap, (left_merge, predecessor))
        if right_merge := merges.get((merge[1], symbols[successor])):
            heappush(heap, (right_merge, left))
    return [symbol for symbol in symbols if symbol != _DELETED]


class _WordEncoder:
    """BPE encoder for words. Only normalization and pre-tokenization are delegated to ``tokenizers``."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        vocabulary = Vocabulary.read(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        if self._pieces("".join(_PROBE_WORDS)) != [
            piece for word in _PROBE_WORDS for piece in self._pieces(word)
        ]:
            raise ValueError(f"{path} must cut texts where white space begins")
        ids = vocabulary.ids
        self._special_ids = vocabulary.special_ids
        self._id_of = ids.get
        self._word_end = vocabulary.word_end
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b])
            for rank, (a, b) in enumerate(vocabulary.merges)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_pattern or '(?!)'})").split

    def __call__(self, words: list[str]) -> pa.Array:
        return pa.array(map(self._encode, words), TOKEN_IDS_TYPE)

    def _encode(self, word: str) -> list[int]:
        ids = []
        for part in self._around_specials(word):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
                continue
            for piece in self._pieces(part):
                symbols = [
                    *map(self._id_of, piece[:-1]),
                    self._id_of(piece[-1] + self._word_end),
                ]
                ids += apply_merges(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return ids

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer:
            text = self._normalizer.normalize_str(text)
        return (
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: str) -> WordCache:
    return WordCache(_WordEncoder(vocabulary))


def _decode_ids(id_lists: pa.Array, vocabulary: str) -> pa.Array:
    bytes_by_id, separator = _load_token_bytes(vocabulary)
    flat_ids = id_lists.flatten().fill_null(_DELETED).to_numpy()
    tokens = bytes_by_id.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(bytes_by_id)))
    )
    bounds = lengths_to_bounds(pc.list_value_length(id_lists).to_numpy())
    valid_offsets = lengths_to_bounds(np.asarray(tokens.is_valid()))
    joined = pc.binary_join(
        unflatten_lists(tokens.drop_null(), valid_offsets[bounds]), separator
    )
    return pa.array(
        [content.decode(errors="replace") for content in joined.to_pylist()],
        pa.string(),
    )


@lru_cache(maxsize=2)
def _load_token_bytes(path: str) -> tuple[pa.Array, bytes]:
    """Return the token bytes indexed by id (null for unused ids) and the token separator."""
    vocabulary = Vocabulary.read(path)
    decoder = vocabulary.steps["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(
            f"{path} must have a byte-level decoder or none, not {decoder['type']}"
        )
    to_bytes, separator = (token_bytes, b"") if decoder else (str.encode, b" ")
    bytes_by_id = {
        token_id: to_bytes(token)
        for token, token_id in {**vocabulary.ids, **vocabulary.special_ids}.items()
    }
    return (
        pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()),
        separator,
    )
