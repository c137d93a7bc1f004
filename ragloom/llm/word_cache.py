"""Word-level tokenization cache, so that each worker tokenizes a distinct word only once."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ragloom.functions.text import WHITE_SPACE
from ragloom.llm.batches import unflatten_bytes, unflatten_lists, flatten_bytes

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 4096


class WordCache:
    """Encodes texts by caching the results of a function that maps a list of words to their token ids.

    A word spans from the start of one whitespace run to the start of the next. Results are exact for any tokenizer in
    which neither a token nor its selection crosses from non-whitespace characters into the whitespace that follows.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.Array], capacity: int = 1 << 20
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return unflatten_lists(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the input words, which are the smaller side, and probe it with the cached words.
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = [
            self._encode_words(batch.cast(pa.large_string()).to_pylist())
            for batch in batches
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices)
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._words, self._ids = words, ids
        return ids


def join_words(words: list[str]) -> Iterator[str]:
    """Concatenate the words, in order, into the fewest texts that split back into the same words."""
    start = 0
    for stop, (word, next_word) in enumerate(pairwise(words), 1):
        if word[-1] in WHITE_SPACE or next_word[0] not in " \n":
            yield "".join(words[start:stop])
            start = stop
    yield "".join(words[start:])


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the text boundaries and of each space or newline known to follow non-whitespace."""
    spaces = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_WHITE_SPACE_SUFFIX_TABLE[data[spaces - 2], data[spaces - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _build_byte_suffix_table(characters: str) -> np.ndarray:
    table = np.zeros((0x100, 0x100), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else ..., encoded[-1]] = True
    return table


_WHITE_SPACE_SUFFIX_TABLE = _build_byte_suffix_table(WHITE_SPACE)
