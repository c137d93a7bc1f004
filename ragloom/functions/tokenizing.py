"""Token counting. A tokenizer is any picklable function that maps a list of texts to their token counts."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.text import WHITE_SPACE, token_count

Tokenizer = Callable[[list[str]], list[int]]

_TOKEN = re.compile(f"[^{WHITE_SPACE}]+")
# Puts each whitespace character between letters, digits and punctuation to test how a vocabulary tokenizes it.
_PROBE_TEXT = "".join(
    space.join(["of", "The", "1", "2.", "(it", "'s", "", ""]) for space in WHITE_SPACE
)
_WORD_CACHE_SIZE = 1 << 18


def split_tokens(text: str) -> list[str]:
    """Split a text on whitespace."""
    # str.split is much faster than a regex, but it also splits on these four characters, which are not whitespace.
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return _TOKEN.findall(text)
    return text.split()


def whitespace_tokenizer(texts: list[str]) -> list[int]:
    """Count the whitespace-separated tokens in each text."""
    return [len(split_tokens(text)) for text in texts]


@dataclass(frozen=True)
class SubwordTokenizer:
    """Count a model's subword tokens, without start and end tokens, truncation or padding.

    ``vocabulary`` is the path to a ``tokenizers`` JSON file, which must be available on every executor.
    """

    vocabulary: str

    def __call__(self, texts: list[str]) -> list[int]:
        return list(map(_load_token_counter(self.vocabulary), texts))


def count_tokens(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the token count of each text according to ``tokenizer``, or null for a null text."""
    if tokenizer is whitespace_tokenizer:
        return token_count(text)

    @F.arrow_udf("int")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        return pa.array(
            tokenizer(dict_encoded.dictionary.to_pylist()), pa.int32()
        ).take(dict_encoded.indices)

    return count_tokens_udf(text)


@cache
def _load_token_counter(vocabulary: str) -> Callable[[str], int]:
    """Load a token counter once per worker. If whitespace is only a separator, it sums cached per-word counts."""
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def count(text: str) -> int:
        return len(encode(text))

    if encode(_PROBE_TEXT) != [
        token for word in split_tokens(_PROBE_TEXT) for token in encode(word)
    ]:
        return count
    cached_count = lru_cache(_WORD_CACHE_SIZE)(count)
    return lambda text: sum(map(cached_count, split_tokens(text)))
