"""Embed a text column with a user-supplied model."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.guarded import attempt
from ragloom.functions.text import is_blank
from ragloom.functions.vectors import to_arrow_vectors

_TEXTS_PER_CALL = 1024
# Word length is used as a proxy for rarity, capped at this many characters.
_FULL_WEIGHT_LENGTH = 6


class Embedder(Protocol):
    """A picklable text embedding model. Its ``name`` must change whenever its vectors do."""

    name: str
    dimensions: int

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Return one nonzero vector of size ``dimensions`` per text. Vectors need not be normalized."""


def embed(text: Column, model: Embedder) -> Column:
    """Return the L2-normalized embedding of each text. Null or blank texts yield null and are not sent to the model.

    A text that still fails when retried on its own also yields null. If the model fails on all input, the job fails.
    """

    def embed_batch(texts: pa.Array) -> pa.Array:
        # Deduplicate within the batch so that frequently repeated boilerplate is embedded only once.
        encoded = texts.dictionary_encode()
        distinct_texts = encoded.dictionary.to_pylist()
        matrix = np.empty((len(distinct_texts), model.dimensions), np.float32)
        for start in range(0, len(distinct_texts), _TEXTS_PER_CALL):
            batch_slice = slice(start, start + _TEXTS_PER_CALL)
            matrix[batch_slice] = _embed_or_nan(model, distinct_texts[batch_slice])
        row_indices = pa.array(
            np.arange(len(distinct_texts)), mask=np.isnan(matrix[:, 0])
        )
        return to_arrow_vectors(matrix).take(row_indices.take(encoded.indices))

    # Mark the UDF nondeterministic, or Spark calls the model a second time when filtering on the embedding.
    return F.arrow_udf(embed_batch, "array<float>").asNondeterministic()(
        F.when(~is_blank(text), text)
    )


def _embed_or_nan(model: Embedder, texts: list[str]) -> np.ndarray:
    """Embed texts, bisecting failed batches and returning NaN for failing texts. Raise if a health check also fails."""
    matrix, error = attempt(_embed_normalized, model, texts)
    if not error:
        return matrix
    _embed_normalized(model, ["A plain text."])
    if len(texts) == 1:
        return np.full((1, model.dimensions), np.nan)
    middle = len(texts) // 2
    return np.vstack(
        [_embed_or_nan(model, texts[:middle]), _embed_or_nan(model, texts[middle:])]
    )


def _embed_normalized(model: Embedder, texts: list[str]) -> np.ndarray:
    matrix = np.asarray(model(texts), np.float64)
    if matrix.shape != (len(texts), model.dimensions):
        raise ValueError(
            f"{model.name} gave the shape {matrix.shape} for {len(texts)} texts"
        )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if not np.all(np.isfinite(norms) & (norms > 0)):
        raise ValueError(f"{model.name} gave a vector that is zero or not finite")
    return matrix / norms


@dataclass(frozen=True)
class HashingEmbedder:
    """An offline stub using signed feature hashing (Weinberger et al., 2009). It is lexical rather than semantic.

    The features are a text's distinct words and, if ``word_pairs`` is set, its distinct bigrams.
    """

    dimensions: int = 64
    word_pairs: bool = False

    @property
    def name(self) -> str:
        """The model name, which encodes every setting that affects the vectors."""
        return (
            f"hashed-{'word-pairs' if self.word_pairs else 'words'}-{self.dimensions}"
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        features = self._features(texts).drop_duplicates(["row", "hash"])
        hashes = features["hash"].to_numpy().view(np.int64)
        buckets = (
            features["row"].to_numpy() * self.dimensions + hashes % self.dimensions
        )
        signed_weights = np.where(hashes < 0, -1.0, 1.0) * features["weight"].to_numpy()
        matrix = np.bincount(
            buckets, signed_weights, len(texts) * self.dimensions
        ).reshape(len(texts), self.dimensions)
        # Avoid zero vectors for texts that have no words or whose features cancel out.
        matrix[~matrix.any(axis=1), 0] = 1
        return matrix

    def _features(self, texts: list[str]) -> pd.DataFrame:
        word_lists = pc.split_pattern_regex(
            pc.utf8_lower(pa.array(texts, pa.string())), r"[^\pL\pN]+"
        )
        words = word_lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        rows = pc.list_parent_indices(word_lists).to_numpy()
        hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False))[
            codes
        ]
        weights = np.minimum(
            pc.utf8_length(words.dictionary).to_numpy(), _FULL_WEIGHT_LENGTH
        )[codes]
        unigrams = pd.DataFrame({"row": rows, "hash": hashes, "weight": weights})
        if not self.word_pairs:
            return unigrams
        bigram_hashes = pd.util.hash_array(pd.util.hash_array(hashes[:-1]) ^ hashes[1:])
        bigrams = pd.DataFrame(
            {
                "row": rows[1:],
                "hash": bigram_hashes,
                "weight": weights[:-1] + weights[1:],
            }
        )
        return pd.concat([unigrams, bigrams[rows[:-1] == rows[1:]]])
