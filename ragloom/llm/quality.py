"""Document quality scoring with k-nearest neighbours in a latent semantic space."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.vectors import to_arrow_vectors
from ragloom.llm.batches import (
    flatten_bytes,
    flatten_lists,
    segment_ids,
    sanitize_text,
    with_computed_columns,
    hash_words,
)
from ragloom.validation import require_at_least

# Each text has three feature groups: hashed words, bigram repeat distances, and layout. Layout features are byte
# trigrams, with each byte mapped to one of these character classes or to a default class for all other letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "\"'()[]{}-",
    "|/\\<>",
    "#$%&*+=@^_`~",
)
_BYTE_TO_CLASS = bytes(
    next((n for n, members in enumerate(_CHAR_CLASSES, 1) if chr(b) in members), 0)
    for b in range(0x100)
)
_CLASS_COUNT = len(_CHAR_CLASSES) + 1
_LAST_WORD_CLASS = 2
_WORD_BUCKETS = 1024
_DISTANCE_BUCKETS = 16
NUM_TERMS = _WORD_BUCKETS + _DISTANCE_BUCKETS + _CLASS_COUNT**3

# Number of texts compared against all labelled vectors in a single matrix multiplication.
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class QualityModel:
    """A projection of term weights into a latent space (``centre``, ``basis``), with labelled unit vectors in it."""

    centre: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def score(
        self, docs: DataFrame, *, text: str = "text", neighbours: int = 9
    ) -> DataFrame:
        """Add a ``score`` column: the mean label of the nearest ``neighbours``, weighted by cosine similarity.

        Texts are never truncated and are compared with every labelled vector. Ties with the k-th neighbour are
        included. Null text is treated as empty; an empty text has all-zero term weights and is projected like any
        other. If no similarity is positive, the score falls back to the mean label, or 0.5 if the model has no labels.
        Each row is scored independently from its text alone, so duplicate rows are preserved and empty input gives
        empty output. An existing ``score`` column is overwritten.
        """
        require_at_least(1, neighbours=neighbours)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            blocks = (
                texts[start : start + _BLOCK_ROWS]
                for start in range(0, len(texts), _BLOCK_ROWS)
            )
            return [
                np.concatenate(
                    [
                        broadcast_model.value.vote(term_weights(block), neighbours)
                        for block in blocks
                    ]
                )
            ]

        return with_computed_columns(
            docs, sanitize_text(text), "score double", score_batch
        )

    def vote(self, weights: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the similarity-weighted k-NN score for each row of term weights."""
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        similarities = (
            _normalize_rows((weights - self.centre) @ self.basis) @ self.vectors.T
        )
        kth = -min(neighbours, len(self.labels))
        # Allow for floating-point error: identical vectors get slightly different similarities by matrix position.
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-9
        row_idx, neighbour_idx = np.nonzero(similarities >= cutoff.clip(min=1e-9))
        votes = similarities[row_idx, neighbour_idx]
        total, label_sum = (
            np.bincount(row_idx, values, len(weights))
            for values in (votes, votes * self.labels[neighbour_idx])
        )
        return np.divide(
            label_sum,
            total,
            out=np.full(len(weights), self.labels.mean()),
            where=total > 0,
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, *, examples: int = 4096, dimensions: int = 32
) -> QualityModel:
    """Fit the latent space on up to ``examples`` labelled documents, sampled by the hash of ``doc_id``.

    ``labels`` must have a ``doc_id`` and a ``label`` between 0 and 1. Out-of-range labels, nulls and ids missing from
    ``docs`` are ignored. Each id yields one example: duplicate labels are averaged, and one text is chosen if there are
    several. ``examples`` bounds both training memory (8 KB per example) and model size (8 bytes per example for each
    of the ``dimensions``).
    """
    require_at_least(1, examples=examples, dimensions=dimensions)
    valid_labels = (
        labels.filter(F.col("label").between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        examples
    )

    def vectorize_batch(texts: pa.Array) -> list[pa.Array]:
        blocks = (
            texts[start : start + _BLOCK_ROWS]
            for start in range(0, len(texts), _BLOCK_ROWS)
        )
        return [
            pa.concat_arrays(
                [to_arrow_vectors(term_weights(block)) for block in blocks]
            )
        ]

    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = with_computed_columns(
        sampled_docs, sanitize_text(), "weights array<float>", vectorize_batch
    )
    table = (
        features.groupBy("doc_id", "label")
        .agg(F.max("weights").alias("weights"))
        .toArrow()
        .sort_by("doc_id")
    )

    weights = (
        flatten_lists(table["weights"])[0]
        .reshape(len(table), NUM_TERMS)
        .astype(np.float64)
    )
    centre = weights.sum(0) / max(1, len(weights))
    weights -= centre
    basis = _top_singular_vectors(weights, dimensions)
    return QualityModel(
        centre, basis, _normalize_rows(weights @ basis), table["label"].to_numpy()
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each text's term frequencies, normalized per feature group to offset text length."""
    data, bounds = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    hashes, word_bounds = hash_words(
        flatten_bytes(pc.ascii_lower(texts))[0], bounds, classes <= _LAST_WORD_CLASS
    )
    prev_classes = _lag_within_text(classes, bounds)
    trigrams = (
        classes.astype(np.int16) * _CLASS_COUNT + prev_classes
    ) * _CLASS_COUNT + _lag_within_text(prev_classes, bounds)
    feature_groups = [
        _term_frequencies(
            (hashes % _WORD_BUCKETS).astype(np.int16), word_bounds, _WORD_BUCKETS
        ),
        _term_frequencies(
            _bigram_repeat_distances(hashes, word_bounds),
            word_bounds,
            _DISTANCE_BUCKETS,
        ),
        _term_frequencies(trigrams, bounds, _CLASS_COUNT**3),
    ]
    return np.sqrt(np.hstack(feature_groups), dtype=np.float32)


def _bigram_repeat_distances(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bit length of each bigram's distance to its previous occurrence in the same text, or 0 if none."""
    bigrams = (hashes ^ (_lag_within_text(hashes, bounds) << 1)) >> 32
    sorted_keys = np.sort(bigrams << 32 | np.arange(len(bigrams), dtype=np.uint64))
    positions = sorted_keys.astype(np.uint32)
    text_ids = segment_ids(bounds)
    repeat_idx = np.flatnonzero(np.diff(sorted_keys >> 32) == 0)
    earlier = positions[repeat_idx]
    later = positions[repeat_idx + 1]
    distances = np.zeros(len(bigrams), np.float32)
    distances[later] = (later - earlier) * (text_ids[later] == text_ids[earlier])
    return np.frexp(distances)[1].clip(max=_DISTANCE_BUCKETS - 1)


def _lag_within_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the previous value for each position, or 0 at the start of a text."""
    shifted = np.insert(values, 0, 0)
    shifted[bounds] = 0
    return shifted[:-1]


def _term_frequencies(
    terms: np.ndarray, bounds: np.ndarray, num_terms: int
) -> np.ndarray:
    counts = np.bincount(
        segment_ids(bounds) * num_terms + terms, minlength=(len(bounds) - 1) * num_terms
    )
    return counts.reshape(-1, num_terms) / np.diff(bounds).clip(min=1)[:, None]


def _top_singular_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration (Halko et al. 2011)."""
    subspace = np.random.default_rng(0).standard_normal((NUM_TERMS, 2 * k))
    for _ in range(4):
        subspace, _ = np.linalg.qr(matrix.T @ (matrix @ subspace))
    _, singular_values, right_vectors = np.linalg.svd(
        matrix @ subspace, full_matrices=False
    )
    return subspace @ right_vectors[singular_values > 1e-9][:k].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)
