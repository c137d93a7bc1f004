"""Word shingle sets and their prefixes, ordered by ascending corpus frequency, for prefix filtering.

Two sets can reach a Jaccard threshold only if their prefixes overlap (Chaudhuri et al. 2006). With the rarest shingles
first, most documents have a prefix that shares nothing with any other document, so they need no comparison.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.batches import (
    ROW_OVERHEAD_BYTES,
    lengths_to_bounds,
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    segment_ids,
    segment_positions,
    run_bounds,
    sanitize_text,
    hash_words,
)
from ragloom.validation import require_at_least

# Fibonacci hashing constant (2^64 / golden ratio): an odd number whose multiples are well distributed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the shingle size in ``words`` and the minimum Jaccard similarity, ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single
    shingle. A text with no words has no shingles and never matches. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        require_at_least(1, words=self.words)
        if not 0.001 <= self.threshold <= 1:
            raise ValueError(f"threshold must be from 0.001 to 1, not {self.threshold}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array plus bounds. Texts must be non-null."""
    data, text_bounds = flatten_bytes(pc.ascii_lower(texts))
    hashes, bounds = hash_words(
        data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
    padded = np.insert(hashes, np.repeat(bounds[1:], shingle_size - 1), 0)
    windows = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        windows ^= padded[offset : offset + len(windows)]
        windows *= _HASH_MULTIPLIER
        windows ^= windows >> 32
    word_counts = np.diff(bounds)
    sizes = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = windows[
        segment_positions(
            bounds[:-1] + (shingle_size - 1) * np.arange(len(sizes)), sizes
        )
    ]
    bounds = lengths_to_bounds(sizes)

    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    duplicates = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
    duplicates[bounds] = False
    duplicates = np.flatnonzero(duplicates)
    return np.delete(shingles, duplicates), bounds - np.searchsorted(duplicates, bounds)


def with_prefixes(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Compute the shingle set ``size`` and the shared part of the prefix for each distinct ``doc_id`` and ``text``.

    ``unshared`` counts the keys unique to the document, which sort first; ``prefix`` holds the rarest shared keys that
    follow them. ``text`` is null when ``prefix`` is empty. A key is the leading bits of a shingle hash, with more bits
    used for larger corpora. Key collisions only overestimate frequencies, so they cause no false negatives.

    Texts are hash-partitioned into blocks of about ``block_bytes``. Each block emits one row of packed counts per key
    range (bucket) and receives the global counts of the keys that occur more than once. This counts all documents at
    about five bytes of shuffle per key, and even the most frequent key takes only one entry per block.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    total_bytes = docs.agg(
        F.sum(
            F.coalesce(F.octet_length("text"), F.lit(0))
            + F.lit(ROW_OVERHEAD_BYTES).cast("bigint")
        )
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1
    # Scale the hashes so that the upper 32 bits of a key are its bucket id, with as many buckets as blocks.
    divisor = np.uint64((1 << 32) // num_blocks + 1)

    def compute_shingle_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, bounds = shingle_sets(
            block["text"].combine_chunks(), similarity.words
        )
        shingles //= divisor
        return shingles.view(np.int64), bounds

    def count_keys(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(compute_shingle_keys(block)[0], return_counts=True)
        bounds = run_bounds(keys >> 32)
        return _pack_counts(
            np.full(len(bounds) - 1, block["block"][0].as_py()), keys, counts, bounds
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys, counts, bounds = _unpack_counts(partial_counts)
        key_indices = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(key_indices, counts)[key_indices]
        shared = np.flatnonzero(totals > 1)
        source_blocks = partial_counts["block"].to_numpy()[segment_ids(bounds)[shared]]
        bounds = run_bounds(source_blocks)
        return _pack_counts(
            source_blocks[bounds[:-1]], keys[shared], totals[shared], bounds
        )

    def build_prefixes(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        keys, bounds = compute_shingle_keys(block)
        unshared, prefix = _compute_prefixes(
            keys,
            bounds,
            *_unpack_counts(global_counts.sort_by("bucket"))[:2],
            similarity,
        )
        text = pc.if_else(
            pc.greater(pc.list_value_length(prefix), 0), block["text"], None
        )
        return pa.table(
            [block["doc_id"], np.diff(bounds), unshared, prefix, text], names=columns
        )

    columns = ["doc_id", "size", "unshared", "prefix", "text"]
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
    # Both passes over the texts reuse this shuffle.
    partitioned = texts.withColumn("block", block_id).repartition("block").distinct()
    global_counts = (
        partitioned.groupBy("block")
        .applyInArrow(count_keys, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
    )
    cogrouped = partitioned.groupBy("block").cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        build_prefixes,
        "doc_id long, size long, unshared long, prefix array<long>, text string",
    )


def _compute_prefixes(
    keys: np.ndarray,
    bounds: np.ndarray,
    shared_keys: np.ndarray,
    totals: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, pa.Array]:
    """Return, for each set, the number of keys not in the sorted ``shared_keys`` and the shared keys in its prefix."""
    numerator, denominator = similarity.ratio
    sizes = np.diff(bounds)
    key_indices = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, -1)[key_indices] == keys
    key_indices = key_indices[is_shared]
    set_ids = segment_ids(bounds)[is_shared]
    unshared = sizes - np.bincount(set_ids, minlength=len(sizes))
    prefix_lengths = np.minimum(
        sizes * (denominator - numerator) // denominator + 1, sizes
    )
    prefix_lengths = (prefix_lengths - unshared).clip(min=0)

    key_indices = key_indices[prefix_lengths[set_ids] > 0]
    set_ids = set_ids[prefix_lengths[set_ids] > 0]
    rarest_first = key_indices[np.lexsort((key_indices, totals[key_indices], set_ids))]
    prefix_indices = rarest_first[
        segment_positions(
            np.searchsorted(set_ids, np.arange(len(sizes))), prefix_lengths
        )
    ]
    return unshared, unflatten_lists(
        shared_keys[prefix_indices], lengths_to_bounds(prefix_lengths)
    )


def _pack_counts(
    block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    """Serialize each run of keys from one bucket as a row, storing the keys' lower 32 bits and counts as uint32."""
    arrays = {
        "keys": keys.astype("<u4"),
        "counts": counts.clip(max=0xFFFFFFFF).astype("<u4"),
    }
    packed = {
        name: unflatten_bytes(values.view(np.uint8), 4 * bounds).cast(pa.binary())
        for name, values in arrays.items()
    }
    return pa.table(
        {
            "block": block_ids.astype(np.int32),
            "bucket": (keys[bounds[:-1]] >> 32).astype(np.int32),
            **packed,
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (low_bits, bounds), (counts, _) = (
        flatten_bytes(table[name].combine_chunks()) for name in ("keys", "counts")
    )
    high_bits = np.repeat(
        table["bucket"].to_numpy().astype(np.int64) << 32, np.diff(bounds) // 4
    )
    return high_bits | low_bits.view("<u4"), counts.view("<u4"), bounds // 4
