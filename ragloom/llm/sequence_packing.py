"""Pack tokenized documents into training sequences with little padding and no unnecessary splits (Ding et al. 2024)."""

from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.batches import (
    lengths_to_bounds,
    unflatten_bytes,
    unflatten_lists,
    flatten_lists,
    segment_positions,
    sanitize_text,
    with_computed_columns,
)
from ragloom.llm.vocabulary import Vocabulary, token_bytes
from ragloom.llm.word_cache import WordCache, join_words
from ragloom.sources.scratch import materialize
from ragloom.validation import require_at_least

_TOKEN_ID_DTYPE = np.dtype("<u4")


def split_into_pieces(
    docs: DataFrame, vocabulary: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only the documents longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, the piece's ``start`` and ``length`` within the document's tokens,
    and its ``ids`` as little-endian uint32 values. Every piece except a document's first has exactly ``capacity``
    tokens. ``vocabulary`` is the path to a byte-level BPE file, which must exist on every executor.

    A null or empty text yields one piece containing only ``end_id``. Rows are split independently, including those
    with a null or duplicate id. Other columns are ignored.
    """
    require_at_least(1, capacity=capacity)
    require_at_least(0, end_id=end_id)
    Vocabulary.read(vocabulary).require_byte_level()

    def tokenize_and_split(texts: pa.Array) -> list:
        ids, bounds = flatten_lists(_load_tokenizer(vocabulary).encode(texts))
        ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), bounds[1:], end_id)
        num_full, remainder = np.divmod(np.diff(bounds), capacity)
        piece_indices = segment_positions(np.zeros_like(num_full), num_full + 1)
        lengths = np.where(
            piece_indices == 0, np.repeat(remainder + 1, num_full + 1), capacity
        )
        pieces = unflatten_bytes(
            ids.view(np.uint8), lengths_to_bounds(lengths) * _TOKEN_ID_DTYPE.itemsize
        )
        return [remainder + 1, unflatten_lists(pieces, lengths_to_bounds(num_full + 1))]

    split_docs = with_computed_columns(
        docs.select("doc_id", "text"),
        sanitize_text(),
        "first bigint, pieces array<binary>",
        tokenize_and_split,
    )
    piece_index = F.col("piece").cast("bigint")
    return split_docs.select(
        "doc_id", "first", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        F.when(piece_index > 0, F.col("first") + (piece_index - 1) * capacity)
        .otherwise(0)
        .alias("start"),
        (F.length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int,
    nearly_full: float = 0.98,
    task_items: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` so that no sequence exceeds ``capacity``.

    Rows are hash-partitioned into groups of about ``task_items``, and each partition is packed by ``length`` using
    best-fit decreasing. Bins with a fill ratio of at least ``nearly_full`` are final. The rest are repacked as items at
    the next level of a tree, merging ``fan_in`` partitions at a time up to the root. Only ids and lengths are shuffled
    between levels.

    Each partition promotes only its least-filled bins, capped so that its parent gets at most ``task_items``. Its other
    bins become sequences unchanged, since they could not be merged anyway: best fit leaves at most one bin per
    partition half empty, two fuller bins never merge, and anything that fits a retained bin also fits every promoted
    bin.

    Each row is placed exactly once, including duplicates, and ties on length follow input order. Rows whose length is
    null or outside 1 to ``capacity`` get nulls. Empty input gives empty output. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all other columns are preserved.
    """
    require_at_least(1, capacity=capacity)
    require_at_least(2, fan_in=fan_in)
    require_at_least(fan_in, task_items=task_items)

    def pack_partition(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = items["length"].to_numpy()
        bin_ids, offsets = best_fit(lengths.tolist(), capacity)
        bin_sizes = np.bincount(bin_ids, lengths, len(items)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_sizes > 0) & (bin_sizes < nearly_full * capacity)
        )
        is_final = np.ones(len(items), bool)
        is_final[
            underfull[
                np.argsort(bin_sizes[underfull], kind="stable")[: task_items // fan_in]
            ]
        ] = False
        # A bin is identified by its first item's id. If the bin is promoted, that item's row also stores the bin size.
        columns = {
            "bin": items["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(bin_sizes, mask=is_final),
        }
        return pa.table({"node": items["node"], "item": items["item"], **columns})

    input_df = pieces.drop("sequence_id", "offset")
    rows = materialize(
        input_df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
        )
    )
    items = rows.select("item", "row.length").filter(
        F.col("length").between(1, capacity)
    )
    num_nodes = max(1, -(-rows.count() // task_items))
    items, levels = (
        items.withColumn("node", F.pmod(F.xxhash64("item"), F.lit(num_nodes))),
        [],
    )
    while num_nodes:
        schema = "node bigint, item bigint, bin bigint, offset bigint, residual bigint"
        levels.append(
            materialize(items.groupBy("node").applyInArrow(pack_partition, schema))
        )
        promoted_bins = levels[-1].filter(F.col("residual").isNotNull())
        items = promoted_bins.select(
            "item",
            F.col("residual").alias("length"),
            F.expr(f"node div {fan_in}").alias("node"),
        )
        num_nodes = -(-num_nodes // fan_in) if num_nodes > 1 else 0
    return rows.join(_resolve_placements(levels), "item", "left").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin that fits it.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, item)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bin_ids, offsets


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Return the final bin and offset of each leaf item, joining top-down so that the smallest levels come first."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements


@lru_cache(maxsize=1)
def _load_tokenizer(vocabulary: str) -> WordCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_to_id = tokenizer.get_vocab()
    token_sizes = np.zeros(max(token_to_id.values()) + 1, np.int64)
    token_sizes[list(token_to_id.values())] = [
        len(token_bytes(token)) for token in token_to_id
    ]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_sizes[token_id] = len(token.content.encode())

    def encode_words(words: list[str]) -> pa.Array:
        # Encode words together to amortize per-call overhead, then recover word boundaries from their byte lengths.
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in join_words(words)
        )
        ids = np.concatenate([encoding.ids for encoding in encodings], dtype=np.int32)
        word_bounds = lengths_to_bounds([len(word.encode()) for word in words])
        return unflatten_lists(
            ids, np.searchsorted(lengths_to_bounds(token_sizes[ids]), word_bounds)
        )

    return WordCache(encode_words)
