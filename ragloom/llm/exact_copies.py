"""Exact deduplication by file recipe: the ordered identifiers of a text's content-defined chunks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.batches import (
    unflatten_bytes,
    unflatten_lists,
    flatten_bytes,
    segment_positions,
    sanitize_text,
    with_computed_columns,
)
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import materialize, workspace
from ragloom.validation import require_at_least

MIN_CHUNK_BYTES = 128
MAX_CHUNK_BYTES = 8192

# A 16-bit Gear hash (Xia et al. 2014), so it depends on the last 16 bytes. One value in 1,024 marks a chunk boundary.
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(0x100)], np.uint16
)
_HASH_WINDOW = 16
_BOUNDARY_THRESHOLD = 64
_DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, *, carry: Sequence[str] = (), identifier_bytes: int = 8
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each row of ``docs``.

    Rows with byte-identical ``text`` form a group, and the row with the largest id is kept. Hash collisions cannot
    cause false matches: chunks are deduplicated by their bytes, and chunk identifiers start at ``identifier_bytes``
    and are widened until they are unique. Each chunk is shuffled at most once per task, and whole documents are
    never shuffled.

    A null text is treated as empty, and a null id sorts lowest. Identical rows count as duplicates, and exactly one
    row per group is kept even on ties. A long text just has a longer recipe. Empty input gives empty output. Other
    columns are ignored unless listed in ``carry``.
    """
    require_at_least(1, identifier_bytes=identifier_bytes)
    chunked = with_chunks(docs.select(F.struct("doc_id", *carry).alias("row"), "text"))
    width = _find_collision_free_width(chunked, identifier_bytes)
    recipe = F.transform("chunks", lambda chunk: F.substring(_digest(chunk), 1, width))
    # The generated id breaks ties between identical rows. It is stable because it is materialized before use.
    precedence = F.struct("row.doc_id", F.monotonically_increasing_id().alias("number"))
    recipes = materialize(
        chunked.select("row", recipe.alias("recipe"), precedence.alias("precedence"))
    )

    groups = recipes.groupBy("recipe").agg(
        F.max("precedence").alias("keeper"), F.count("*").alias("group_size")
    )
    return skew_safe_join(recipes, groups, "recipe").select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("precedence.number") == F.col("keeper.number")).alias("kept"),
        *[F.col("row")[name].alias(name) for name in carry],
    )


def with_chunks(docs: DataFrame) -> DataFrame:
    """Add ``chunks``: the UTF-8 bytes of ``text`` in content-defined chunks, so edits only move nearby boundaries."""

    def split_into_chunks(texts: pa.Array) -> list[pa.Array]:
        data, text_bounds = flatten_bytes(texts)
        chunk_bounds = _chunk_bounds(data, text_bounds)
        return [
            unflatten_lists(
                unflatten_bytes(data, chunk_bounds),
                np.searchsorted(chunk_bounds, text_bounds),
            )
        ]

    return with_computed_columns(
        docs, sanitize_text(), "chunks array<binary>", split_into_chunks
    )


def _chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    rolling_hash = _GEAR[data]
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidate_ends = np.flatnonzero(rolling_hash < _BOUNDARY_THRESHOLD)
    text_starts = text_bounds[np.searchsorted(text_bounds, candidate_ends, "right") - 1]
    # The first hash windows of a text overlap the previous text, so they must not affect any boundary.
    window_in_text = candidate_ends - text_starts >= _HASH_WINDOW
    bounds = candidate_ends[window_in_text] + 1
    text_starts = text_starts[window_in_text]
    previous_bounds = np.maximum(np.append(0, bounds)[:-1], text_starts)
    bounds = np.union1d(
        bounds[bounds - previous_bounds >= MIN_CHUNK_BYTES], text_bounds
    )

    num_parts = -(-np.diff(bounds) // MAX_CHUNK_BYTES)
    return np.append(
        np.repeat(bounds[:-1], num_parts)
        + segment_positions(np.zeros_like(num_parts), num_parts) * MAX_CHUNK_BYTES,
        bounds[-1],
    )


def _find_collision_free_width(chunked: DataFrame, width: int) -> int:
    """Return a digest prefix length, of at least ``width`` bytes, at which no two distinct chunks collide."""
    with workspace(chunked.sparkSession) as materializer:
        distinct_chunks = chunked.select(F.explode("chunks").alias("chunk")).distinct()
        digests = materializer(
            distinct_chunks.select(_digest(F.col("chunk")).alias("digest"))
        )
        while (
            not digests.groupBy(F.substring("digest", 1, width))
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            if width >= _DIGEST_BYTES:
                raise RuntimeError("two different chunks have the same SHA-256 digest")
            width *= 2
    return width


def _digest(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))
