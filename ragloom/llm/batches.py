"""Helpers for processing the texts of an Arrow batch as flat arrays, in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ragloom.functions.expressions import unpack_struct

BLOCK_SIZE = 4 << 20
# Added to the size of each value, so that a block of tiny values also has a bounded row count.
ROW_OVERHEAD_BYTES = 256


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Build a short, non-null key from ``doc_id`` and a hash of ``text``. It works with null or duplicate ids too."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each block of a non-null string or array column.

    ``compute`` returns one array per output column. Existing columns with the same names are replaced. No shuffle
    is required.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch):
                arrays = [
                    pa.array(values).cast(field.type)
                    for values, field in zip(compute(block), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    struct_col = F.arrow_udf(compute_batches, schema)(input_col)
    return (
        df.withColumn("_computed", struct_col)
        .drop(*schema.names)
        .select("*", unpack_struct("_computed"))
        .drop("_computed")
    )


def iter_blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_size`` bytes. A value is never split across slices."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).to_numpy()
    for start, stop in pairwise(
        run_bounds(np.cumsum(sizes + np.int64(ROW_OVERHEAD_BYTES)) // block_size)
    ):
        yield values[start:stop]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the segments of ``data`` between consecutive ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of non-null numeric lists and the offsets that delimit each list."""
    return np.asarray(pc.list_flatten(lists)), lengths_to_bounds(
        np.asarray(pc.list_value_length(lists))
    )


def unflatten_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array from the segments of ``values`` between consecutive ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def hash_words(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word (a run of ``word_mask`` bytes in one text) and each text's word offsets."""
    follows_word_byte = np.concatenate([[False], word_mask])
    follows_word_byte[bounds] = False
    is_word_start = word_mask & ~follows_word_byte[:-1]
    word_bytes = data[word_mask]
    words = unflatten_bytes(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_word_start), bounds
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def segment_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given segments."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
