"""Split HTML documents into token-bounded chunks: sections, then blocks, then overlapping chunks.

Each stage is available as a DataFrame. Later stages run the earlier ones in the same pass over a document, so
its text is serialized to Python only once. Filtering, numbering and id generation stay in the JVM.

A document that cannot be split produces no rows and does not fail the job. ``chunk_pages`` reports these errors.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions import markup, packing
from ragloom.functions.guarded import safe_apply
from ragloom.functions.packing import ChunkSettings
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import materialize
from ragloom.validation import require_at_least

CHUNK_COLUMNS = "id bigint not null, url string not null, chunk_no int not null, content string not null"

_CHUNK_ARRAY_TYPE = "array<struct<content:string,n_tokens:int>>"
_MAX_REHASHES = 3


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the maximum ``text`` per ``url``, so the result is independent of row order. Supports streaming."""
    return (
        documents.filter(F.isnotnull("text"))
        .groupBy("url")
        .agg(F.max("text").alias("text"))
    )


def sections(documents: DataFrame) -> DataFrame:
    """Split documents into plain-text sections: one per ``h1`` and one for the content between headings.

    Returns ``url, section_no, is_heading, text``.
    """
    split_df = _apply_splitter(
        markup.sections,
        "array<struct<is_heading:boolean,text:string>>",
        documents,
        "url",
    )
    return _explode_parts(split_df, "url", F.col("parts"), "section_no")


def split_into_blocks(
    documents: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Split documents into blocks, merging small sections up to half the chunk size.

    Returns ``url, block_no, n_sections, n_tokens, text``.
    """
    result_type = "array<struct<n_sections:int,n_tokens:int,text:string>>"
    split_df = _apply_splitter(
        lambda html: packing.merge_sections(_extract_section_texts(html), settings),
        result_type,
        documents,
        "url",
    )
    return _explode_parts(split_df, "url", F.col("parts"), "block_no")


def split_texts(
    texts: DataFrame, key: str, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Split plain ``text`` into chunks at paragraph breaks, line breaks or spaces, never within a word.

    Returns ``key, chunk_no, content, n_tokens``.
    """
    separators = [separator for separator in packing.SEPARATORS if separator]
    split_df = _apply_splitter(
        partial(packing.chunks, settings=settings, separators=separators),
        _CHUNK_ARRAY_TYPE,
        texts,
        key,
    )
    return _explode_parts(
        split_df, key, _filter_short_chunks(F.col("parts"), settings), "chunk_no"
    )


def chunks(
    documents: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Split each document's blocks into chunks and drop the chunks that are too short.

    Returns ``url, chunk_no, content, n_tokens``.
    """
    split_df = _apply_splitter(
        partial(_chunk_page, settings=settings), _CHUNK_ARRAY_TYPE, documents, "url"
    )
    return _explode_parts(
        split_df, "url", _filter_short_chunks(F.col("parts"), settings), "chunk_no"
    )


def chunk_pages(
    documents: DataFrame,
    settings: ChunkSettings = ChunkSettings(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one ``url, *carried, chunks, error`` row per document, with its retained chunks or its error."""
    outcome = safe_apply(
        partial(_chunk_page, settings=settings), F.col("text"), _CHUNK_ARRAY_TYPE
    )
    return documents.withColumn("outcome", outcome).select(
        "url",
        *carried,
        _filter_short_chunks(F.col("outcome.result"), settings).alias("chunks"),
        "outcome.error"
    )


def explode_chunks(pages: DataFrame) -> DataFrame:
    """Explode the output of ``chunk_pages`` into ``id, url, chunk_no, content, n_tokens`` rows.

    The id is a hash of ``url, chunk_no``.
    """
    chunks_df = _explode_parts(pages, "url", F.col("chunks"), "chunk_no")
    return chunks_df.select(F.xxhash64("url", "chunk_no").alias("id"), "*")


def resolve_id_collisions(df: DataFrame) -> DataFrame:
    """Rehash the ids of stored chunks that collide, leaving all other ids unchanged.

    A few 64-bit hash collisions are expected among billions of chunks. If there are none, ``df`` itself is returned.
    """
    for _ in range(1 + _MAX_REHASHES):
        collisions = df.groupBy("id").count().filter(F.col("count") > 1)
        if collisions.isEmpty():
            return df
        next_id = F.when(F.isnull("count"), F.col("id")).otherwise(
            F.xxhash64("id", "url", "chunk_no")
        )
        df = (
            skew_safe_join(df, materialize(collisions), "id", "left")
            .withColumn("id", next_id)
            .select(df.columns)
        )
    raise RuntimeError(
        "chunk ids are not unique, so some url and chunk_no must occur twice"
    )


def compare_settings(
    documents: DataFrame, candidates: Sequence[ChunkSettings]
) -> DataFrame:
    """Compute the chunk and token statistics that each candidate setting would produce.

    Each document is parsed once for all settings, and only the chunk sizes are returned from Python.
    """
    require_at_least(1, candidates=len(candidates))

    def compute_chunk_sizes(html: str) -> list[list[int]]:
        texts = _extract_section_texts(html)
        return [
            [size for _, size in _chunk_sections(texts, settings)]
            for settings in candidates
        ]

    def aggregate_stats(sizes: Column, settings: ChunkSettings) -> Column:
        valid_sizes = F.filter(sizes, lambda size: size > settings.min_tokens)
        metrics = {
            "max_tokens": F.lit(settings.max_tokens),
            "overlap": F.lit(settings.overlap),
            "n_documents": F.count_if(F.size(valid_sizes) > 0),
            "n_chunks": F.sum(F.size(valid_sizes)),
            "total_tokens": F.sum(
                F.aggregate(valid_sizes, F.lit(0), lambda total, size: total + size)
            ),
            "longest": F.max(F.array_max(valid_sizes)),
            "n_dropped": F.sum(F.size(sizes) - F.size(valid_sizes)),
        }
        return F.struct(
            *[F.zeroifnull(metric).alias(name) for name, metric in metrics.items()]
        )

    sizes_df = _apply_splitter(
        compute_chunk_sizes, "array<array<int>>", documents, "url"
    )
    stats = [
        aggregate_stats(F.col("parts")[i], settings)
        for i, settings in enumerate(candidates)
    ]
    return sizes_df.agg(F.array(*stats).alias("rows")).select(F.inline("rows"))


def _extract_section_texts(html: str) -> list[str]:
    return [text for _, text in markup.sections(html)]


def _chunk_page(html: str, settings: ChunkSettings) -> list[tuple[str, int]]:
    return _chunk_sections(_extract_section_texts(html), settings)


def _chunk_sections(
    section_texts: list[str], settings: ChunkSettings
) -> list[tuple[str, int]]:
    """Merge sections into blocks and chunk each block separately, so overlap never crosses a block boundary."""
    return [
        chunk
        for *_, text in packing.merge_sections(section_texts, settings)
        for chunk in packing.chunks(text, settings)
    ]


def _filter_short_chunks(parts: Column, settings: ChunkSettings) -> Column:
    return F.filter(parts, lambda chunk: chunk.n_tokens > settings.min_tokens)


def _apply_splitter(
    splitter: Callable[[str], list], result_type: str, df: DataFrame, key: str
) -> DataFrame:
    """Apply ``splitter`` to each non-null text and return ``key, parts``.

    The splitter first runs on a sample text, so invalid settings raise instead of being swallowed as row errors.
    """
    splitter("A plain text.")
    parts = safe_apply(splitter, F.col("text"), result_type)["result"].alias("parts")
    return df.filter(F.isnotnull("text")).select(key, parts)


def _explode_parts(
    df: DataFrame, key: str, parts: Column, position_col: str
) -> DataFrame:
    return df.select(key, F.posexplode(parts).alias(position_col, "part")).select(
        key, position_col, "part.*"
    )
