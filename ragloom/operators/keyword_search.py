"""Exact retrieval for questions without an embedding, using BM25 (Robertson and Zaragoza, 2009) with corpus statistics.

Chunks are hash-partitioned into size-bounded shards, whose posting lists are built once and stored as one row per
shard. A search cogroups question batches (``tile``) with small shard groups (``shelf``) in the same scope. Within each
task, quantized impact scores give an upper bound on every chunk's score (Anh et al., 2001), and only chunks that can
beat a question's current top hits are scored exactly. No terms are pruned, and each shard group emits only its top
``k`` rows per question, plus ties.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ragloom.functions.text import extract_words, words
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.topk import (
    SearchLimits,
    SparseScores,
    top_k_pairs,
    ranked,
    ranking_score,
)
from ragloom.operators.vector_search import (
    NUM_RESULTS,
    scope_column,
    with_chunk_columns,
)
from ragloom.sources.scratch import materialize, workspace
from ragloom.validation import require_at_least

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# These settings affect per-task runtime and memory use, but never the search results.
_SHARD_TEXT_BYTES = 16 << 20
_TILE_WORDS = 1 << 18
_LOOKUPS_AT_ONCE = 1 << 17
_SHARDS_PER_GROUP = 8
_QUANTIZATION_SCALE = 256
# Fine quantization steps per coarse step. At this size, the upper bounds of most questions fit in a uint8.
_STRIDE = 64
_LANES = 512
# Terms in more than this fraction of a shard's chunks are accumulated as dense rows instead of posting by posting.
_COMMON_TERM_FRACTION = 1 / 32
# Dense rows use up to 32 times the space of their postings, so cap the total cells and favor the most common terms.
_MAX_COMMON_TERM_CELLS = 1 << 23

# Scores that differ by more than this cannot tie after being rounded for ranking.
_TIE_TOLERANCE = 1e-5

_SHARD_KEY = ["scope", "shard"]
_COGROUP_KEY = ["scope", "shelf", "tile"]


def build_vocabulary(chunks: DataFrame) -> DataFrame:
    """Return the document frequency of each word as ``word, n_chunks``.

    An extra row with a null word holds the corpus statistics: total ``n_chunks`` and their ``mean_length``.
    """
    tokenized = chunks.dropna(subset=["content"]).select(
        extract_words(F.col("content")).alias("words")
    )
    return (
        tokenized.select(F.size("words").alias("length"), "words")
        .select("length", _explode_words_with_null(F.array_distinct("words")))
        .groupBy("word")
        .agg(
            F.count("*").alias("n_chunks"),
            F.when(F.isnull("word"), F.avg("length")).alias("mean_length"),
        )
    )


@dataclass(frozen=True)
class KeywordIndex:
    """Sharded BM25 index holding the chunks, each shard's ``ids`` and ``postings``, and each scope's ``n_shards``.

    A chunk that shares no word with a question scores 0, so a question with no known words still returns hits.
    """

    chunks: DataFrame
    shards: DataFrame
    scopes: DataFrame
    within: str | None
    depth: int

    @classmethod
    def build(
        cls,
        chunks: DataFrame,
        vocabulary: DataFrame,
        *,
        within: str | None = "retriever",
        depth: int = NUM_RESULTS,
        shard_chunks: int = 32768,
    ) -> "KeywordIndex":
        """Index the chunks using the stored output of ``build_vocabulary``, for searches of up to ``depth`` hits.

        Each question searches the chunks that match its ``within`` column, or all chunks if ``within`` is None. A
        shard holds up to about ``shard_chunks`` chunks, or fewer if they are long.
        """
        require_at_least(1, depth=depth, shard_chunks=shard_chunks)
        corpus_stats = (
            vocabulary.where(F.isnull("word")).select("n_chunks", "mean_length").first()
        )
        corpus_size, mean_length = corpus_stats or (0, 0.0)
        texts = chunks.select(scope_column(within), "id", "content").dropna()
        shards_needed = F.greatest(
            F.count("*") / shard_chunks,
            F.sum(F.octet_length("content")) / _SHARD_TEXT_BYTES,
        )
        scopes = materialize(
            texts.groupBy("scope").agg(F.ceil(shards_needed).alias("n_shards"))
        )
        sharded = skew_safe_join(texts, scopes, "scope").withColumn(
            "shard", F.pmod(F.xxhash64("id"), F.col("n_shards"))
        )

        def build_shard_index(shard_table: pa.Table, weights: pa.Table) -> pa.Table:
            ids = pc.unique(shard_table["id"]).sort()
            serialized = _Postings.of(
                shard_table, ids, weights, mean_length or 1.0
            ).packed()
            id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
            return pa.table(
                {name: shard_table[name][:1] for name in _SHARD_KEY}
                | {"ids": id_list, "postings": [serialized]}
            )

        with workspace(chunks.sparkSession) as store:
            tokenized = store(
                sharded.select(
                    *_SHARD_KEY, "id", _terms(extract_words(F.col("content")))
                )
            )
            shard_terms = tokenized.select(
                *_SHARD_KEY, F.explode("terms").alias("term")
            ).distinct()
            idf = F.log1p(
                (corpus_size - F.col("n_chunks") + 0.5) / (F.col("n_chunks") + 0.5)
            ).alias("weight")
            term_weights = skew_safe_join(
                shard_terms,
                vocabulary.select(F.xxhash64("word").alias("term"), idf),
                "term",
            )
            schema = tokenized.select(
                *_SHARD_KEY, F.array("id").alias("ids"), F.lit(b"").alias("postings")
            ).schema
            shards = _grouped(tokenized, _SHARD_KEY).cogroup(
                _grouped(term_weights, _SHARD_KEY)
            )
            return cls(
                chunks,
                materialize(
                    shards.applyInArrow(build_shard_index, schema.toNullable())
                ),
                scopes,
                within,
                depth,
            )

    def search(
        self,
        questions: DataFrame,
        *,
        text: str = "request",
        k: int = NUM_RESULTS,
        columns: Sequence[str] = (),
        keys: Sequence[str] = ("question_id",),
        limits: SearchLimits = SearchLimits(),
        scored_pairs: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top ``k`` chunks for each non-null ``text`` as ``*keys, rank, id, *columns, score``.

        The ``scored_pairs`` accumulator counts the question-chunk pairs that were scored exactly.
        """
        if not 1 <= k <= self.depth:
            raise ValueError(
                f"k must be from 1 to {self.depth}, the depth of the index, not {k}"
            )
        keys = list(keys)
        tokenized = questions.dropna(subset=[text]).select(
            *keys, scope_column(self.within), _terms(words(F.col(text)))
        )
        key_schema = StructType(
            [*tokenized.select(*keys).schema, self.chunks.schema["id"]]
        )
        schema = key_schema.add("score", "double").toNullable()

        def search_cogroup(queries: pa.Table, shard_group: pa.Table) -> pa.Table:
            if not (queries.num_rows and shard_group.num_rows):
                return to_arrow_schema(schema).empty_table()
            group_hits = _search_shard_group(
                queries["vector"].combine_chunks(), shard_group, k, scored_pairs
            )
            key_columns = {key: queries[key].take(group_hits["row"]) for key in keys}
            return pa.table(
                key_columns | {"id": group_hits["id"], "score": group_hits["score"]}
            )

        with workspace(questions.sparkSession) as store:
            query_terms = store(
                tokenized.groupBy(*keys, "scope").agg(
                    F.flatten(F.collect_list("terms")).alias("vector")
                )
            )
            tiles_needed = F.greatest(
                F.count("*") / limits.tile_queries,
                F.sum(F.size("vector")) / _TILE_WORDS,
            )
            tile_counts = query_terms.groupBy("scope").agg(
                F.ceil(tiles_needed).alias("n_tiles")
            )
            n_shard_groups = F.ceil(F.col("n_shards") / _SHARDS_PER_GROUP).alias(
                "n_shelves"
            )
            grid_sizes = store(
                tile_counts.join(self.scopes.select("scope", n_shard_groups), "scope")
            )
            tile_id = F.pmod(F.xxhash64(*keys), F.col("n_tiles")).alias("tile")
            shard_group_id = (F.col("shard") % F.col("n_shelves")).alias("shelf")
            query_replicas = skew_safe_join(query_terms, grid_sizes, "scope").select(
                *query_terms.columns, _explode_range("n_shelves", "shelf"), tile_id
            )
            shard_replicas = skew_safe_join(self.shards, grid_sizes, "scope").select(
                "*", shard_group_id, _explode_range("n_tiles", "tile")
            )
            candidates = (
                _grouped(query_replicas, _COGROUP_KEY)
                .cogroup(_grouped(shard_replicas, _COGROUP_KEY))
                .applyInArrow(search_cogroup, schema)
            )
            hits = materialize(
                ranked(candidates, keys, k).withColumn("score", ranking_score())
            )
        return with_chunk_columns(hits, self.chunks, columns)


class _Postings(NamedTuple):
    """A shard's inverted index: per term, the chunks' indices into its ids (``places``) and frequencies (``counts``)."""

    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    dampings: np.ndarray

    @classmethod
    def of(
        cls, shard_table: pa.Table, ids: pa.Array, weights: pa.Table, mean_length: float
    ) -> "_Postings":
        """Build posting lists from a shard's ``id, terms`` rows, skipping terms that have no weight."""
        weights = weights.sort_by("term")
        lengths = np.zeros(len(ids))
        terms = weights["term"].to_numpy()
        batch_counts = []
        for batch in shard_table.to_batches(1024):
            chunk_indices = pc.index_in(batch["id"], ids).to_numpy()
            lengths[chunk_indices] = batch["terms"].value_lengths().to_numpy()
            rows, term_indices = _lookup_terms(batch["terms"], terms)
            batch_counts.append(
                [
                    *map(
                        _downcast,
                        np.unique(
                            term_indices * len(ids) + chunk_indices[rows],
                            return_counts=True,
                        ),
                    )
                ]
            )
        posting_keys, counts = map(np.concatenate, zip(*batch_counts))
        order = np.argsort(posting_keys, kind="stable")
        posting_keys = posting_keys[order]
        counts = counts[order]
        if len(ids) < shard_table.num_rows:
            # Merge rows with the same id into one chunk by summing their term frequencies.
            posting_keys, first_indices = np.unique(posting_keys, return_index=True)
            counts = _downcast(np.add.reduceat(counts, first_indices))
        offsets = np.searchsorted(posting_keys, np.arange(len(terms) + 1) * len(ids))
        length_norms = _BM25_K1 * (1 - _BM25_B + _BM25_B * lengths / mean_length)
        chunk_indices = _downcast(posting_keys % np.uint32(len(ids)))
        return cls(
            terms,
            weights["weight"].to_numpy(),
            offsets,
            chunk_indices,
            counts,
            length_norms,
        )

    @classmethod
    def unpacked(cls, serialized: bytes) -> "_Postings":
        """Deserialize the output of ``packed``."""
        return cls(**np.load(io.BytesIO(serialized)))

    def packed(self) -> bytes:
        """Serialize to a single binary value that Spark can shuffle without per-posting overhead."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def scores(
        self, terms: np.ndarray, chunk_indices: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each term's BM25 contribution to the corresponding chunk, given its frequency in ``counts``."""
        return self.weights[terms] * (
            (_BM25_K1 + 1) * counts / (counts + self.dampings[chunk_indices])
        )


class _Steps(NamedTuple):
    """Impact scores rounded up to whole quantization steps, stored per posting and as a dense row per common term."""

    by_posting: np.ndarray
    rows: list[np.ndarray]

    def coarse(self) -> "_Steps":
        """Requantize the impacts to coarse steps of ``_STRIDE`` fine steps each, rounding up."""

        def requantize(impacts: np.ndarray) -> np.ndarray:
            return _downcast((impacts + (_STRIDE - 1)) // _STRIDE)

        return _Steps(requantize(self.by_posting), [*map(requantize, self.rows)])


class _ShardScorer:
    """Scores queries against one shard's posting lists within a task."""

    def __init__(self, postings: _Postings, k: int, scored_pairs: Accumulator | None):
        self._postings = postings
        self._k = k
        self._scored_pairs = scored_pairs
        self._n_chunks = len(postings.dampings)
        self._terms = postings.terms
        self._lanes = max(k, min(_LANES, self._n_chunks))
        self._width = -(-self._n_chunks // self._lanes) * self._lanes
        doc_freqs = np.diff(postings.starts)
        self._is_common = doc_freqs > _COMMON_TERM_FRACTION * max(
            self._n_chunks, _LANES
        )
        self._is_common[
            np.argsort(-doc_freqs)[_MAX_COMMON_TERM_CELLS // self._width :]
        ] = False
        self._slots = np.where(self._is_common, np.cumsum(self._is_common) - 1, -1)

        self._codes = np.empty(
            len(postings.places), np.min_scalar_type(len(self._terms) * self._n_chunks)
        )
        impacts = np.empty(len(postings.places), np.uint16)
        dense_rows = np.zeros((self._is_common.sum(), self._width), np.uint16)
        self._common_counts = np.zeros(dense_rows.shape, postings.counts.dtype)

        def encode_postings(
            terms: np.ndarray, selection: np.ndarray | slice
        ) -> np.ndarray:
            chunk_indices = postings.places[selection].astype(np.intp)
            impacts[selection] = np.ceil(
                postings.scores(terms, chunk_indices, postings.counts[selection])
                * _QUANTIZATION_SCALE
            )
            self._codes[selection] = terms * self._n_chunks + chunk_indices
            return chunk_indices

        for terms, selection in _expand_ranges(
            postings.starts, rare_terms := np.flatnonzero(~self._is_common)
        ):
            encode_postings(rare_terms[terms], selection)
        for term, row, counts in zip(
            np.flatnonzero(self._is_common), dense_rows, self._common_counts
        ):
            chunk_indices = encode_postings(
                term, selection := slice(*postings.starts[term : term + 2])
            )
            row[chunk_indices], counts[chunk_indices] = (
                impacts[selection],
                postings.counts[selection],
            )
        self._peaks = np.maximum.reduceat(
            np.append(impacts, np.uint16(0)), postings.starts
        )[:-1]
        self._steps = _Steps(impacts, list(dense_rows))

    @cached_property
    def _strides(self) -> _Steps:
        return self._steps.coarse()

    def __call__(
        self, queries: pa.Array, min_scores: np.ndarray | None = None
    ) -> SparseScores:
        """Return exact scores for each query's top ``k`` chunks. Chunks below its minimum score may be omitted."""
        rows, terms = _lookup_terms(queries, self._terms)
        offsets = np.searchsorted(rows, np.arange(len(queries) + 1))
        candidates = self._contenders(
            rows,
            terms,
            offsets,
            np.zeros(len(queries)) if min_scores is None else min_scores,
        )
        top_pairs = [
            top_k_pairs(self._scores(terms, offsets, *pairs), self._k)
            for pairs in _iter_flattened_batches(candidates)
        ]
        return SparseScores(*map(np.concatenate, zip(*top_pairs)))

    def _scores(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        query_indices: np.ndarray,
        chunk_indices: np.ndarray,
    ) -> SparseScores:
        if self._scored_pairs:
            self._scored_pairs.add(len(chunk_indices))

        scores = np.zeros(len(chunk_indices))
        for pair_indices, term_positions in _expand_ranges(offsets, query_indices):
            term_chunk_pairs = terms[term_positions], chunk_indices[pair_indices]
            np.add.at(
                scores,
                pair_indices,
                self._postings.scores(
                    *term_chunk_pairs, self._counts(*term_chunk_pairs)
                ),
            )
        return SparseScores(query_indices, chunk_indices, scores)

    def _counts(self, terms: np.ndarray, chunk_indices: np.ndarray) -> np.ndarray:
        """Return the term frequency of each (term, chunk) pair."""
        counts = np.empty(len(terms), self._common_counts.dtype)
        is_common = self._is_common[terms]
        counts[is_common] = self._common_counts[
            self._slots[terms[is_common]], chunk_indices[is_common]
        ]
        posting_keys = (
            terms[~is_common] * self._n_chunks + chunk_indices[~is_common]
        ).astype(self._codes.dtype)
        positions = np.searchsorted(self._codes, posting_keys).clip(
            max=len(self._codes) - 1
        )
        counts[~is_common] = np.where(
            self._codes[positions] == posting_keys, self._postings.counts[positions], 0
        )
        return counts

    def _contenders(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate chunks after pruning by score upper bound.

        Coarse impacts are faster to sum than fine ones, and are precise enough when the threshold exceeds their
        quantization error.
        """
        posting_ranges = np.column_stack(
            [
                self._slots[terms],
                self._postings.starts[terms],
                self._postings.starts[terms + 1],
            ]
        )
        max_scores = (
            np.bincount(rows, self._peaks[terms], len(min_scores))
            .astype(np.int64)
            .tolist()
        )
        thresholds = np.ceil(min_scores * _QUANTIZATION_SCALE).astype(np.int64).tolist()
        for (start, end), max_score, threshold in zip(
            pairwise(offsets.tolist()), max_scores, thresholds
        ):
            max_error = (end - start) * (_STRIDE - 1)
            if threshold > max_score:
                yield np.empty(0, np.intp)
            elif threshold > max_error and max_score + max_error < 256 * _STRIDE:
                yield _sparse_flatnonzero(
                    self._bounds(self._strides, posting_ranges[start:end], np.uint8)
                    >= -(-threshold // _STRIDE)
                )
            else:
                dtype = np.promote_types(np.min_scalar_type(max_score), np.uint16)
                yield self._leaders(
                    self._bounds(self._steps, posting_ranges[start:end], dtype),
                    end - start,
                    threshold,
                )

    def _bounds(
        self, impacts: _Steps, posting_ranges: np.ndarray, kind: np.dtype
    ) -> np.ndarray:
        """Return one query's quantized upper bound for each chunk, overestimating by less than one step per term.

        Queries are accumulated one at a time so that the sums stay in the CPU cache.
        """
        bounds = np.zeros(self._width, kind)
        chunk_indices = self._postings.places
        for slot, start, end in posting_ranges.tolist():
            if slot >= 0:
                bounds += impacts.rows[slot]
            else:
                np.add.at(
                    bounds,
                    chunk_indices[start:end],
                    impacts.by_posting[start:end].astype(kind, copy=False),
                )
        return bounds

    def _leaders(self, bounds: np.ndarray, n_terms: int, threshold: int) -> np.ndarray:
        """Return the chunks whose upper bound reaches both ``threshold`` and a lower bound on the ``k``-th best score.

        The lower bound comes from the ``k`` highest per-lane maxima, with one extra step of slack for ties after
        rounding. If a score of 0 could qualify, the result is padded with the chunks that have the smallest ids.
        """
        lane_maxima = bounds.reshape(-1, self._lanes).max(axis=0).astype(np.int64)
        lane_maxima.partition(-self._k)
        threshold = max(threshold, int(lane_maxima[-self._k]) - n_terms - 1)
        is_candidate = bounds >= max(threshold, 1)
        if threshold <= 0:
            is_candidate[: min(self._k, self._n_chunks)] = True
        return _sparse_flatnonzero(is_candidate)


def _search_shard_group(
    queries: pa.Array, shard_group: pa.Table, k: int, scored_pairs: Accumulator | None
) -> pa.Table:
    """Return ``row, id, score`` for each query's top ``k`` hits in a shard group, including possible ties.

    Shards are deserialized one at a time. A query's running ``k``-th best score is its threshold for the next shard.
    """
    min_scores, batches = np.zeros(len(queries)), []
    for ids, serialized in zip(shard_group["ids"], shard_group["postings"]):
        rows, chunk_indices, scores = _ShardScorer(
            _Postings.unpacked(serialized.as_py()), k, scored_pairs
        )(queries, min_scores)
        batches.append(
            pa.record_batch(
                {"row": rows, "id": ids.values.take(chunk_indices), "score": scores}
            )
        )
        hits = pa.concat_batches(batches)
        hits = hits.take(
            np.lexsort((-hits["score"].to_numpy(), hits["row"].to_numpy()))
        )
        rows = hits["row"].to_numpy()
        scores = hits["score"].to_numpy()
        is_kth = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
        min_scores[rows[is_kth]] = scores[is_kth] - _TIE_TOLERANCE
        batches = [hits.filter(scores >= min_scores[rows])]
    return pa.Table.from_batches(batches)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Like ``np.flatnonzero``, but several times faster for a long, very sparse mask."""
    mask_bytes = mask.tobytes()
    indices = []
    index = -1
    while (index := mask_bytes.find(1, index + 1)) >= 0:
        indices.append(index)
    return np.array(indices, np.intp)


def _iter_flattened_batches(
    arrays: Iterator[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Flatten the arrays into batches of ``(array_indices, values)``, never splitting an array across batches."""
    offset, size, batch = 0, 0, []
    for values in arrays:
        if size >= _LOOKUPS_AT_ONCE:
            yield offset + np.repeat(
                np.arange(len(batch)), [*map(len, batch)]
            ), np.concatenate(batch)
            offset, size, batch = offset + len(batch), 0, []
        batch.append(values)
        size += len(values)
    yield offset + np.repeat(np.arange(len(batch)), [*map(len, batch)]), np.concatenate(
        batch
    )


def _expand_ranges(
    offsets: np.ndarray, selected: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair the index of each ``i`` in ``selected`` with every position in ``range(offsets[i], offsets[i + 1])``.

    Results are yielded in batches, since long queries that tie on many chunks could otherwise exhaust memory.
    """
    sizes = offsets[selected + 1] - offsets[selected]
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _LOOKUPS_AT_ONCE)) + 1
    for batch in np.split(np.arange(len(selected)), split_points):
        shifts = np.repeat(
            offsets[selected[batch] + 1] - np.cumsum(sizes[batch]), sizes[batch]
        )
        yield np.repeat(batch, sizes[batch]), shifts + np.arange(len(shifts))


def _lookup_terms(
    term_lists: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and term index of each value in ``term_lists`` that occurs in the sorted ``terms``."""
    row_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
    )
    values = term_lists.flatten().to_numpy()
    term_indices = np.searchsorted(terms, values)
    is_known = term_indices < len(terms)
    is_known[is_known] = terms[term_indices[is_known]] == values[is_known]
    return row_indices[is_known], term_indices[is_known]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _grouped(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Re-alias all columns and group by ``keys``, avoiding ambiguous references when cogroup sides share lineage."""
    return rows.toDF(*rows.columns).groupBy(*keys)


def _explode_range(count_col: str, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1)).alias(name)


def _explode_words_with_null(word_array: Column) -> Column:
    return F.explode(F.array_append(word_array, F.lit(None))).alias("word")


def _terms(word_array: Column) -> Column:
    return F.transform(word_array, lambda word: F.xxhash64(word)).alias("terms")
