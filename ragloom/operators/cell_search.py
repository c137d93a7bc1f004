"""Approximate nearest neighbor search that probes only the nearest cells of an IVF index (Jegou et al., 2011)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ragloom.functions.vectors import to_unit_matrix
from ragloom.operators.cells import (
    CellConfig,
    partition_into_cells,
    filter_valid_embeddings,
)
from ragloom.operators.topk import SearchLimits, ranked, top_k
from ragloom.operators.vector_search import (
    NUM_RESULTS,
    cosine_scorer,
    find_nearest_chunks,
    scope_column,
)
from ragloom.sources.scratch import Materializer, materialize, workspace
from ragloom.validation import require_at_least


@dataclass(frozen=True)
class CellIndex:
    """Materialized index rows with their ``cell``, plus the cell tree. Each ``within`` value is clustered separately."""

    cells: DataFrame
    rows: DataFrame
    dimensions: int
    within: str | None = None

    @classmethod
    def build(
        cls,
        index: DataFrame,
        dimensions: int,
        n_cells: int | None = None,
        *,
        within: str | None = None,
        shape: CellConfig = CellConfig(),
        store_cells: Materializer = materialize,
        store_rows: Materializer = materialize,
    ) -> "CellIndex":
        """Cluster the valid index rows into cells. By default, the result persists for the application's lifetime."""
        if n_cells is not None:
            require_at_least(1, n_cells=n_cells)
        vectors = (
            filter_valid_embeddings(index, dimensions)
            .select(scope_column(within), "id", "embedding")
            .dropna(subset=["scope"])
        )
        with workspace(index.sparkSession) as store:
            cells, assignments = partition_into_cells(vectors, n_cells, shape, store)
            rows = index.join(assignments, "id").withColumn(
                "group", _cell_join_key(scope_column(within), "cell")
            )
            # Co-locate each cell's rows so that a search reads only the row groups of the cells it probes.
            clustered = rows.hint("rebalance", "group").sortWithinPartitions("group")
            return cls(store_cells(cells), store_rows(clustered), dimensions, within)

    def search(
        self,
        questions: DataFrame,
        *,
        recall: float,
        k: int = NUM_RESULTS,
        keys: Sequence[str] = ("question_id",),
        limits: SearchLimits = SearchLimits(),
    ) -> DataFrame:
        """Return ``*keys, rank, id, score`` for the approximate top ``k`` chunks, targeting the given ``recall``.

        The number of probes adapts per question. The search widens until it has ``k`` hits and has probed
        max(2, -ln(1 - recall)) times as many cells as were needed to find the last of them. This assumes that hits
        decay exponentially with cell rank; use ``compute_recall_by_probes`` to check that assumption. Each pass scores
        only newly probed cells. The approximation never reduces the number of results, and a recall of 1 runs an
        exact search.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        options = {"k": k, "keys": keys, "limits": limits}
        keys = list(keys)
        if recall == 1:
            return find_nearest_chunks(
                questions,
                self.rows,
                dimensions=self.dimensions,
                within=self.within,
                **options,
            )
        probe_factor = max(2, math.ceil(-math.log1p(-recall)))

        with workspace(questions.sparkSession) as store:
            candidates = _with_vector_column(
                self._contenders(k, limits, store)
            ).withColumn("id", F.struct("id", "cell"))
            pending_questions, n_probes, unfinished_df, finished_dfs = (
                questions,
                probe_factor**2,
                None,
                [],
            )
            while True:
                probed_cells = self.nearest_cells(
                    pending_questions, n_probes, keys, store, limits
                )
                hits = _top_k_in_cells(
                    probed_cells, candidates, unfinished_df, **options
                )
                probe_hits = hits.select(*keys, "rank", "id.*", "score").join(
                    probed_cells, [*keys, "cell"], "right"
                )
                question_window = Window.partitionBy(*keys)
                last_hit_probe = F.max(
                    F.when(F.isnotnull("rank"), F.col("probe"))
                ).over(question_window)
                has_converged = (F.count("rank").over(question_window) == k) & (
                    last_hit_probe * probe_factor <= n_probes
                )
                is_done = has_converged | (
                    F.max("probe").over(question_window) < n_probes
                )
                pass_results = probe_hits.select(
                    *keys, "rank", "id", "score", "cell", is_done.alias("is_done")
                )
                pass_results = store(
                    pass_results.filter("rank is not null or not is_done")
                )
                finished_dfs.append(
                    pass_results.filter("is_done").drop("cell", "is_done")
                )
                unfinished_df = pass_results.filter("not is_done")
                if unfinished_df.isEmpty():
                    return materialize(reduce(DataFrame.unionByName, finished_dfs))
                pending_questions, n_probes = (
                    questions.join(unfinished_df, keys, "left_semi"),
                    n_probes * probe_factor,
                )

    def nearest_cells(
        self,
        questions: DataFrame,
        width: int,
        keys: Sequence[str],
        store: Materializer,
        limits: SearchLimits = SearchLimits(),
    ) -> DataFrame:
        """Return ``*keys, embedding, cell, probe, group`` for the ``width`` nearest cells of each valid question.

        Uses beam search: each level scores only the children of the ``width`` nearest cells from the previous level.
        """
        valid_questions = filter_valid_embeddings(questions, self.dimensions).select(
            *keys, scope_column(self.within), "embedding"
        )
        beam = valid_questions.withColumn(
            "group", _cell_join_key("scope", F.lit(0).cast("bigint"))
        )
        for level in range(self._extent.levels):
            centroids = self.cells.filter(F.col("level") == level).select(
                F.col("cell").alias("id"),
                _cell_join_key("scope", "parent").alias("group"),
                F.col("centre").alias("vector"),
            )
            top_cells = top_k(
                _with_vector_column(beam),
                centroids,
                _build_centroid_scorer,
                keys=keys,
                k=width,
                limits=limits,
            )
            cell_cols = [
                F.col("id").alias("cell"),
                F.col("rank").alias("probe"),
                _cell_join_key("scope", "id").alias("group"),
            ]
            beam = store(
                top_cells.join(valid_questions, list(keys)).select(
                    *keys, "embedding", *cell_cols
                )
            )
        return beam

    @cached_property
    def _extent(self) -> Row:
        largest_leaf = F.max(F.struct("level", "size"))
        n_levels = F.coalesce(largest_leaf["level"] + 1, F.lit(1))
        max_cell_size = F.zeroifnull(largest_leaf["size"])
        return self.cells.agg(
            n_levels.alias("levels"), max_cell_size.alias("largest")
        ).first()

    def _contenders(
        self, k: int, limits: SearchLimits, store: Materializer
    ) -> DataFrame:
        """Return the candidate rows that can appear in a question's top ``k``.

        Clustering cannot split duplicate vectors, so they can make a cell arbitrarily large. Ties are broken by the
        smaller id, so only the first ``k`` duplicates can qualify. Only oversized cells are shuffled to find them.
        """
        rows = self.rows
        is_oversized = F.col("cell_size") > limits.tile_items
        if self._extent.largest <= limits.tile_items:
            return rows
        duplicate_rank = F.row_number().over(
            Window.partitionBy("group", "embedding").orderBy("id")
        )
        capped_rows = (
            rows.filter(is_oversized)
            .withColumn("copy_no", duplicate_rank)
            .filter(F.col("copy_no") <= k)
        )
        return rows.filter(~is_oversized).unionByName(
            store(capped_rows.drop("copy_no"))
        )


def _top_k_in_cells(
    probed_cells: DataFrame,
    candidates: DataFrame,
    previous_pass: DataFrame | None,
    *,
    keys: Sequence[str],
    k: int,
    limits: SearchLimits,
) -> DataFrame:
    """Return the top ``k`` hits in ``probed_cells``. Cells in ``previous_pass`` reuse its hits and are not rescored."""
    join_keys = [*keys, "cell"]
    new_cells = (
        probed_cells
        if previous_pass is None
        else probed_cells.join(previous_pass, join_keys, "left_anti")
    )
    hits = top_k(
        _with_vector_column(new_cells),
        candidates,
        cosine_scorer,
        keys=keys,
        k=k,
        limits=limits,
    )
    if previous_pass is None:
        return hits
    previous_hits = (
        previous_pass.filter(F.isnotnull("rank"))
        .join(probed_cells, join_keys, "left_semi")
        .withColumn("id", F.struct("id", "cell"))
    )
    return ranked(hits.unionByName(previous_hits.select(hits.columns)), keys, k)


def _with_vector_column(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", F.col("embedding"))


def _cell_join_key(scope: Column | str, cell: Column | str) -> Column:
    """Build the key that matches questions to cells in the top-k join. The key is null if ``scope`` is null."""
    return F.concat(F.concat_ws("", cell, F.lit(":")), scope)


def _build_centroid_scorer(
    centre_vectors: pa.Array,
) -> Callable[[pa.Array], np.ndarray]:
    """Build a scorer that ranks centroids by Euclidean distance from a unit vector. Closer centroids score higher."""
    centroids = centre_vectors.flatten().to_numpy().reshape(len(centre_vectors), -1)
    return (
        lambda vectors: to_unit_matrix(vectors) @ centroids.T
        - np.square(centroids).sum(axis=1) / 2
    )
