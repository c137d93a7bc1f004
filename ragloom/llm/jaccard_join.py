"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering (Bouros et al. 2012).

Documents with the same size and prefix form a group. Group pairs are pruned by prefix, size and positional filters
(Xiao et al. 2008), and only the members of the remaining pairs are compared.

Document pairs are never materialized as rows. Groups that share a prefix key are co-located in cells of bounded
weight. Each task joins a tile of one or two cells and emits one row per document. First each cell is self-joined. Then
two cells are joined if they share a key and are not already known to be in the same connected component. A very large
family of near-duplicates therefore costs about one scan, plus the comparisons against its unlinked members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.batches import (
    lengths_to_bounds,
    flatten_lists,
    segment_ids,
    segment_positions,
    run_bounds,
)
from ragloom.llm.components import connected_components, relabelled
from ragloom.llm.shingles import SimilarityConfig, shingle_sets, with_prefixes
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import Materializer, materialize, workspace
from ragloom.validation import require_at_least

# Fixed weight added to each document's shingle count, which caps the number of short documents per cell. Outlier
# cells hold more documents because they must be joined with many other cells.
_MEMBER_WEIGHT, _STRAY_WEIGHT = 2048, 256
# One in this many members of a cell is replicated to a neighbouring cell of its family, to connect the two early.
_REPLICA_SHARE = 16


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    count_links: bool = False,
    block_bytes: int = 6 << 20,
    cell_weight: int = 1 << 18,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked if their ``text`` meets the ``similarity`` threshold (inclusive). ``count_links`` adds
    ``n_links``, the number of links per document. This requires comparing every pair of near-duplicates, whereas
    computing only components skips pairs that are already connected. ``block_bytes`` (bytes of text) and
    ``cell_weight`` (shingles) limit how much a task holds in memory and do not affect the result.

    Null text is treated as empty and is never linked. Rows with the same id and text are deduplicated, and different
    texts with the same id belong to one component. A row with a null id is never linked and has no component.
    Texts are never truncated. An empty input produces no rows. Other columns are ignored.
    """
    require_at_least(1, block_bytes=block_bytes, cell_weight=cell_weight)

    def join_tiles(assignments: DataFrame) -> DataFrame:
        def sort_and_join(tile: pa.Table) -> pa.Table:
            return _join_tile(
                tile.sort_by([("group", "ascending")]), similarity, count_links
            )

        return assignments.groupBy("tile").applyInArrow(
            sort_and_join, "member bigint, a bigint, b bigint, n_links bigint"
        )

    with workspace(docs.sparkSession) as store:
        group_key = F.unhex(F.md5(F.to_json(F.struct("size", "unshared", "prefix"))))
        id_cols = {
            "member": F.monotonically_increasing_id(),
            "group": F.when(F.col("text").isNotNull(), group_key),
        }
        prefixed = store(
            with_prefixes(docs, similarity, block_bytes).withColumns(id_cols)
        )
        candidates = prefixed.filter("group is not null and doc_id is not null")
        members = store(_cells(candidates, cell_weight))
        contents = candidates.select("member", "size", "unshared", "prefix", "text")

        intra_edges = store(
            join_tiles(
                _assign_intra_cell_tiles(members, not count_links).join(
                    contents, "member"
                )
            )
        )
        labels = connected_components(intra_edges, store)
        members = relabelled(members, "label", labels)
        members = store(
            members if count_links else _separate_outliers(members, cell_weight)
        ).drop("size")
        assignments = _assign_cross_cell_tiles(
            members, contents, similarity, count_links, store
        )
        assignments = store(
            assignments.unionByName(
                _assign_intra_cell_tiles(
                    members.filter("cell.of_strays"), with_visitors=False
                )
            )
        )
        result, edges = (
            relabelled(prefixed.withColumn("label", F.col("doc_id")), "label", labels),
            intra_edges,
        )
        if not assignments.isEmpty():
            cross_edges = store(
                join_tiles(skew_safe_join(assignments, contents, "member"))
            )
            result, edges = relabelled(
                result, "label", connected_components(cross_edges, store)
            ), intra_edges.union(cross_edges)

        result = store(
            result.select(
                "member", "doc_id", F.col("size").alias("n_shingles"), "label"
            )
        )
        id_ranges = result.groupBy("label").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        result = skew_safe_join(
            result, id_ranges.filter("first < last"), "label", "left"
        )
        columns = [
            "doc_id",
            "n_shingles",
            F.coalesce("first", "doc_id").alias("component_id"),
        ]
        if count_links:
            result = result.join(
                edges.groupBy("member").agg(F.sum("n_links").alias("n_links")),
                "member",
                "left",
            )
            columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
        return materialize(result.select(columns))


def _cells(candidates: DataFrame, cell_weight: int) -> DataFrame:
    """Assign documents to cells, returning ``member, group, size, label, cell`` with the document id as the label.

    A cell is a partition of a family. A group's family is identified by the largest group that shares one of its keys.
    """
    groups = candidates.groupBy("group", "prefix").count()
    entries = groups.select(
        "group",
        F.struct("count", "group").alias("standing"),
        F.explode("prefix").alias("key"),
    )
    largest_groups = entries.groupBy("key").agg(F.max("standing").alias("head"))
    family = F.xxhash64(F.max("head")).alias("family")
    families = (
        skew_safe_join(entries, largest_groups, "key").groupBy("group").agg(family)
    )
    members = candidates.select(
        "member", "group", "size", F.col("doc_id").alias("label")
    )
    return _split_into_cells(
        skew_safe_join(members, families, "group"), cell_weight, of_strays=False
    )


def _separate_outliers(members: DataFrame, cell_weight: int) -> DataFrame:
    """Move members outside the largest component of a multi-cell family into separate outlier cells."""
    members = members.withColumn("family", F.col("cell.family"))
    sizes = members.groupBy("family", "label").agg(
        F.count("*").alias("n"), F.max("cell.part").alias("last")
    )
    families = sizes.groupBy("family").agg(
        F.max(F.struct("n", "label")).alias("main"), F.max("last").alias("last")
    )
    joined = skew_safe_join(members, families.filter("last > 0"), "family", "left")
    is_outlier = F.col("label") != F.coalesce("main.label", "label")
    outliers = _split_into_cells(joined.filter(is_outlier), cell_weight, of_strays=True)
    return outliers.unionByName(joined.filter(~is_outlier).select(outliers.columns))


def _split_into_cells(
    members: DataFrame, cell_weight: int, of_strays: bool
) -> DataFrame:
    weight = F.sum(F.col("size") + (_STRAY_WEIGHT if of_strays else _MEMBER_WEIGHT))
    part_counts = members.groupBy("family").agg(
        F.least(F.ceil(weight / cell_weight), F.count("*")).alias("parts")
    )
    part = F.pmod(F.xxhash64("member"), F.coalesce("parts", F.lit(1))).alias("part")
    cell = F.struct("family", F.lit(of_strays).alias("of_strays"), part).alias("cell")
    joined = skew_safe_join(members, part_counts.filter("parts > 1"), "family", "left")
    return joined.select("member", "group", "size", "label", cell)


def _assign_intra_cell_tiles(members: DataFrame, with_visitors: bool) -> DataFrame:
    """Assign each member to its own cell's ``tile``.

    ``with_visitors`` also replicates a sample of part n to part n // 2, which connects the parts as a binary tree.
    """
    cell = F.col("cell")
    is_replicated = (
        F.lit(with_visitors)
        & (cell["part"] > 0)
        & (F.pmod(F.hash("member"), F.lit(_REPLICA_SHARE)) == 0)
    )
    parent_cell = F.when(
        is_replicated, cell.withField("part", F.shiftright(cell["part"], 1))
    )
    exploded = members.withColumn(
        "host", F.explode(F.array_compact(F.array(cell, parent_cell)))
    )
    return exploded.select(
        "member",
        "group",
        "label",
        F.array("host").alias("tile"),
        F.lit(0).alias("side"),
    )


def _assign_cross_cell_tiles(
    members: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    store: Materializer,
) -> DataFrame:
    """Assign members that need cross-cell comparison to a two-cell ``tile``, with ``side`` marking their own cell."""
    # If all members of a cell that have a given key share one label, they are already connected to each other.
    cell_groups = members.join(contents, "member").groupBy(
        "cell", "group", "size", "unshared", "prefix"
    )
    cell_groups = cell_groups.agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.count("*").alias("weight"),
    )
    entries = store(cell_groups).select(
        "*", F.posexplode("prefix").alias("place", "key")
    )
    max_size = _max_match_size(
        F.col("size"), F.col("unshared") + F.col("place"), similarity
    )
    postings = entries.groupBy("key", "cell").agg(
        F.when(
            ~F.lit(count_links) & (F.min("low") == F.max("high")), F.min("low")
        ).alias("label"),
        F.sum("weight").alias("weight"),
        F.min("size").alias("size"),
        F.max(max_size).alias("reach"),
    )
    keys = postings.groupBy("key").agg(
        F.count("*").alias("cells"), F.max(F.struct("weight", "label")).alias("main")
    )
    shared_postings = store(skew_safe_join(postings, keys.filter("cells > 1"), "key"))

    # If two cells have different labels, at least one differs from the key's main label. Joining from those outliers
    # avoids pairing up the many cells that have the main label.
    posting = F.struct("cell", "label", "size", "reach")
    outliers = shared_postings.filter(
        _may_differ(F.col("label"), F.col("main.label"))
    ).select("key", posting.alias("x"))
    pairs = skew_safe_join(
        outliers, shared_postings.select("key", posting.alias("y")), "key"
    ).filter(
        _may_differ(F.col("x.label"), F.col("y.label"))
        & F.expr("x.cell != y.cell and x.size <= y.reach and y.size <= x.reach")
    )
    tiles = pairs.select("key", F.sort_array(F.array("x.cell", "y.cell")).alias("tile"))
    tile_cells = tiles.select("*", F.posexplode("tile").alias("side", "cell"))
    groups = (
        skew_safe_join(entries, tile_cells, ["key", "cell"])
        .select("cell", "group", "tile", "side")
        .distinct()
    )
    return skew_safe_join(members, groups, ["cell", "group"]).drop("cell")


def _join_tile(
    tile: pa.Table, similarity: SimilarityConfig, count_links: bool
) -> pa.Table:
    """Return each linked member's label ``a``, smallest connected label ``b`` and link count within this tile."""
    numerator, denominator = similarity.ratio
    shingles, bounds = shingle_sets(tile["text"].combine_chunks(), similarity.words)
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(bounds)
    in_probe = np.zeros(len(unique_shingles), bool)
    sides = tile["side"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    n_links = np.zeros(len(tile), np.int64)
    if not sides.any():
        sides = np.arange(len(tile))

    for member, others in _candidates(tile, similarity):
        others = others[
            (sides[others] != sides[member])
            & (count_links | (labels[others] != labels[member]))
        ]
        if not len(others):
            continue
        probe_codes = codes[bounds[member] : bounds[member + 1]]
        in_probe[probe_codes] = True
        is_shared = in_probe[codes[segment_positions(bounds[others], sizes[others])]]
        in_probe[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_bounds(sizes[others])[:-1], dtype=np.int64
        )
        linked = others[
            denominator * overlap
            >= numerator * (sizes[member] + sizes[others] - overlap)
        ]
        n_links[member] += len(linked)
        n_links[linked] += 1
        labels_to_merge = np.append(labels[linked], labels[member])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table(
        {"member": tile["member"], "a": tile["label"], "b": labels, "n_links": n_links}
    ).filter(n_links > 0)


def _candidates(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Filter the group pairs, then yield each member with its candidate matches among the later members."""
    member_bounds = run_bounds(tile["group"].to_numpy())
    groups = tile.select(["size", "unshared", "prefix"]).take(member_bounds[:-1])
    keys, key_bounds = flatten_lists(groups["prefix"])
    group_ids = segment_ids(key_bounds)
    sizes = groups["size"].to_numpy()[group_ids]
    max_sizes = _max_match_size(
        sizes,
        segment_positions(groups["unshared"].to_numpy(), np.diff(key_bounds)),
        similarity,
    )
    unique_keys, codes = np.unique(keys, return_inverse=True)

    max_size_by_key = np.zeros(len(unique_keys))
    group_sizes = np.diff(member_bounds)
    for group, start in enumerate(key_bounds[:-1]):
        key_slice = slice(start, key_bounds[group + 1])
        np.maximum.at(max_size_by_key, codes[key_slice], max_sizes[key_slice])
        is_candidate = (sizes[start:] <= max_size_by_key[codes[start:]]) & (
            sizes[start] <= max_sizes[start:]
        )
        max_size_by_key[codes[key_slice]] = 0
        candidate_groups = np.flatnonzero(np.bincount(group_ids[start:][is_candidate]))
        others = segment_positions(
            member_bounds[candidate_groups], group_sizes[candidate_groups]
        )
        for member in range(member_bounds[group], member_bounds[group + 1]):
            yield member, others[others > member]


def _max_match_size(
    size: Column | np.ndarray,
    position: Column | np.ndarray,
    similarity: SimilarityConfig,
) -> Column | np.ndarray:
    """Return the largest set size that can match a set of ``size`` whose first shared shingle is at ``position``."""
    numerator, denominator = similarity.ratio
    return (size - position) * (numerator + denominator) / numerator - size


def _may_differ(label: Column, other: Column) -> Column:
    return F.coalesce(label != other, F.lit(True))
