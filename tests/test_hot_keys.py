"""Skew handling: a key with a third of the rows must be split across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ragloom.operators import numbering, reviews
from ragloom.operators.joins import skew_safe_join
from tests.support import get_executed_plan, settings, collect_sorted_tuples

# Lower the size thresholds so that Spark plans small test tables like large ones.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def lopsided(spark):
    key = F.when(F.col("id") < 10_000, "hot").otherwise(
        F.floor(F.col("id") / 3).cast("string")
    )
    with settings(spark, SKEW_JOIN_SETTINGS):
        yield spark.range(30_000).repartition(8).select(
            "id", key.alias("trace_id"), F.sha1(F.hex("id")).alias("text")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_with_aggregate_splits_hot_key(lopsided, how):
    counts_df = lopsided.filter("id < 20000").groupBy("trace_id").count()
    baseline_df = lopsided.join(counts_df, "trace_id", how)
    skew_safe_df = skew_safe_join(lopsided, counts_df, "trace_id", how)
    assert "skew=true" not in get_executed_plan(
        baseline_df
    ) and "skew=true" in get_executed_plan(skew_safe_df)
    assert collect_sorted_tuples(skew_safe_df) == collect_sorted_tuples(baseline_df)


def test_skewed_reviews_use_partial_aggregation_and_skew_join(lopsided):
    queue_df = lopsided.selectExpr(
        "trace_id",
        "'kim' reviewer",
        "text expected_response",
        "timestamp_seconds(id) submitted_at",
        "'pending' status",
    )
    plan = get_executed_plan(reviews.compute_consensus(queue_df))
    assert "partial_max" in plan and "Window" not in plan
    assert "skew=true" in get_executed_plan(
        reviews.mark_merged(queue_df, reviews.compute_consensus(queue_df, 4))
    )


def test_numbering_splits_skewed_group_without_gaps(lopsided, monkeypatch):
    frozen_dfs = []
    original_freeze = numbering._freeze_ranges
    monkeypatch.setattr(
        numbering,
        "_freeze_ranges",
        lambda df: frozen_dfs.append(original_freeze(df)) or frozen_dfs[-1],
    )
    numbered_df = numbering.number_within_groups(
        lopsided, "trace_id", ["text"], "place"
    )
    group_counts = Counter()
    for group, _, row_number in collect_sorted_tuples(
        numbered_df, "trace_id", "text", "place"
    ):
        assert row_number == group_counts[group]
        group_counts[group] += 1
    assert (
        group_counts.total() == 30_000
        and max(
            count
            for _, count in collect_sorted_tuples(
                frozen_dfs[0].groupBy("_range").count()
            )
        )
        < 6_000
    )


def test_number_rows_follows_global_sort_order(lopsided):
    numbered_df = numbering.number_rows(
        lopsided, ["trace_id", F.desc("id")], "place", start=1
    )
    sorted_rows = sorted(
        collect_sorted_tuples(lopsided, "trace_id", "id"),
        key=lambda row: (row[0], -row[1]),
    )
    assert collect_sorted_tuples(numbered_df, "place", "trace_id", "id") == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]
