"""Review queue operations: validate submissions, count approvals and select each trace's answer.

Every pending submission counts as an approval, including duplicates. Answers need not agree: the latest is used.
It is selected with an aggregation rather than a window, so heavily reviewed traces are reduced before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.dates import next_run_date, utc_date
from ragloom.functions.text import is_blank, strip
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.traces import get_assessments_by_name
from ragloom.validation import require_at_least

PENDING = "pending"
MERGED = "merged"

# 2^14 registers keep the standard error of the HyperLogLog sketch below 1%.
_SKETCH_PRECISION = 14


def extract_expected_responses(raw_traces: DataFrame) -> DataFrame:
    """Return ``trace_id, reviewer, answer`` for each expected response that a reviewer attached to a trace."""
    entries = F.posexplode(get_assessments_by_name("expected_response")).alias(
        "entry_no", "entry"
    )
    return (
        raw_traces.select(F.col("request_id").alias("trace_id"), entries)
        .distinct()
        .select(
            "trace_id",
            F.col("entry.source_id").alias("reviewer"),
            F.col("entry.reply").alias("answer"),
        )
    )


def get_accepted_submissions(
    submissions: DataFrame, submitted_at: datetime
) -> DataFrame:
    """Convert submissions with a non-blank answer to pending queue rows."""
    return submissions.filter(~is_blank(F.col("answer"))).select(
        "trace_id",
        F.coalesce("reviewer", F.lit("unknown")).alias("reviewer"),
        strip(F.col("answer")).alias("expected_response"),
        F.lit(submitted_at).alias("submitted_at"),
        F.lit(PENDING).alias("status"),
    )


def get_rejected_submissions(submissions: DataFrame) -> DataFrame:
    """Return submissions with a null or blank answer, each with a rejection ``reason``."""
    reason = F.when(F.isnull("answer"), "no_answer").otherwise("blank_answer")
    return submissions.filter(is_blank(F.col("answer"))).withColumn("reason", reason)


def with_pending_counts(traces: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add a ``reviews`` column with the number of pending reviews for each ``trace_id``."""
    counts = (
        reviews.filter(_is_pending())
        .groupBy("trace_id")
        .agg(F.count("*").alias("reviews"))
    )
    return skew_safe_join(traces, counts, "trace_id", "left").fillna(0, ["reviews"])


def compute_consensus(reviews: DataFrame, min_approvals: int = 1) -> DataFrame:
    """Return the latest pending review and ``approval_count`` per trace with enough approvals. Supports streaming."""
    require_at_least(1, min_approvals=min_approvals)
    return (
        reviews.filter(_is_pending())
        .groupBy("trace_id")
        .agg(_latest_review().alias("winner"), F.count("*").alias("approval_count"))
        .filter(F.col("approval_count") >= min_approvals)
        .select(
            "trace_id",
            "winner.expected_response",
            "winner.reviewer",
            "winner.submitted_at",
            "approval_count",
        )
    )


def mark_merged(reviews: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the queue with all pending reviews of ``candidates`` marked merged. Only pending rows are shuffled."""
    status_updates = candidates.select("trace_id", F.lit(MERGED).alias("next_status"))
    updated = skew_safe_join(
        reviews.filter(_is_pending()), status_updates, "trace_id", "left"
    )
    updated = updated.withColumn("status", F.coalesce("next_status", "status")).select(
        reviews.columns
    )
    return reviews.filter(~_is_pending()).unionByName(updated)


def summarize_queue(reviews: DataFrame) -> DataFrame:
    """Return exact ``total_rows`` and ``unique_traces`` counts per ``status``."""
    counts = [
        F.count("*").alias("total_rows"),
        F.count_distinct("trace_id").alias("unique_traces"),
    ]
    return reviews.groupBy("status").agg(*counts)


def summarize_queue_by_day(reviews: DataFrame) -> DataFrame:
    """Return row counts and approximate daily and cumulative distinct trace counts per status and UTC day.

    Only one HyperLogLog sketch per status and day is shuffled. The cumulative count merges those sketches.
    """
    # Hash the ids because sketches ignore the empty string, which is a valid trace id here.
    sketch = F.hll_sketch_agg(F.xxhash64("trace_id"), _SKETCH_PRECISION)
    daily = reviews.groupBy(
        "status", utc_date(F.col("submitted_at")).alias("review_date")
    ).agg(F.count("*").alias("total_rows"), sketch.alias("sketch"))
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("status").orderBy("review_date")
    )
    return daily.select(
        "status",
        "review_date",
        "total_rows",
        F.hll_sketch_estimate("sketch").alias("unique_traces"),
        F.hll_sketch_estimate(cumulative_sketch).alias("unique_traces_to_date"),
    )


def replay_merges(
    reviews: DataFrame, min_approvals: int, run_hour: int = 2
) -> DataFrame:
    """Simulate a daily merge at ``run_hour`` UTC, treating every review as initially pending.

    Returns ``trace_id, run_date, approval_count, expected_response``. Reviews are pre-aggregated to one row
    per trace and day, so the size of a trace's history is bounded by the number of days rather than reviews.
    """
    require_at_least(1, min_approvals=min_approvals)
    run_date = next_run_date(F.col("submitted_at"), run_hour).alias("run_date")
    daily = reviews.groupBy("trace_id", run_date).agg(
        F.count("*").alias("approval_count"),
        _latest_review().expected_response.alias("expected_response"),
    )
    day_struct = F.struct("run_date", "approval_count", "expected_response")
    histories = daily.groupBy("trace_id").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )

    def build_state(pending_count: Column, merges: Column) -> Column:
        return F.struct(
            pending_count.cast("long").alias("waiting"), merges.alias("merges")
        )

    def apply_daily_merge(acc: Column, day: Column) -> Column:
        # The latest review in a merge always comes from the current day, so only the count is carried over.
        pending_count = acc.waiting + day.approval_count
        updated_merges = F.array_append(
            acc.merges, day.withField("approval_count", pending_count)
        )
        return F.when(
            pending_count >= min_approvals, build_state(F.lit(0), updated_merges)
        ).otherwise(build_state(pending_count, acc.merges))

    final_state = F.aggregate(
        "days", build_state(F.lit(0), F.slice("days", 1, 0)), apply_daily_merge
    )
    return histories.select("trace_id", F.inline(final_state.merges))


def _is_pending() -> Column:
    return F.col("status").eqNullSafe(PENDING)


def _latest_review() -> Column:
    """Select the latest review, breaking ties deterministically by greatest reviewer name, then greatest answer."""
    return F.max(F.struct("submitted_at", "reviewer", "expected_response"))
