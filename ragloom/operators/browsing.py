"""Keyword search, match counts and newest-first pagination for the trace review list."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.text import digest, matches_term
from ragloom.operators.numbering import number_within_groups, get_top_rows
from ragloom.operators.reviews import with_pending_counts
from ragloom.operators.traces import FLAT_COLUMNS
from ragloom.sources.inputs import TraceColumns
from ragloom.sources.scratch import workspace
from ragloom.validation import require_at_least

PAGE_SIZE = 25

# Maximum size of a top-k query: the largest limit for which Spark applies a window group limit in each task.
TOP_K_ROWS = 1000

_TIME_SLICES = 1024


@dataclass(frozen=True)
class PageRequest:
    """A search term and a zero-based page number."""

    term: str = ""
    page: int = 0


@dataclass(frozen=True)
class _PageCursor:
    """The starting point of a page scan: timestamp ``newest``, in microseconds, preceded by ``skipped`` newer rows."""

    page: int
    newest: int | None = None
    skipped: int = 0


def search(
    traces: DataFrame, term: str, columns: TraceColumns = TraceColumns()
) -> DataFrame:
    """Return the rows whose question or response matches ``term``, with a match flag for each of the two columns."""
    return (
        columns.select(traces)
        .filter(_matches_search_term(term))
        .withColumn("in_question", matches_term(F.col("question"), term))
        .withColumn("in_response", matches_term(F.col("response"), term))
    )


def count_matches(
    traces: DataFrame,
    terms: Sequence[str],
    page_size: int = PAGE_SIZE,
    columns: TraceColumns = TraceColumns(),
) -> DataFrame:
    """Compute ``term, n_traces, n_pages`` for all terms in a single scan. ``n_pages`` is 1 even with no matches."""
    require_at_least(1, page_size=page_size, terms=len(terms))
    counts = [
        F.struct(
            F.lit(term).alias("term"),
            F.count_if(_matches_search_term(term)).alias("n_traces"),
        )
        for term in terms
    ]
    n_pages = F.greatest(F.ceil(F.col("n_traces") / page_size), F.lit(1))
    totals = columns.select(traces).agg(F.array(*counts).alias("counts"))
    return totals.select(F.inline("counts")).withColumn("n_pages", n_pages)


def list_traces(
    traces: DataFrame, reviews: DataFrame, columns: TraceColumns = TraceColumns()
) -> DataFrame:
    """Return the distinct trace rows, each with its count of pending ``reviews``."""
    return with_pending_counts(columns.select(traces).distinct(), reviews)


def browse(
    traces: DataFrame,
    reviews: DataFrame,
    requests: Sequence[PageRequest],
    page_size: int = PAGE_SIZE,
    columns: TraceColumns = TraceColumns(),
) -> DataFrame:
    """Return one page of distinct matching traces per request, with their pending review counts.

    ``request_no`` and ``position`` are one-based. An out-of-range page is clamped to the nearest non-empty
    page, and ``page`` holds the page that was actually returned.
    """
    require_at_least(1, page_size=page_size, requests=len(requests))
    traces = columns.select(traces)
    cursors = [
        _find_page_cursor(
            traces.filter(_matches_search_term(request.term)),
            max(request.page, 0),
            page_size,
        )
        for request in requests
    ]

    def build_request_tag(
        request_no: int, request: PageRequest, cursor: _PageCursor
    ) -> Column:
        values = {
            "request_no": request_no,
            "page": cursor.page,
            "skipped": cursor.skipped,
        }
        is_in_range = (
            F.lit(True)
            if cursor.newest is None
            else F.unix_micros("ts") <= cursor.newest
        )
        tag = F.struct(
            *[F.lit(value).cast("long").alias(name) for name, value in values.items()]
        )
        return F.when(is_in_range & _matches_search_term(request.term), tag)

    request_tags = [
        build_request_tag(request_no, *pair)
        for request_no, pair in enumerate(zip(requests, cursors), 1)
    ]
    matches = traces.select("*", F.inline(F.array_compact(F.array(*request_tags))))
    numbered = _get_latest_matches(
        matches,
        max((cursor.page + 1) * page_size - cursor.skipped for cursor in cursors),
    )
    row_offset = F.col("skipped") + F.col("number")
    clamped_page = F.least(
        "page",
        F.floor(F.max(row_offset).over(Window.partitionBy("request_no")) / page_size),
    )
    pages = numbered.withColumn("page", clamped_page).filter(
        F.floor(row_offset / page_size) == F.col("page")
    )
    pagination_cols = {
        "request_no": F.col("request_no"),
        "position": row_offset % page_size + 1,
        "page": F.col("page"),
    }
    result = with_pending_counts(
        pages.withColumns(
            {name: col.cast("int") for name, col in pagination_cols.items()}
        ),
        reviews,
    )
    return result.select("request_no", "position", "page", *FLAT_COLUMNS, "reviews")


def preview(
    traces: DataFrame, limit: int = 10, columns: TraceColumns = TraceColumns()
) -> DataFrame:
    """Return the latest rows with truncated text, along with the table's total row count."""
    return get_top_rows(columns.select(traces), _newest_first(), limit).select(
        "position",
        "trace_id",
        F.substring("question", 1, 80).alias("question_preview"),
        F.substring("response", 1, 120).alias("response_preview"),
        "ts",
        traces.groupBy().count().scalar().alias("total_rows"),
    )


def _matches_search_term(term: str) -> Column:
    return matches_term(F.col("question"), term) | matches_term(F.col("response"), term)


def _newest_first() -> list[Column | str]:
    return [F.desc("ts"), "trace_id", "question", "response"]


def _find_page_cursor(matches: DataFrame, page: int, page_size: int) -> _PageCursor:
    """A deep page is found by counting the rows in ever finer slices of time. No text is sorted or shuffled."""
    if (page + 1) * page_size <= TOP_K_ROWS:
        return _PageCursor(page)
    row_hashes = matches.select(
        F.unix_micros("ts").alias("time"), digest(F.to_json(F.struct(*FLAT_COLUMNS)))
    ).distinct()
    with workspace(matches.sparkSession) as store:
        timestamps = store(row_hashes.select("time"))
        n_rows, min_ts, max_ts = timestamps.agg(
            F.count("*"), F.min("time"), F.max("time")
        ).first()
        page, skipped = min(page, max(n_rows - 1, 0) // page_size), 0
        while (page + 1) * page_size - skipped > TOP_K_ROWS and min_ts != max_ts:
            bucket_width = (max_ts - min_ts) // _TIME_SLICES + 1
            remaining = timestamps.filter(F.col("time").between(min_ts, max_ts))
            for bucket, count in sorted(
                remaining.groupBy(F.expr(f"({max_ts} - time) div {bucket_width}"))
                .count()
                .collect()
            ):
                if skipped + count > page * page_size:
                    min_ts, max_ts = (
                        max_ts - (bucket + 1) * bucket_width + 1,
                        max_ts - bucket * bucket_width,
                    )
                    break
                skipped += count
    return _PageCursor(page, max_ts, skipped)


def _get_latest_matches(matches: DataFrame, max_rows: int) -> DataFrame:
    """Return the latest ``max_rows`` distinct rows per request, with a zero-based ``number``."""
    # These rows fall within the latest max_rows distinct timestamps, so filter first to avoid shuffling older text.
    request_window = Window.partitionBy("request_no")
    timestamps = matches.select("request_no", "ts").distinct()
    timestamps = timestamps.withColumn(
        "number", F.row_number().over(request_window.orderBy(F.desc("ts")))
    )
    cutoffs = (
        timestamps.filter(F.col("number") <= max_rows)
        .groupBy("request_no")
        .agg(F.min("ts").alias("oldest"))
    )
    recent = (
        matches.join(F.broadcast(cutoffs), "request_no")
        .filter(F.col("ts") >= F.col("oldest"))
        .distinct()
    )
    if max_rows > TOP_K_ROWS:
        # Too many rows share the same timestamp for the cursor to narrow the scan to a top-k.
        return number_within_groups(
            recent, "request_no", _newest_first(), "number"
        ).filter(F.col("number") < max_rows)
    numbered = recent.withColumn(
        "number", F.row_number().over(request_window.orderBy(*_newest_first()))
    )
    return numbered.filter(F.col("number") <= max_rows).withColumn(
        "number", F.col("number") - 1
    )
