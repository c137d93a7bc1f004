"""Curation jobs: load traces, queue reviewer-submitted answers, and merge them into the golden set."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators import golden, reviews, traces
from ragloom.sources.catalog import parse_table_name
from ragloom.sources.inputs import TraceColumns, read_question_file
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.scratch import workspace
from ragloom.sources.tables import Table, Warehouse
from ragloom.validation import require_at_least, require_non_blank

log = logging.getLogger(__name__)

_QUEUE_VERSION_KEY = "queue_version"


@dataclass(frozen=True)
class CurationTables:
    """Table names for the curation jobs, either unqualified or as ``catalog.schema.table``."""

    traces: str = "production_traces"
    queue: str = "review_queue"
    golden: str = "golden_set"
    refused: str = "refused_reviews"
    decisions: str = "merge_decisions"
    set_aside: str = "golden_set_aside"

    def __post_init__(self) -> None:
        for name in vars(self).values():
            parse_table_name(name)


@dataclass(frozen=True)
class LoadReport:
    """Counts of traces matching the tag, valid traces among them, newly written rows, and total rows in the table."""

    selected: int
    extracted: int
    written: int
    total: int


@dataclass(frozen=True)
class MergeReport:
    """Counts of approved traces and inserted records, and the queue's ``(rows, traces)`` per status after the merge."""

    candidates: int
    inserted: int
    queue: dict[str, tuple[int, int]]


@dataclass(frozen=True)
class UpsertReport:
    """The golden set's row count, and ``question, origin`` for each record (inserted, updated or kept)."""

    total: int
    origins: DataFrame


def load_traces(
    warehouse: Warehouse,
    raw_traces: DataFrame,
    *,
    tag: str,
    value: str,
    tables: CurationTables = CurationTables(),
    run_id: str | None = None,
) -> LoadReport:
    """Append the traces whose ``tag`` equals ``value`` to the flattened trace table, skipping existing ids."""
    require_non_blank(tag=tag)
    table = warehouse.table(tables.traces).create(SCHEMAS["production_traces"])
    existing_ids = table.read().select("trace_id").distinct()
    with workspace(warehouse.spark) as materialize:
        flattened_df = materialize(
            traces.flatten(raw_traces.filter(traces.tag(tag) == value))
        )
        new_traces = traces.complete(flattened_df).join(
            existing_ids, "trace_id", "left_anti"
        )
        written_df = table.append(
            new_traces, {_checkpoint_marker("loaded", run_id): 1} if run_id else None
        )
        n_selected, n_extracted = flattened_df.agg(
            F.count("*"), F.count_if(F.isnull("drop_reason"))
        ).first()

    report = LoadReport(
        n_selected, n_extracted, written_df.count(), table.read().count()
    )
    log.info("loaded %s: %s", tables.traces, report)
    return report


def submit_reviews(
    warehouse: Warehouse,
    submissions: DataFrame,
    *,
    run_id: str,
    submitted_at: datetime | None = None,
    tables: CurationTables = CurationTables(),
) -> None:
    """Queue ``trace_id, reviewer, answer`` rows as pending, and quarantine those without an answer.

    Identical submissions count as separate approvals, so they cannot be deduplicated by content. Instead,
    ``run_id`` makes the appends idempotent across restarts.
    """
    require_non_blank(run_id=run_id)
    timestamp = submitted_at or datetime.now(UTC)
    queue = warehouse.table(tables.queue).create(SCHEMAS["review_queue"])
    writes = [
        (queue, reviews.get_accepted_submissions(submissions, timestamp)),
        (
            warehouse.table(tables.refused),
            reviews.get_rejected_submissions(submissions),
        ),
    ]
    checkpoint_key = _checkpoint_marker("submitted", run_id)
    for table, df in writes:
        if not table.note(checkpoint_key):
            table.append(df, {checkpoint_key: timestamp.isoformat()})


def merge_reviews(
    warehouse: Warehouse,
    *,
    min_approvals: int = 1,
    one_per_question: bool = False,
    tables: CurationTables = CurationTables(),
    columns: TraceColumns = TraceColumns(),
    run_id: str | None = None,
) -> MergeReport:
    """Add the traces with enough pending reviews to the golden set, and mark those reviews as merged.

    Merge decisions are computed from one snapshot of the queue and written to a ledger first. Both writes derive
    from that ledger, so a job interrupted between them resumes the same merge, and reviews that arrive in the
    meantime stay pending. Existing answers are never overwritten. Two traces with the same new question each
    insert a record, unless ``one_per_question`` is set.
    """
    require_at_least(1, min_approvals=min_approvals)
    queue = warehouse.table(tables.queue)
    golden_table = warehouse.table(tables.golden)
    ledger = warehouse.table(tables.decisions)

    if not ledger.exists() or _is_ledger_applied(queue, ledger):
        queue_version = queue.version()
        with workspace(warehouse.spark) as materialize:
            candidates = materialize(
                reviews.compute_consensus(queue.read(queue_version), min_approvals)
            )
            if candidates.isEmpty():
                return _build_merge_report(0, 0, queue)
            traces_df = columns.select(warehouse.read(tables.traces))
            golden_df = golden_table.create(SCHEMAS["golden_set"]).read()
            ledger.replace(
                golden.merge_decisions(candidates, traces_df, golden_df),
                {_QUEUE_VERSION_KEY: queue_version.number},
            )

    decisions = ledger.read()
    merge_id = ledger.version().number
    metadata = {ledger.name: merge_id} | (
        {_checkpoint_marker("merged", run_id): merge_id} if run_id else {}
    )
    inserts = (
        golden.get_latest_candidate_per_question(decisions)
        if one_per_question
        else decisions.filter("is_new")
    )
    if not _is_ledger_applied(golden_table, ledger):
        golden_table.append(
            golden.to_golden_records(inserts.select("question", "expected_response")),
            metadata,
        )
    queue_version = queue.version(ledger.note(_QUEUE_VERSION_KEY))
    candidates = golden.get_candidate_decisions(decisions)
    queue.replace(
        reviews.mark_merged(queue.read(queue_version), candidates),
        metadata,
        only=queue_version,
    )
    return _build_merge_report(candidates.count(), inserts.count(), queue)


def close_reviews(
    warehouse: Warehouse,
    *,
    min_approvals: int = 1,
    tables: CurationTables = CurationTables(),
) -> DataFrame:
    """Mark the pending reviews of all approved traces as merged, without modifying the golden set."""
    queue = warehouse.table(tables.queue)
    version = queue.version()
    queue_df = queue.read(version)
    queue.replace(
        reviews.mark_merged(
            queue_df, reviews.compute_consensus(queue_df, min_approvals)
        ),
        only=version,
    )
    return queue.read()


def upsert_golden_set(
    warehouse: Warehouse,
    question_file: str,
    *,
    tables: CurationTables = CurationTables(),
) -> UpsertReport:
    """Upsert a Parquet file of ``request, expected_response`` into the golden set, keeping one record per question."""
    source_df = read_question_file(warehouse.spark, question_file)
    table = warehouse.table(tables.golden).create(SCHEMAS["golden_set"])
    version = table.version()
    target_df = table.read(version)

    quarantine = warehouse.table(tables.set_aside)
    invalid_df = golden.get_rows_missing_question(target_df, source_df)
    quarantine.append(
        invalid_df.exceptAll(quarantine.read()) if quarantine.exists() else invalid_df
    )
    merged_df = golden.upsert_supplied_questions(target_df, source_df)
    table.replace(golden.to_golden_records(merged_df.drop("origin")), only=version)

    report = UpsertReport(table.read().count(), merged_df.select("question", "origin"))
    log.info("%s holds %d records", tables.golden, report.total)
    return report


def run_curation(
    warehouse: Warehouse,
    raw_traces: DataFrame,
    *,
    run_id: str,
    tag: str,
    value: str,
    min_approvals: int = 1,
    submitted_at: datetime | None = None,
    tables: CurationTables = CurationTables(),
) -> DataFrame:
    """Run the load, submit and merge tasks as one job, and return the outcome for each candidate.

    A rerun with the same ``run_id`` resumes from the first incomplete task.
    """
    require_non_blank(run_id=run_id)
    require_at_least(1, min_approvals=min_approvals)
    checkpoint_key = _checkpoint_marker("merged", run_id)
    queue = warehouse.table(tables.queue)
    ledger = warehouse.table(tables.decisions)

    if not warehouse.table(tables.traces).note(_checkpoint_marker("loaded", run_id)):
        load_traces(
            warehouse, raw_traces, tag=tag, value=value, tables=tables, run_id=run_id
        )
    submissions = reviews.extract_expected_responses(raw_traces)
    submit_reviews(
        warehouse, submissions, run_id=run_id, submitted_at=submitted_at, tables=tables
    )
    if not queue.note(checkpoint_key):
        report = merge_reviews(
            warehouse, min_approvals=min_approvals, tables=tables, run_id=run_id
        )
        if not report.candidates:
            return warehouse.spark.createDataFrame([], golden.OUTCOME_COLUMNS)
    return golden.get_candidate_outcomes(
        ledger.read(ledger.version(queue.note(checkpoint_key)))
    )


def _checkpoint_marker(task: str, run_id: str) -> str:
    """Return the commit metadata key that marks a task as complete, so that a restarted run can skip it."""
    return f"{task}:{run_id}"


def _is_ledger_applied(table: Table, ledger: Table) -> bool:
    return table.note(ledger.name) == ledger.version().number


def _build_merge_report(
    n_candidates: int, n_inserted: int, queue: Table
) -> MergeReport:
    # Group unknown statuses under "other" to limit the report to three rows.
    status = F.when(
        F.col("status").isin(reviews.PENDING, reviews.MERGED), F.col("status")
    ).otherwise("other")
    summary = reviews.summarize_queue(queue.read().withColumn("status", status))
    counts_by_status = {
        row.status: (row.total_rows, row.unique_traces)
        for row in sorted(summary.collect())
    }
    report = MergeReport(n_candidates, n_inserted, counts_by_status)
    log.info("merged reviews: %s", report)
    return report
