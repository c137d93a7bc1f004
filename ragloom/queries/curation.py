"""Queries on the review queue and the golden set."""

from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import golden, reviews
from ragloom.plans import curation
from ragloom.sources.inputs import input_path, read_input, create_scratch_warehouse
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.tables import Warehouse
from ragloom.streaming.curation import StreamingConsensus
from ragloom.streaming.feeds import replay, build_replay_options

# Use a fixed submission timestamp so that results are comparable across runs.
SUBMISSION_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def submit_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit the expected responses annotated on traces and return the updated review queue."""
    warehouse = create_scratch_warehouse(spark, data_dir, "review_queue")
    submissions = reviews.extract_expected_responses(
        read_input(spark, data_dir, "raw_traces")
    )
    curation.submit_reviews(
        warehouse, submissions, run_id="first", submitted_at=SUBMISSION_TIME
    )
    return warehouse.table("review_queue").read()


def review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pending review for each trace with at least two pending reviews."""
    return reviews.compute_consensus(
        _read_review_queue(spark, data_dir), min_approvals=2
    )


def stream_review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review queue as a stream and return the traces with at least two pending reviews."""
    job = StreamingConsensus(Warehouse.scratch(spark))
    submissions = replay(spark, data_dir, "review_queue")
    options = build_replay_options(spark, data_dir, "review_queue")
    job.start(submissions, options, min_approvals=2).awaitTermination()
    return job.read().drop("reviewer")


def mark_reviews_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark reviews as merged for traces with at least two approvals and return the updated queue."""
    return curation.close_reviews(
        create_scratch_warehouse(spark, data_dir, "review_queue"), min_approvals=2
    )


def review_queue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct traces per review status."""
    return reviews.summarize_queue(_read_review_queue(spark, data_dir)).orderBy(
        "status"
    )


def review_queue_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and cumulative distinct counts of reviewed traces per status."""
    return reviews.summarize_queue_by_day(_read_review_queue(spark, data_dir))


def replay_daily_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the daily merge with a two-approval threshold and return the merged traces with their run dates."""
    return reviews.replay_merges(_read_review_queue(spark, data_dir), min_approvals=2)


def merge_reviewed_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily merge and return the golden set, with new records flagged as ``added``."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "review_queue", "production_traces", "golden_set"
    )
    table = warehouse.table("golden_set")
    before = table.version()
    curation.merge_reviews(warehouse)
    existing = golden.flatten_golden_records(table.read(before)).withColumn(
        "added", F.lit(False)
    )
    return existing.unionByName(
        golden.flatten_golden_records(table.written_since(before)).withColumn(
            "added", F.lit(True)
        )
    )


def promote_one_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one new golden record per question from the traces with at least two approvals."""
    traces = read_input(spark, data_dir, "production_traces")
    golden_set = read_input(spark, data_dir, "golden_set")
    return golden.get_latest_candidate_per_question(
        golden.join_candidate_questions(
            review_consensus(spark, data_dir), traces, golden_set
        )
    )


def traces_to_golden_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chat traces, submit and merge their reviews, and return the outcome for each approved trace."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "review_queue", "production_traces", "golden_set"
    )
    raw_traces = read_input(spark, data_dir, "raw_traces", spread=True)
    return curation.run_curation(
        warehouse,
        raw_traces,
        run_id="first",
        tag="source",
        value="chat",
        submitted_at=SUBMISSION_TIME,
    )


def upsert_golden_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the evaluation questions into the golden set and return it with each record's origin."""
    warehouse = create_scratch_warehouse(spark, data_dir, "golden_set")
    report = curation.upsert_golden_set(
        warehouse, input_path(data_dir, "eval_questions")
    )
    return golden.flatten_golden_records(warehouse.table("golden_set").read()).join(
        report.origins, "question"
    )


def curate_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and pending reviews in three catalog tables via SQL after each of four curation jobs."""
    warehouse = Warehouse.scratch(spark)
    schema = f"spark_catalog.curation_{uuid4().hex}"
    keys = {
        "production_traces": "trace_id",
        "review_queue": "trace_id",
        "golden_set": "inputs.question",
    }
    tables = curation.CurationTables(*[f"{schema}.{name}" for name in keys])
    raw_traces = read_input(spark, data_dir, "raw_traces", spread=True)
    step_counts = []

    def record_counts(step_no: int) -> None:
        for name, key in keys.items():
            pending = (
                "count_if(status = 'pending')"
                if name == "review_queue"
                else "CAST(NULL AS bigint)"
            )
            counts = f"count(*) AS n_rows, count(DISTINCT {key}) AS n_keys, {pending} AS n_pending"
            step_counts.append(
                spark.sql(
                    f"SELECT {step_no} step_no, '{name}' table_name, {counts} FROM {schema}.{name}"
                )
            )

    for name in keys:
        warehouse.table(f"{schema}.{name}").create(SCHEMAS[name]).append(
            read_input(spark, data_dir, name)
        )
    record_counts(0)
    curation.load_traces(
        warehouse, raw_traces, tag="source", value="chat", tables=tables
    )
    record_counts(1)
    submissions = reviews.extract_expected_responses(raw_traces)
    curation.submit_reviews(
        warehouse,
        submissions,
        run_id="first",
        submitted_at=SUBMISSION_TIME,
        tables=tables,
    )
    record_counts(2)
    curation.merge_reviews(warehouse, tables=tables)
    record_counts(3)
    curation.upsert_golden_set(
        warehouse, input_path(data_dir, "eval_questions"), tables=tables
    )
    record_counts(4)
    # Each query above is already resolved to its table's files at that step, so the views are safe to drop.
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    return reduce(DataFrame.union, step_counts)


def golden_records_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 evaluation questions as golden records, for a quick evaluation."""
    records = golden.take_first_records(
        read_input(spark, data_dir, "eval_questions"), limit=100
    )
    return records.select("question_id", "inputs", "expectations", "retriever")


def uncovered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent questions that are missing from the golden set."""
    traces = read_input(spark, data_dir, "production_traces")
    golden_set = read_input(spark, data_dir, "golden_set")
    return golden.get_top_uncovered_questions(
        traces, golden_set, _read_review_queue(spark, data_dir), limit=100
    )


def _read_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "review_queue")
