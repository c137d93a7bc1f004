import pytest

from ragloom import cli
from ragloom.plans.evaluation import RunResults
from ragloom.sources.tables import Warehouse
from tests.support import data_dir, collect_sorted_tuples


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["review_queue_summary"]
        == "Rows and distinct traces per review status."
    )
    assert "recorded_crawl" not in descriptions


def test_query_writes_output_and_rejects_existing_path(spark, tmp_path):
    args = [
        "query",
        "review_queue_summary",
        data_dir("sf0.001"),
        "--output",
        str(tmp_path / "summary"),
    ]
    cli.main(args)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "summary")), "status"
    ) == [("merged",), ("pending",)]
    with pytest.raises(Exception, match="already exists"):
        cli.main(args)


def test_jobs_run_end_to_end_from_sitemaps_to_evaluation(spark, frame, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    input_dir = data_dir("sf0.001")
    archive_path = f"{input_dir}/web_responses.parquet"
    embedder_args = ["--embedder", "ragloom.models.offline:EMBEDDER"]

    def run_cli(*args):
        cli.main([*args, "--warehouse", str(tmp_path)])

    run_cli("ingest", archive_path, "--archive", archive_path)
    run_cli("chunk", "--max-tokens", "100", "--overlap", "10")
    run_cli("sync-index", *embedder_args)
    assert (
        warehouse.table("chunk_index").read().count()
        == warehouse.table("doc_chunks").read().count()
        > 0
    )

    run_cli(
        "load-traces",
        f"{input_dir}/raw_traces.parquet",
        "--tag",
        "source",
        "--value",
        "chat",
    )
    trace = warehouse.table("production_traces").read().first()
    submissions = frame(
        "trace_id string, reviewer string, answer string",
        [(trace.trace_id, None, "made up")],
    )
    submissions.write.parquet(str(tmp_path / "submissions"))
    run_cli("submit-reviews", str(tmp_path / "submissions"), "--run-id", "monday")
    run_cli("merge-reviews")
    assert collect_sorted_tuples(warehouse.table("golden_set").read()) == [
        ((trace.question,), ("made up",))
    ]

    model_args = ["--model", "ragloom.models.offline:EXTRACTIVE_MODEL"]
    run_cli(
        "evaluate",
        f"{input_dir}/eval_questions.parquet",
        "--run-id",
        "v1",
        *embedder_args,
        *model_args,
    )
    n_records = warehouse.table("golden_set").read().count()
    assert (
        collect_sorted_tuples(RunResults(warehouse).metrics(), "n_scored")
        == [(n_records,)] * 2
    )
