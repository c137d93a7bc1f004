import pytest
from pyspark.sql import functions as F

from ragloom.models import offline
from ragloom.models.chat import ChatModel
from ragloom.operators.agents import Agent, RetrieverTool
from ragloom.plans.evaluation import ToolCallingTeam, evaluate
from ragloom.plans.prediction import Persistence
from tests.support import SimulatedCrash, collect_sorted_tuples


class CountingRetriever:
    identity = "counting"

    def __init__(self):
        self.sizes = []

    def __call__(self, queries):
        self.sizes.append(queries.count())
        return queries.withColumns(
            {"rank": F.lit(1), "id": F.lit(7).cast("long"), "content": F.upper("query")}
        )


def test_fast_team_coalesces_retrieval_batches_and_resumes_after_crash(
    warehouse, table, tmp_path, stop_before
):
    def run():
        return evaluate(
            warehouse,
            path,
            team,
            run_id="first",
            persistence=Persistence(10, write_seconds=36_000),
        )

    path = str(tmp_path / "questions")
    retriever = CountingRetriever()
    table(
        "eval_questions", [(key, f"question {key}", "answer") for key in range(80)]
    ).write.parquet(path)
    team = ToolCallingTeam(
        [Agent("lead", ChatModel(offline.keyword_agent), [RetrieverTool(retriever)])],
        routed=True,
    )
    stop_before("run_predictions", skip=1)
    with pytest.raises(SimulatedCrash):
        run()
    first_batch_size, remaining_count = retriever.sizes
    assert first_batch_size + remaining_count == 80

    assert collect_sorted_tuples(run(), "question", "answer") == sorted(
        (f"question {key}", f"QUESTION {key}") for key in range(80)
    )
    assert len(retriever.sizes) == 4 and sum(retriever.sizes[2:]) == remaining_count
