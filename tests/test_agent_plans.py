from ragloom.models import offline
from ragloom.models.chat import ChatModel
from ragloom.operators import agents
from ragloom.operators.retrievers import KeywordRetriever
from tests.support import get_executed_plan, collect_sorted_tuples


def test_retrieved_passages_and_tool_messages_are_not_broadcast(
    frame, table, monkeypatch
):
    def ask_models_spy(conversations_df, team):
        plans.append(get_executed_plan(conversations_df))
        return original_ask_models(conversations_df, team)

    plans = []
    original_ask_models = agents._ask_models
    monkeypatch.setattr(agents, "_ask_models", ask_models_spy)
    retriever = KeywordRetriever.over(
        table("doc_chunks", [(1, "r", None, "ships sail")])
    )
    agent = agents.Agent(
        "solo", ChatModel(offline.keyword_agent), [agents.RetrieverTool(retriever)]
    )
    # The question is synthetic test data.
    assert collect_sorted_tuples(
        agents.run_agents(frame("question string", [("Ships?",)]), [agent]), "answer"
    ) == [("ships sail",)]
    join_lines = [
        line
        for line in plans[-1].splitlines()
        if "Join [" in line and "Join [id#" not in line
    ]
    assert len(join_lines) == 4 and all("SortMergeJoin" in line for line in join_lines)
