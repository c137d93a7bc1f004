"""Batch inference queries for language models and agents. Offline stubs replace the real models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.text import token_count
from ragloom.functions.tools import Tool, deploy_tools
from ragloom.models import offline
from ragloom.models.chat import ChatModel
from ragloom.models.sql_tools import build_model_tools
from ragloom.operators.agents import (
    Agent,
    FunctionTool,
    RetrieverTool,
    build_supervised_team,
)
from ragloom.operators.golden import get_golden_questions
from ragloom.operators.prediction import run_stages
from ragloom.operators.retrievers import KeywordRetriever
from ragloom.operators.vector_search import NamedRetriever
from ragloom.plans import prediction
from ragloom.sources.inputs import read_input
from ragloom.sources.schemas import EMBEDDING_DIMENSIONS
from ragloom.sources.tables import Warehouse

_SUMMARY_WORDS = 30
_AGENT_MODEL = ChatModel(offline.keyword_agent)
_SUMMARIZE = Tool(
    name="summarize",
    description="Shortens a text to its first sentence.",
    parameters={"text": "string"},
    returns="string",
    body="substring_index(text, '. ', 1)",
)
# Model-generated code is never executed offline: this stub returns the code unchanged.
_CODE_RUNNER = Tool(
    "execute_python_code", "Runs Python code.", {"code": "string"}, "string", "code"
)

# Maps each branch to its retriever, in routing order.
BRANCH_RETRIEVERS = {
    "billing": NamedRetriever("guides", num_results=5, columns=("content",)),
    "search": NamedRetriever("api", num_results=3, columns=("url", "content")),
    "account": NamedRetriever("support", num_results=2, columns=("url", "content")),
}


def build_corpus_retriever(spark: SparkSession, data_dir: str) -> KeywordRetriever:
    """Build an exact keyword retriever over the chunks of all retrievers."""
    return KeywordRetriever.over(read_input(spark, data_dir, "doc_chunks"))


def build_routed_agents(spark: SparkSession, data_dir: str) -> list[Agent]:
    """Build one agent per branch with its own retriever and the text tools. Only the first agent can run code."""
    retrievers = KeywordRetriever.each_over(
        read_input(spark, data_dir, "doc_chunks"), [*BRANCH_RETRIEVERS.values()]
    )
    _, *text_tools = build_model_tools(ChatModel(offline.instructed_reply))
    team = []
    for branch, retriever in zip(BRANCH_RETRIEVERS, retrievers):
        functions = text_tools if team else [_CODE_RUNNER, *text_tools]
        tools = [
            RetrieverTool(retriever, f"{branch}_{retriever.name}_retriever"),
            *map(FunctionTool, functions),
        ]
        team.append(Agent(branch, _AGENT_MODEL, tools))
    return team


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation question with its retrieved context and the model's answer."""
    questions = read_input(spark, data_dir, "eval_questions")
    index = read_input(spark, data_dir, "chunk_index", spread=True)
    model = ChatModel(offline.first_passage)
    predictions = prediction.predict_with_context(
        Warehouse.scratch(spark),
        questions,
        index,
        model,
        dimensions=EMBEDDING_DIMENSIONS,
    )
    n_hits = F.size("passages").alias("n_hits")
    context = F.array_join("passages", "\n\n").alias("context")
    return predictions.select("question_id", "question", n_hits, context, "answer")


def staged_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each golden question through a chain of three models and return the messages."""
    stages = {
        stage: ChatModel(partial(offline.signed_digest, stage))
        for stage in ("draft", "check", "polish")
    }
    return run_stages(_read_golden_questions(spark, data_dir), stages).drop("error")


def summarize_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chunk in at most 30 words."""
    chunks = read_input(spark, data_dir, "doc_chunks")
    model = ChatModel(offline.opening_words)
    summaries = prediction.summarize_column(
        Warehouse.scratch(spark), chunks, model, max_words=_SUMMARY_WORDS
    )
    return summaries.select(
        "id", F.zeroifnull(token_count(F.col("content"))).alias("n_words"), "summary"
    )


def translate_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each chunk, recording the error if the model call fails."""
    chunks = read_input(spark, data_dir, "doc_chunks").select("id", "content")
    model = ChatModel(offline.mirrored_words)
    return prediction.translate_column(
        Warehouse.scratch(spark), chunks, model, language="mirror writing"
    )


def ask_model_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each evaluation question without retrieval, recording the error if the model call fails."""
    questions = read_input(spark, data_dir, "eval_questions").select(
        "question_id", "request"
    )
    model = ChatModel(offline.acknowledgement)
    return prediction.answer_column(
        Warehouse.scratch(spark), questions, model, text="request"
    )


def sql_model_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the model tools from SQL to answer each question and to summarize and translate its expected response."""
    # Use a separate session so the translate tool does not shadow Spark's built-in function in the caller's session.
    session = spark.newSession()
    questions = read_input(session, data_dir, "eval_questions")
    deploy_tools(session, build_model_tools(ChatModel(offline.instructed_reply)))
    return questions.selectExpr(
        "question_id",
        "ask_ai(request) AS reply",
        "summarize(expected_response, 12) AS summary",
        "translate(summarize(expected_response, 12), 'fr') AS translation",
    )


def batch_tool_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each golden question with a single agent that has retriever and summarizer tools."""
    tools = [
        RetrieverTool(build_corpus_retriever(spark, data_dir)),
        FunctionTool(_SUMMARIZE),
    ]
    return _run_agents(spark, data_dir, [Agent("assistant", _AGENT_MODEL, tools)])


def supervised_tool_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each golden question with a supervisor that delegates to research and summarization agents."""
    workers = [
        Agent(
            "research",
            _AGENT_MODEL,
            [RetrieverTool(build_corpus_retriever(spark, data_dir))],
        ),
        Agent("summarize", _AGENT_MODEL, [FunctionTool(_SUMMARIZE)]),
    ]
    return _run_agents(
        spark,
        data_dir,
        build_supervised_team(Agent("supervisor", _AGENT_MODEL), workers),
    )


def routed_tool_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each golden question to an agent by keyword and return its answer, tool calls and hits."""
    questions = _read_golden_questions(spark, data_dir)
    team = build_routed_agents(spark, data_dir)
    return prediction.answer_with_agents(
        Warehouse.scratch(spark), questions, team, routed=True
    ).select(
        "question",
        F.col("agent").alias("branch"),
        F.col("calls.name").alias("tool_names"),
        F.size(F.filter("calls", lambda call: call["failed"])).alias("n_errors"),
        F.col("outcome").alias("status"),
        F.size("chunk_ids").alias("n_hits"),
        "chunk_ids",
        "urls",
        "answer",
    )


def _run_agents(spark: SparkSession, data_dir: str, team: list[Agent]) -> DataFrame:
    results = prediction.answer_with_agents(
        Warehouse.scratch(spark), _read_golden_questions(spark, data_dir), team
    )
    return results.drop("messages", "calls", "urls", "passages")


def _read_golden_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_golden_questions(read_input(spark, data_dir, "golden_set"))
