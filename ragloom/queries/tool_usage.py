"""Queries that deploy agent tools and evaluate tool usage."""

from pyspark.sql import DataFrame, SparkSession

from ragloom.functions.tools import Tool, deploy_tools
from ragloom.models import offline
from ragloom.models.chat import ChatModel
from ragloom.operators import spans, tool_usage
from ragloom.operators.golden import get_golden_questions
from ragloom.operators.learned_judges import ToolRequirementTask
from ragloom.plans.evaluation import score_tool_usage
from ragloom.plans.prediction import judge_tool_requirements
from ragloom.plans.training import train
from ragloom.sources.inputs import read_input
from ragloom.sources.tables import Warehouse
from ragloom.streaming.feeds import replay, build_replay_options
from ragloom.streaming.monitoring import StreamingToolFailures, StreamingToolUsage

WORD_COUNT = Tool(
    name="word_count",
    description="Counts the words of a text.",
    parameters={"text": "string"},
    returns="int",
    body=r"regexp_count(text, r'(?U)\S+')",
)
FIRST_WORDS = Tool(
    name="first_words",
    description="Gives at most max_words leading words of a text.",
    parameters={"text": "string", "max_words": "int"},
    returns="string",
    body=r"array_join(slice(regexp_extract_all(text, r'(?U)\S+', 0), 1, max_words), ' ')",
)


def title_case(text: str) -> str:
    """Capitalises every word of a text."""
    return text.title()


EXAMPLE_TOOLS = [WORD_COUNT, FIRST_WORDS, Tool.from_function(title_case, deploy=False)]


def deploy_tool_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the example tools and call them by name from SQL on every chunk."""
    chunks = read_input(spark, data_dir, "doc_chunks", spread=True)
    deploy_tools(spark, EXAMPLE_TOOLS)
    query = "SELECT id, word_count(content) AS n_words, first_words(content, 12) AS lead_text FROM {chunks}"
    return spark.sql(query, chunks=chunks)


def tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every tool call and its outcome from the spans."""
    return spans.tool_calls(_read_spans(spark, data_dir))


def judge_required_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stub judge to decide whether each golden question requires each tool."""
    questions = get_golden_questions(read_input(spark, data_dir, "golden_set"))
    verdicts = judge_tool_requirements(
        Warehouse.scratch(spark), questions, ChatModel(offline.keyword_requirement)
    )
    return verdicts.select("question", "tool_name", "prompt", "score", "required")


def parse_judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded verdict for each trace and tool, flagging judge errors."""
    return tool_usage.get_recorded_verdicts(_read_raw_traces(spark, data_dir))


def tool_usage_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare required tools with actual tool calls, per trace and tool."""
    return tool_usage.compare_tool_usage(
        _read_raw_traces(spark, data_dir), _read_spans(spark, data_dir)
    )


def tool_usage_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tool usage for each trace and return the stored feedback."""
    feedback = score_tool_usage(
        Warehouse.scratch(spark),
        _read_raw_traces(spark, data_dir),
        _read_spans(spark, data_dir),
    )
    return feedback.select("trace_id", "mistakes", "passed", "rationale")


def stream_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay traces and spans as two streams and return the tool-usage feedback."""
    feedback = StreamingToolUsage(Warehouse.scratch(spark))
    input_names = ("raw_traces", "trace_spans")
    streams = [replay(spark, data_dir, name) for name in input_names]
    feedback.start(
        *streams, build_replay_options(spark, data_dir, *input_names)
    ).awaitTermination()
    return feedback.read().drop("rationale")


def stream_tool_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the spans as a stream and return daily call and failure counts per tool."""
    failures = StreamingToolFailures(Warehouse.scratch(spark))
    span_stream = replay(spark, data_dir, "trace_spans")
    options = build_replay_options(spark, data_dir, "trace_spans")
    failures.start(span_stream, options).awaitTermination()
    return failures.read()


def learn_tool_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the probability that each trace requires each tool."""
    task = ToolRequirementTask()
    examples = task.examples(_read_raw_traces(spark, data_dir))
    return train(
        Warehouse.scratch(spark), "tool_requirements", task, examples
    ).predictions


def _read_raw_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_traces", spread=True)


def _read_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trace_spans", spread=True)
