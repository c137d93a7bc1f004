"""Evaluate whether an agent called exactly the tools that a request required.

The first call to a required tool counts as correct, and also as failed if it did not succeed. Every other call
is incorrect, including repeat calls to a required tool. A required tool that was never called is missing.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.dates import utc_date
from ragloom.functions.text import parse_judge_label
from ragloom.models import prompts
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.spans import get_call_outcomes
from ragloom.operators.traces import get_assessments_by_name

# In a live run, all retriever calls are mapped to this catalogue entry.
ANY_RETRIEVER = "vector_search_retriever"

# Names and descriptions of the tools that judges evaluate.
TOOL_CATALOGUE = {
    "execute_python_code": "Runs Python code, to calculate something or to analyse data.",
    "summarize": "Shortens a long text to its main points.",
    "translate": "Puts a text into another language.",
    ANY_RETRIEVER: "Finds the passages of the documentation that bear on a query.",
}

# Rationales for tool usage feedback. Consumers match these strings exactly, including the trailing space.
PASSED_RATIONALE = "Used required tools properly. No feedback needed."
FAILED_RATIONALE = "Incorrectly used tools. Check metadata for more information. "


def build_requirement_prompts(
    questions: DataFrame, tools: Mapping[str, str] = TOOL_CATALOGUE
) -> DataFrame:
    """Return ``question, tool_name, prompt`` with one judge prompt per question and tool."""
    catalogue = F.create_map(
        *[F.lit(text) for entry in tools.items() for text in entry]
    )
    prompt = prompts.build_tool_requirement_prompt(
        F.col("question"), F.col("tool_name"), F.col("description")
    )
    pairs = questions.select(
        "question", F.explode(catalogue).alias("tool_name", "description")
    )
    return pairs.select("question", "tool_name", prompt.alias("prompt"))


def parse_requirements(replies: DataFrame) -> DataFrame:
    """Parse the judge's ``answer`` into ``score`` and ``required``. With no label, both are null and ``error`` is set."""
    required = _label(F.col("answer"))
    error = F.when(
        required.isNull(), F.coalesce("error", F.lit("the reply holds no label"))
    )
    return replies.withColumns(
        {"score": required.cast("double"), "required": required, "error": error}
    )


def is_tool_required(tool: str) -> Column:
    """Check whether a raw trace's last judge reply marks the tool as required. Returns null if there is no label."""
    return _label(F.try_element_at(_get_judge_replies(tool), F.lit(-1))["reply"])


def get_recorded_verdicts(
    raw_traces: DataFrame, tools: Collection[str] = TOOL_CATALOGUE
) -> DataFrame:
    """Return ``request_id, tool_name, n_replies`` and a ``verdict`` of required, not_required, error or unjudged."""

    def build_judgment(tool: str) -> Column:
        n_replies = F.zeroifnull(F.array_size(_get_judge_replies(tool))).alias(
            "n_replies"
        )
        return F.struct(
            F.lit(tool).alias("tool_name"),
            n_replies,
            is_tool_required(tool).alias("required"),
        )

    verdict = (
        F.when(F.col("n_replies") == 0, "unjudged")
        .when(F.isnull("required"), "error")
        .when(F.col("required"), "required")
        .otherwise("not_required")
    )
    judgments = raw_traces.select(
        "request_id", F.array(*map(build_judgment, tools)).alias("readings")
    ).distinct()
    return (
        judgments.select("request_id", F.inline("readings"))
        .withColumn("verdict", verdict)
        .drop("required")
    )


def compare_tool_usage(
    raw_traces: DataFrame, spans: DataFrame, tools: Collection[str] = TOOL_CATALOGUE
) -> DataFrame:
    """Count correct, incorrect, failed and missing calls per fully judged trace and required or called tool."""
    judged_traces = _get_required_tools(raw_traces, tools).dropna().distinct()
    requirements = judged_traces.select(
        "trace_id",
        F.explode("required").alias("tool_name"),
        F.lit(True).alias("needed"),
    )
    calls = skew_safe_join(get_call_outcomes(spans), judged_traces, "trace_id").drop(
        "required"
    )
    usage = (
        requirements.unionByName(calls, allowMissingColumns=True)
        .groupBy("trace_id", "tool_name")
        .agg(
            (F.count("needed") > 0).alias("required"),
            F.count("span_no").cast("int").alias("n_calls"),
            F.min_by("failed", "span_no").alias("first_failed"),
        )
    )
    correct = F.col("required") & (F.col("n_calls") > 0)
    counts = {
        "n_correct": correct.cast("int"),
        "n_incorrect": F.col("n_calls") - correct.cast("int"),
        "n_failed": (correct & F.col("first_failed")).cast("int"),
        "n_missing": (F.col("required") & ~correct).cast("int"),
    }
    return usage.withColumns(counts).drop("first_failed")


def compute_usage_verdicts(
    raw_traces: DataFrame, spans: DataFrame, tools: Collection[str] = TOOL_CATALOGUE
) -> DataFrame:
    """Return ``trace_id, mistakes, passed, rationale`` per trace. Results are null unless all tools were judged.

    Traces and calls are unioned into a single aggregation with fixed-size state per trace. This also supports
    two streaming inputs, regardless of the delay between a trace and its spans.
    """
    first_call_failed = {
        tool: F.min_by("failed", F.when(F.col("tool_name") == tool, F.col("span_no")))
        for tool in tools
    }
    required_tools = F.max("required")
    # Count every call as a mistake, then adjust for each required tool: -1 if its first call succeeded,
    # 0 if that call failed, and +1 if it was never called.
    adjustments = [
        F.when(
            F.array_contains(required_tools, tool),
            F.coalesce(failed.cast("int") - 1, F.lit(1)),
        ).otherwise(0)
        for tool, failed in first_call_failed.items()
    ]
    mistakes = F.when(
        required_tools.isNotNull(), sum(adjustments, F.count("span_no"))
    ).cast("int")
    passed = F.col("mistakes") == 0
    return (
        _get_required_tools(raw_traces, tools)
        .unionByName(get_call_outcomes(spans), allowMissingColumns=True)
        .groupBy("trace_id")
        .agg(
            mistakes.alias("mistakes"),
            F.bool_or(F.isnull("span_no")).alias("has_trace"),
        )
        .filter("has_trace")
        .select("trace_id", "mistakes", passed.alias("passed"))
        .withColumn(
            "rationale",
            F.when(passed, PASSED_RATIONALE).when(~passed, FAILED_RATIONALE),
        )
    )


def count_tool_usage(calls: Column, required_tools: Column) -> Column:
    """Return a map of correct, incorrect, failed and missing counts, given an agent's calls and required tool names."""
    tool_names = F.transform(
        calls,
        lambda call: F.when(call["is_retrieval"], ANY_RETRIEVER).otherwise(
            call["name"]
        ),
    )
    correct_tools = F.array_intersect(required_tools, tool_names)
    failed_tools = F.filter(
        correct_tools,
        lambda tool: F.get(calls, F.array_position(tool_names, tool).cast("int") - 1)[
            "failed"
        ],
    )
    counts = {
        "n_correct": F.size(correct_tools),
        "n_incorrect": F.size(calls) - F.size(correct_tools),
        "n_failed": F.size(failed_tools),
        "n_missing": F.size(required_tools) - F.size(correct_tools),
    }
    return F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values()))


def compute_daily_failure_rates(spans: DataFrame) -> DataFrame:
    """Compute call count, failure count and failure rate per tool and UTC day. Supports streaming."""
    return (
        get_call_outcomes(spans, "started_at")
        .groupBy(utc_date(F.col("started_at")).alias("call_date"), "tool_name")
        .agg(F.count("*").alias("n_calls"), F.count_if("failed").alias("n_failed"))
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_calls"))
    )


def _label(reply: Column) -> Column:
    return parse_judge_label(reply, "required", "not_required")


def _get_judge_replies(tool: str) -> Column:
    return get_assessments_by_name(f"{tool}_requirement_judge")


def _get_required_tools(raw_traces: DataFrame, tools: Collection[str]) -> DataFrame:
    """Return ``trace_id`` and the ``required`` tool names per row. The array is null if any tool lacks a label."""
    tool_arrays = [
        F.slice(F.lit([tool]), 1, is_tool_required(tool).cast("int")) for tool in tools
    ]
    return raw_traces.select(
        F.col("request_id").alias("trace_id"), F.concat(*tool_arrays).alias("required")
    )
