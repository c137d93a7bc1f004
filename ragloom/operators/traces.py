"""Flatten the JSON payloads of a trace store export into questions and answers.

An export may contain duplicate rows. Payloads are parsed before deduplication, so that only the extracted
text is shuffled rather than the raw JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.payloads import ANSWER, MESSAGES, QUESTION, with_parsed_payloads
from ragloom.operators.numbering import number_rows

FLAT_COLUMNS = ["trace_id", "question", "response", "ts"]


def tag(key: str) -> Column:
    """Return the value of a trace's tag, or null if the tag is missing."""
    return F.try_element_at("tags", F.lit(key))


def get_assessments_by_name(name: str) -> Column:
    """Return a trace's assessments with the given name, oldest first, or null if ``assessments`` is null."""
    return F.filter("assessments", lambda assessment: assessment["name"] == name)


def get_latest_tagged_traces(raw_traces: DataFrame, key: str, value: str) -> DataFrame:
    """Return the traces whose tag ``key`` equals ``value``, with a ``position`` starting at 1 for the latest."""
    columns = ["timestamp_ms", "status", "request", "response"]
    tagged_df = (
        raw_traces.filter(tag(key) == value).select("request_id", *columns).distinct()
    )
    numbered_df = number_rows(
        tagged_df, [F.desc("timestamp_ms"), "request_id"], "position", start=1
    )
    return numbered_df.select("request_id", "position", *columns)


def questions(raw_traces: DataFrame) -> DataFrame:
    """Return ``request_id, shape, question``: each trace's first user message and its payload shape."""
    parsed_df = with_parsed_payloads(raw_traces, asked=(QUESTION, "request"))
    return parsed_df.select(
        "request_id", "asked.shape", F.col("asked.text").alias("question")
    ).distinct()


def extract_answers(raw_traces: DataFrame) -> DataFrame:
    """Return ``request_id, shape, answer``: each trace's first output message and its payload shape."""
    parsed_df = with_parsed_payloads(raw_traces, answered=(ANSWER, "response"))
    return parsed_df.select(
        "request_id", "answered.shape", F.col("answered.text").alias("answer")
    ).distinct()


def extract_chat_messages(raw_traces: DataFrame) -> DataFrame:
    """Explode each request into one ``request_id, message_no, role, content`` row per chat message."""
    parsed_df = with_parsed_payloads(raw_traces, messages=(MESSAGES, "request"))
    messages = F.posexplode("messages").alias("message_no", "message")
    return (
        parsed_df.select("request_id", messages)
        .select("request_id", "message_no", "message.*")
        .distinct()
    )


def audit_payloads(raw_traces: DataFrame) -> DataFrame:
    """Count traces by status and payload shapes, including how many have both a question and an answer."""
    traces = _parse_payloads(raw_traces).select(
        "request_id",
        "status",
        F.col("asked.shape").alias("request_shape"),
        F.col("answered.shape").alias("response_shape"),
        F.isnull("asked.text").alias("no_question"),
        F.isnull("answered.text").alias("no_answer"),
    )
    return (
        traces.distinct()
        .groupBy("status", "request_shape", "response_shape")
        .agg(
            F.count("*").alias("n_traces"),
            F.count_if("no_question").alias("n_no_question"),
            F.count_if("no_answer").alias("n_no_answer"),
            F.count_if(~F.col("no_question") & ~F.col("no_answer")).alias("n_kept"),
        )
    )


def flatten(raw_traces: DataFrame) -> DataFrame:
    """Return one row of ``FLAT_COLUMNS`` per trace. Supports streaming DataFrames.

    ``drop_reason`` is set if the question, response or timestamp is missing.
    """
    flattened_df = _parse_payloads(raw_traces).select(
        F.col("request_id").alias("trace_id"),
        F.col("asked.text").alias("question"),
        F.col("answered.text").alias("response"),
        F.timestamp_micros(F.try_multiply("timestamp_ms", F.lit(1000))).alias("ts"),
    )
    drop_reason = (
        F.when(F.isnull("question"), "no_question")
        .when(F.isnull("response"), "no_response")
        .when(F.isnull("ts"), "no_time")
    )
    return flattened_df.dropDuplicates(["trace_id"]).withColumn(
        "drop_reason", drop_reason
    )


def complete(flattened_df: DataFrame) -> DataFrame:
    """Return the valid rows of the ``flatten`` output, ready to load into the trace table."""
    return flattened_df.filter(F.isnull("drop_reason")).select(FLAT_COLUMNS)


def dropped(flattened_df: DataFrame) -> DataFrame:
    """Return ``trace_id, drop_reason`` for the rejected rows of the ``flatten`` output."""
    return flattened_df.filter(F.isnotnull("drop_reason")).select(
        "trace_id", "drop_reason"
    )


def _parse_payloads(raw_traces: DataFrame) -> DataFrame:
    return with_parsed_payloads(
        raw_traces, asked=(QUESTION, "request"), answered=(ANSWER, "response")
    )
