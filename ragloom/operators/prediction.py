"""Batch inference with chat models. A failed call yields a null result and an ``error`` instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.payloads import message, user_message
from ragloom.functions.text import truncate_tokens, is_blank
from ragloom.models import prompts
from ragloom.models.chat import ChatModel
from ragloom.operators.joins import prevent_broadcast
from ragloom.validation import require_at_least, require_non_blank

_HIT_ARRAY_COLUMNS = {"id": "chunk_ids", "content": "passages", "url": "urls"}


def with_context(questions: DataFrame, hits: DataFrame, join_key: str) -> DataFrame:
    """Add each question's top-k ``hits`` in rank order as ``chunk_ids``, plus ``passages`` and ``urls`` if available."""
    column_mapping = {
        column: name
        for column, name in _HIT_ARRAY_COLUMNS.items()
        if column in hits.columns
    }
    ranked_hits = F.sort_array(F.collect_list(F.struct("rank", *column_mapping))).alias(
        "ranked"
    )
    joined = questions.join(
        prevent_broadcast(hits.groupBy(join_key).agg(ranked_hits)), join_key, "left"
    )
    array_columns = {
        name: F.coalesce(F.col("ranked")[column], F.array())
        for column, name in column_mapping.items()
    }
    return joined.withColumns(array_columns).drop("ranked")


def answer(
    questions: DataFrame,
    model: ChatModel,
    *,
    question: str = "question",
    passages: str | None = None
) -> DataFrame:
    """Add an ``answer`` for each non-null question, sent as a single user message with its ``passages``, if any."""
    messages = F.when(F.isnotnull(question), user_message(F.col(question)))
    return _with_reply(
        questions,
        model.reply(messages, F.col(passages) if passages else None),
        "answer",
    )


def summarize(
    rows: DataFrame, model: ChatModel, *, max_words: int, text: str = "content"
) -> DataFrame:
    """Add a ``summary`` of each non-blank text, truncated to ``max_words``."""
    require_at_least(1, max_words=max_words)
    summarized = _with_reply(
        rows, model.reply(prompts.summarize(_null_if_blank(text), max_words)), "summary"
    )
    return summarized.withColumn(
        "summary", truncate_tokens(F.col("summary"), max_words)
    )


def translate(
    rows: DataFrame, model: ChatModel, *, language: str, text: str = "content"
) -> DataFrame:
    """Add a ``translation`` of each non-blank text."""
    require_non_blank(language=language)
    return _with_reply(
        rows,
        model.reply(prompts.translate(_null_if_blank(text), language)),
        "translation",
    )


def run_stages(questions: DataFrame, stages: Mapping[str, ChatModel]) -> DataFrame:
    """Run a fixed chain of models and return ``question, message_no, stage, role, content, error``.

    Each stage receives all previous messages and appends one. After a failed call, the remaining stages are skipped
    and propagate its error. The whole chain runs in one pass without a shuffle.
    """

    def build_entry(stage: str, role: str, content: Column, error: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            message(role, content).alias("message"),
            error.alias("error"),
        )

    input_entry = build_entry(
        "input", "user", F.col("question"), F.lit(None).cast("string")
    )
    conversations = questions.select("question", F.array(input_entry).alias("entries"))
    for stage, model in stages.items():
        previous_error = F.element_at("entries", -1)["error"]
        with_reply = conversations.withColumn(
            "reply",
            model.reply(F.when(previous_error.isNull(), F.col("entries.message"))),
        )
        reply_entry = build_entry(
            stage,
            "assistant",
            F.col("reply.result"),
            F.coalesce(previous_error, "reply.error"),
        )
        conversations = with_reply.select(
            "question", F.concat("entries", F.array(reply_entry)).alias("entries")
        )
    exploded = conversations.select(
        "question", F.posexplode("entries").alias("message_no", "entry")
    )
    return exploded.select(
        "question", "message_no", "entry.stage", "entry.message.*", "entry.error"
    )


def _null_if_blank(text: str) -> Column:
    return F.when(~is_blank(F.col(text)), F.col(text))


def _with_reply(rows: DataFrame, reply: Column, output_col: str) -> DataFrame:
    with_reply = rows.withColumn("_reply", reply)
    return with_reply.withColumns(
        {output_col: F.col("_reply.result"), "error": F.col("_reply.error")}
    ).drop("_reply")
