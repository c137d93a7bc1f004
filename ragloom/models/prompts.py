"""Prompt templates for language models. Row values are concatenated and never used as format strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.payloads import message

TOOL_HEADING = "\n\nTool: "
QUESTION_HEADING = "\n\nQuestion: "
SUMMARIZE_PROMPT = (
    "Summarize the user's text in at most {} words. Reply with the summary only."
)
TRANSLATE_PROMPT = "Translate the user's text into {}. Reply with the translation only."


def summarize(text: Column, max_words: int) -> Column:
    """Build the messages for a summarization request."""
    return _build_messages(SUMMARIZE_PROMPT.format(max_words), text)


def translate(text: Column, language: str) -> Column:
    """Build the messages for a translation request."""
    return _build_messages(TRANSLATE_PROMPT.format(language), text)


def relevance(query: Column, passage: Column) -> Column:
    """Build messages asking whether a retrieved passage is relevant to a query."""
    instruction = "Does the passage help to answer the query? Reply with [[relevant]] or [[not_relevant]]."
    return _build_messages(
        instruction, F.concat(F.lit("Query: "), query, F.lit("\n\nPassage: "), passage)
    )


def build_groundedness_prompt(answer: Column, context: Column) -> Column:
    """Build messages asking whether an answer is supported by the retrieved context."""
    instruction = "Does the context support all that the answer claims? Reply with [[grounded]] or [[not_grounded]]."
    return _build_messages(
        instruction,
        F.concat(F.lit("Context: "), context, F.lit("\n\nAnswer: "), answer),
    )


def build_tool_requirement_prompt(
    question: Column, tool_name: Column, description: Column
) -> Column:
    """Build a single prompt string asking whether a question requires a tool."""
    instruction = (
        "An assistant is about to answer the question below and may use a tool for it. "
        "Reply with [[required]] if a good answer depends on that tool, and with [[not_required]] if it does not."
    )
    tool = F.concat(tool_name, F.lit("\nWhat it does: "), description)
    return F.concat(
        F.lit(instruction + TOOL_HEADING), tool, F.lit(QUESTION_HEADING), question
    )


def _build_messages(instruction: str, text: Column) -> Column:
    """Build the system and user messages. Null text yields null, so the model call is skipped."""
    return F.when(
        text.isNotNull(),
        F.array(message("system", F.lit(instruction)), message("user", text)),
    )
