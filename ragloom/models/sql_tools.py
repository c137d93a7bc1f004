"""Expose a language model as three tools that SQL queries and agents can call by name."""

from ragloom.functions.tokenizing import split_tokens
from ragloom.functions.tools import Tool
from ragloom.models import prompts
from ragloom.models.chat import ChatModel, require_text


def build_model_tools(model: ChatModel) -> list[Tool]:
    """Build the ``ask_ai``, ``summarize`` and ``translate`` tools.

    A null argument or a text with no words returns null without calling the model. A failed call fails the SQL
    statement because there is no error column; the jobs in ``plans.prediction`` record errors and persist responses.
    Once deployed, ``translate`` shadows Spark's built-in function of the same name in the session.
    """

    def call_model(text: str | None, instruction: str | None = None) -> str | None:
        if not split_tokens(text or ""):
            return None
        system_messages = (
            [{"role": "system", "content": instruction}] if instruction else []
        )
        return require_text(
            model.ask([*system_messages, {"role": "user", "content": text}])
        )

    def ask_ai(text: str) -> str:
        """Answers a question from the model's own knowledge."""
        return call_model(text)

    def summarize(text: str, max_words: int) -> str:
        """Shortens a long text to its main points."""
        if max_words is None or max_words < 1:
            return None
        summary = call_model(text, prompts.SUMMARIZE_PROMPT.format(max_words))
        return summary and " ".join(split_tokens(summary)[:max_words])

    def translate(text: str, language: str) -> str:
        """Puts a text into another language."""
        return (
            None
            if language is None
            else call_model(text, prompts.TRANSLATE_PROMPT.format(language))
        )

    return [Tool.from_function(function) for function in (ask_ai, summarize, translate)]
