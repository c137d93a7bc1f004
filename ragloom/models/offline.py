"""Deterministic language model stubs that let every job run offline. Their output does not reflect model quality."""

import hashlib
from collections.abc import Collection

from ragloom.functions.tokenizing import split_tokens
from ragloom.models.chat import ChatModel, ChatRequest, ToolCall
from ragloom.models.embedding import HashingEmbedder
from ragloom.models.prompts import (
    QUESTION_HEADING,
    SUMMARIZE_PROMPT,
    TOOL_HEADING,
    TRANSLATE_PROMPT,
)

# For each tool, the keyword in a question that makes the stub judge mark it as required.
_TOOL_KEYWORDS = {
    "execute_python_code": "calculate",
    "summarize": "summarize",
    "translate": "translate",
    "vector_search_retriever": "docs",
}
# Fixed tool arguments used by the stub agent. All other parameters receive the latest result.
_DEFAULT_ARGUMENTS = {"max_words": 30, "language": "fr"}


def first_passage(request: ChatRequest) -> str | None:
    """Return the top retrieved passage, or None if there is no context."""
    return request.context[0] if request.context else None


def question_and_first_passage(request: ChatRequest) -> str | None:
    """Return the question followed by the top retrieved passage, or None if there is no context."""
    return (
        f"{_last_message_text(request)} {request.context[0]}"
        if request.context
        else None
    )


def opening_words(request: ChatRequest) -> str:
    """Return the first ``max_tokens`` words of the last message."""
    return " ".join(split_tokens(_last_message_text(request))[: request.max_tokens])


def mirrored_words(request: ChatRequest) -> str:
    """Reverse each word of the last message, as a fake translation that round-trips when applied twice."""
    return " ".join(word[::-1] for word in split_tokens(_last_message_text(request)))


def acknowledgement(request: ChatRequest) -> str:
    """Return a response that echoes the question."""
    return f"You asked: {_last_message_text(request)}"


def signed_digest(stage: str, request: ChatRequest) -> str:
    """Return the stage name and a digest of all message contents, which identifies the input the stage received."""
    contents = "\n".join(message["content"] for message in request.messages)
    return (
        f"{stage}:{hashlib.md5(contents.encode(), usedforsecurity=False).hexdigest()}"
    )


def keyword_requirement(request: ChatRequest, always: Collection[str] = ()) -> str:
    """Mark a tool as required if the question contains its keyword or the tool is listed in ``always``."""
    preamble, _, question = _last_message_text(request).partition(QUESTION_HEADING)
    tool = preamble.partition(TOOL_HEADING)[2].partition("\n")[0]
    is_required = tool in always or _TOOL_KEYWORDS.get(tool, tool) in question.lower()
    return "[[required]]" if is_required else "[[not_required]]"


def instructed_reply(request: ChatRequest) -> str:
    """Truncate the text for a summary prompt, reverse its word order for a translation prompt, or else hash it."""
    text = _last_message_text(request)
    instruction = "".join(message["content"] for message in request.messages[:-1])
    if (
        max_words := _extract_template_value(SUMMARIZE_PROMPT, instruction)
    ) is not None:
        return " ".join(split_tokens(text)[: int(max_words)])
    if (language := _extract_template_value(TRANSLATE_PROMPT, instruction)) is not None:
        return f"{language}: {' '.join(reversed(split_tokens(text)))}"
    return hashlib.md5(text.encode(), usedforsecurity=False).hexdigest()


def keyword_agent(request: ChatRequest) -> str | list[ToolCall]:
    """Call the first tool, then each tool whose keyword appears in the question, passing each the latest result.

    A tool with no configured keyword uses the last underscore-separated segment of its name.
    """
    question = next(
        message["content"] for message in request.messages if message["role"] == "user"
    )
    latest = next(
        (
            message["content"]
            for message in reversed(request.messages)
            if message["content"]
        ),
        question,
    )
    called_tools = {
        call["name"]
        for message in request.messages
        for call in message.get("tool_calls") or ()
    }
    for index, tool in enumerate(request.tools):
        keyword = _TOOL_KEYWORDS.get(tool["name"], tool["name"].rpartition("_")[2])
        if tool["name"] not in called_tools and (
            index == 0 or keyword in question.lower()
        ):
            return [
                ToolCall(
                    tool["name"],
                    {
                        name: _DEFAULT_ARGUMENTS.get(name, latest)
                        for name in tool["parameters"]
                    },
                )
            ]
    return latest


def _extract_template_value(template: str, text: str) -> str | None:
    prefix, suffix = template.split("{}")
    return (
        text[len(prefix) : -len(suffix)]
        if text.startswith(prefix) and text.endswith(suffix)
        else None
    )


def _last_message_text(request: ChatRequest) -> str:
    return request.messages[-1]["content"]


# Preconfigured stubs for a retrieval agent that can be referenced by name from the CLI.
EMBEDDER = HashingEmbedder(dimensions=256)
EXTRACTIVE_MODEL = ChatModel(question_and_first_passage)
