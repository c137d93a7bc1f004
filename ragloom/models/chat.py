"""Call a user-supplied language model for each row of a DataFrame.

Spark may re-execute a task, so the model can be called more than once per row. Jobs persist the responses before
reusing them.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.guarded import attempt, safe_apply_batches
from ragloom.identity import fingerprint_function, fingerprint_settings
from ragloom.validation import require_at_least


@dataclass(frozen=True)
class ChatRequest:
    """A single model request: messages with ``role`` and ``content``, retrieved passages, and available tools."""

    messages: Sequence[Mapping[str, Any]]
    context: Sequence[str]
    tools: Sequence[Mapping[str, Any]]
    max_tokens: int
    temperature: float


@dataclass(frozen=True)
class ToolCall:
    """A model's request to invoke one of the available tools."""

    name: str
    arguments: Mapping[str, Any]


@dataclass(frozen=True)
class ChatModel:
    """A picklable ``complete`` function and its settings. Each task makes up to ``threads`` concurrent calls.

    ``complete`` returns the response text or None. When tools are available, it may return tool calls instead.
    Stored responses are keyed by the model's ``name`` and settings. The function's fingerprint replaces a missing name.
    """

    complete: Callable[[ChatRequest], str | list[ToolCall] | None]
    max_tokens: int = 512
    temperature: float = 0.01
    threads: int = 1
    name: str | None = None

    def __post_init__(self) -> None:
        require_at_least(1, max_tokens=self.max_tokens, threads=self.threads)

    @cached_property
    def identity(self) -> str:
        """The fingerprint that identifies this model in the keys of stored responses."""
        return fingerprint_settings(
            self.name or fingerprint_function(self.complete),
            self.max_tokens,
            self.temperature,
        )

    def reply(self, messages: Column, context: Column | None = None) -> Column:
        """Call the model for each row and return ``struct(result, error)``. Null ``messages`` skip the call."""
        passages = F.array().cast("array<string>") if context is None else context
        request = F.when(
            messages.isNotNull(),
            F.struct(messages.alias("messages"), passages.alias("context")),
        )
        return safe_apply_batches(
            partial(attempt_all, self._text_reply, threads=self.threads),
            request,
            "string",
        )

    def ask(
        self,
        messages: Sequence[Mapping],
        context: Sequence[str] = (),
        tools: Sequence[Mapping] = (),
    ) -> Any:
        """Call the model once in the current process."""
        return self.complete(
            ChatRequest(messages, context, tools, self.max_tokens, self.temperature)
        )

    def _text_reply(self, request: dict) -> str | None:
        return require_text(self.ask(**request))


def attempt_all(
    call: Callable[[Any], Any], requests: list, threads: int
) -> list[tuple]:
    """Apply ``call`` to each request and return ``(result, error)`` tuples in input order."""
    if threads == 1:
        return [attempt(call, request) for request in requests]
    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(partial(attempt, call), requests))


def require_text(response: Any) -> str | None:
    """Raise for a reply that no string column can hold, so that it fails its row and not the whole task."""
    if response is not None and not isinstance(response, str):
        raise TypeError(
            f"the model replied with {type(response).__name__}, not with text"
        )
    return response and response.encode().decode()
