"""JSON parsing that preserves number literals and key order, for the few payloads Spark rejects or would normalize."""

import json
import re

# Maximum nesting depth passed to the recursive standard library parser in a single call.
_MAX_PARSE_DEPTH = 200
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


class RawJson(bytes):
    """A JSON fragment that is serialized verbatim, such as a number literal."""


def loads(text: str) -> object:
    """Parse JSON of any size and depth, returning numbers as ``RawJson``. Raises ValueError on invalid input."""
    # Deep subtrees are parsed first and replaced by NaN placeholders. NaN is not JSON, so an extra one means invalid input.
    stack, position, depth = [([], [])], 0, 0
    for match in _STRING_OR_BRACKET.finditer(text):
        depth += match[0] in "[{"
        if match[0] in "[]{}" and depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            is_opening = match[0] in "[{"
            stack[-1][0].append(
                text[
                    position : (
                        position := match.start() if is_opening else match.end()
                    )
                ]
            )
            if is_opening:
                stack.append(([], []))
            else:
                value = _parse_fragments(*stack.pop())
                stack[-1][0].append("NaN")
                stack[-1][1].append(value)
        depth -= match[0] in "]}"
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    return _parse_fragments([*stack[0][0], text[position:]], stack[0][1])


def as_text(value: object) -> str | None:
    """Return strings unquoted, None for null, and other values as compact JSON with original numbers and key order."""
    if value is None or isinstance(value, str):
        return value and _LONE_SURROGATE.sub("?", value)
    fragments, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list | dict):
            is_list, items = isinstance(value, list), []
            for key in value:
                items += (
                    [RawJson(b","), key]
                    if is_list
                    else [RawJson(b","), key, RawJson(b":"), value[key]]
                )
            fragments.append("[" if is_list else "{")
            stack += [RawJson(b"]" if is_list else b"}"), *reversed(items[1:])]
        else:
            fragments.append(
                value.decode()
                if isinstance(value, RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
    return as_text("".join(fragments))


def field(value: object, *keys: str) -> object:
    """Return the value at the given path of nested keys, or None if it is missing."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _parse_fragments(fragments: list[str], nested_values: list) -> object:
    remaining = nested_values[::-1]

    def resolve_placeholder(constant: str) -> object:
        if not remaining:
            raise ValueError(f"{constant} is not JSON")
        return remaining.pop()

    def parse_number(literal: str) -> RawJson:
        return RawJson(literal.encode())

    return json.loads(
        "".join(fragments),
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=resolve_placeholder,
    )
