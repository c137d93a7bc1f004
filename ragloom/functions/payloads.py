"""Parse the JSON payloads of traces and spans, whose schema varies from row to row.

Each payload is parsed once into a variant, and its fields are extracted in the JVM. Casting a variant array to an
array of structs turns non-object entries into nulls, which the code below relies on to skip them.

Variants do not preserve number formatting or key order, and Spark's parser has size and depth limits.
The few payloads affected by either fall back to a Python parser. All other payloads stay in the JVM.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ragloom.functions import exact_json
from ragloom.functions.exact_json import as_text, field
from ragloom.functions.expressions import let, unpack_struct
from ragloom.functions.text import WHITE_SPACE, strip

# JSON path of the message array for each payload shape, in order of precedence.
REQUEST_SHAPES = {"list": "$", "input": "$.input", "messages": "$.messages"}
RESPONSE_SHAPES = {"list": "$", "output": "$.output"}

_CALL_FIELDS = ("tool_call_id", "name", "status")
# Sentinel for a value that only the Python fallback can serialize losslessly. Unicode reserves it for internal use.
_LOSSY_MARKER = "\ufdd0"
# Payloads smaller than this cannot exceed any of Spark's parser limits.
_SAFE_PARSE_BYTES = 1000
_NOT_JSON = object()


@dataclass(frozen=True)
class PayloadParser:
    """Equivalent Spark and Python implementations of a parser. Both take the raw text and its parsed JSON value."""

    in_jvm: Callable[[Column, Column], Column]
    in_python: Callable[[str, object], object]


def with_parsed_payloads(
    df: DataFrame, **parse_specs: tuple[PayloadParser, str]
) -> DataFrame:
    """Add a parsed column for each ``name=(parser, json_column)`` argument. Supports streaming DataFrames."""
    native_cols = [
        _try_native_parse(parser, F.col(source_col)).alias(f"_{name}")
        for name, (parser, source_col) in parse_specs.items()
    ]
    native_df = df.select("*", unpack_struct(F.struct(*native_cols)))

    def apply_fallback(name: str, parser: PayloadParser, source_col: str) -> Column:
        native_result = F.col(f"_{name}")
        result_type = (
            native_df.schema[f"_{name}"].dataType.toNullable()["reading"].dataType
        )
        fallback_result = _build_fallback_udf(parser, result_type)(
            F.when(native_result["inexact"], F.make_valid_utf8(source_col))
        )
        return (
            F.when(native_result["inexact"], fallback_result)
            .otherwise(native_result["reading"])
            .alias(name)
        )

    result_cols = unpack_struct(
        F.struct(*[apply_fallback(name, *spec) for name, spec in parse_specs.items()])
    )
    return native_df.select("*", result_cols).drop(
        *[f"_{name}" for name in parse_specs]
    )


def message(role: Column | str, content: Column) -> Column:
    """Build a chat message as ``struct(role, content)``."""
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def user_message(question: Column) -> Column:
    """Build a message array with the question as its only user message."""
    return F.array(message("user", question))


def _try_native_parse(parser: PayloadParser, raw: Column) -> Column:
    def parse_payload(payload: Column) -> Column:
        def flag_inexact(parsed: Column) -> Column:
            is_inexact = _may_exceed_parser_limits(raw, payload) | parsed.cast(
                "string"
            ).contains(_LOSSY_MARKER)
            return F.struct(parsed.alias("reading"), is_inexact.alias("inexact"))

        return let(parser.in_jvm(raw, payload), flag_inexact)

    return let(_parse_json_strict(raw), parse_payload)


def _build_fallback_udf(
    parser: PayloadParser, kind: DataType
) -> Callable[[Column], Column]:
    def parse_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        results = [
            parser.in_python(raw, _try_load_json(raw))
            for raw in encoded.dictionary.to_pylist()
        ]
        return pa.array(results, to_arrow_type(kind)).take(encoded.indices)

    return F.arrow_udf(parse_batch, kind)


def _parse_json_strict(text: Column) -> Column:
    """Parse the text into a variant, or return null unless it is exactly one JSON value.

    ``try_parse_json`` ignores trailing content, so "12 monkeys" would parse as 12. To detect this, the text is
    parsed as the first element of an array whose second element must equal the hash of the text.
    """
    checksum = F.hash(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "int") == checksum
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return let(wrapped, unwrap)


def _may_exceed_parser_limits(text: Column, payload: Column) -> Column:
    return (
        payload.isNull()
        & (F.octet_length(text) >= _SAFE_PARSE_BYTES)
        & text.rlike(r'^\s*+[-\[{"0-9]')
    )


def _try_load_json(text: str | None) -> object:
    try:
        return exact_json.loads(text or "")
    except ValueError:
        return _NOT_JSON


def _variant_string_or_null(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_text(value: Column) -> Column:
    """Cast a variant to a string, or return ``_LOSSY_MARKER`` if that may be lossy. Zero may have lost its sign."""
    is_lossless_type = F.schema_of_variant(value).isin(
        "STRING", "VOID", "BOOLEAN", "BIGINT"
    )
    return F.when(
        ~is_lossless_type | (value.cast("string") == "0"), _LOSSY_MARKER
    ).otherwise(value.cast("string"))


def _content_text(content: Column) -> Column:
    """Convert message content to text: keep strings, join the text parts of arrays, and render the rest as JSON."""
    parts = F.array_compact(
        F.try_variant_get(content, "$", "array<struct<text:variant>>")
    )
    return F.coalesce(
        F.array_join(F.transform(parts["text"], _variant_to_text), " ", ""),
        _variant_to_text(content),
    )


def _content_text_py(content: object) -> str | None:
    if isinstance(content, list):
        return " ".join(
            as_text(part.get("text")) or ""
            for part in content
            if isinstance(part, dict)
        )
    return as_text(content)


def _match_struct(shape: str, content: Column) -> Column:
    return F.struct(F.lit(shape).alias("shape"), content.alias("content"))


def _find_first_entry(
    payload: Column, shapes: dict[str, str], name: str, value: str
) -> Column:
    """Return ``struct(shape, content)`` for the first entry whose ``name`` field equals ``value``, or null."""

    def find_at_path(shape: str, path: str) -> Column:
        entries = F.try_variant_get(
            payload, path, f"array<struct<{name}:string,content:variant>>"
        )
        matches = F.filter(entries, lambda entry: entry[name] == value)
        return F.get(
            F.transform(matches, lambda entry: _match_struct(shape, entry.content)), 0
        )

    return F.coalesce(*[find_at_path(shape, path) for shape, path in shapes.items()])


def _list_entries_py(
    payload: object, shapes: dict[str, str]
) -> list[tuple[str, object]]:
    entries_by_shape = {
        shape: field(payload, *path.split(".")[1:]) for shape, path in shapes.items()
    }
    return [
        (shape, entry)
        for shape, entries in entries_by_shape.items()
        if isinstance(entries, list)
        for entry in entries
    ]


def _build_parse_result(raw: Column, payload: Column, matched_entry: Column) -> Column:
    """Return ``struct(shape, text)`` with the matched message's stripped text, else the raw payload (null if empty)."""

    def build_result(shape: Column | str, text: Column) -> Column:
        return F.struct(F.lit(shape).alias("shape"), text.alias("text"))

    def parse_message(entry: Column) -> Column:
        text = let(
            strip(_content_text(entry.content)),
            lambda stripped: F.when(stripped != "", stripped),
        )
        return F.when(entry.isNotNull(), build_result(entry["shape"], text))

    is_empty = raw.isNull() | (raw == "") | F.is_variant_null(payload)
    shape = F.when(is_empty, "none").when(payload.isNull(), "text").otherwise("unknown")
    return F.coalesce(
        let(matched_entry, parse_message), build_result(shape, F.when(~is_empty, raw))
    )


def _build_parse_result_py(
    raw: str, payload: object, matches: list[tuple[str, object]]
) -> tuple[str, str | None]:
    for shape, entry in matches:
        return (
            shape,
            (_content_text_py(field(entry, "content")) or "").strip(WHITE_SPACE)
            or None,
        )
    return (
        ("none", None)
        if payload is None
        else ("text" if payload is _NOT_JSON else "unknown", raw)
    )


def _extract_question(raw: Column, payload: Column) -> Column:
    return _build_parse_result(
        raw, payload, _find_first_entry(payload, REQUEST_SHAPES, "role", "user")
    )


def _extract_question_py(raw: str, payload: object) -> tuple:
    user_entries = [
        entry
        for entry in _list_entries_py(payload, REQUEST_SHAPES)
        if field(entry[1], "role") == "user"
    ]
    return _build_parse_result_py(raw, payload, user_entries)


def _extract_answer(raw: Column, payload: Column) -> Column:
    has_choices = F.try_variant_get(payload, "$.choices[0]", "variant").isNotNull()
    choice_content = F.try_variant_get(
        payload, "$.choices[0].message.content", "variant"
    )
    message_item = _find_first_entry(payload, RESPONSE_SHAPES, "type", "message")
    return _build_parse_result(
        raw,
        payload,
        F.coalesce(
            message_item, F.when(has_choices, _match_struct("choices", choice_content))
        ),
    )


def _extract_answer_py(raw: str, payload: object) -> tuple:
    message_items = [
        entry
        for entry in _list_entries_py(payload, RESPONSE_SHAPES)
        if field(entry[1], "type") == "message"
    ]
    choices = [
        (shape, field(choice, "message"))
        for shape, choice in _list_entries_py(payload, {"choices": "$.choices"})
    ]
    return _build_parse_result_py(raw, payload, message_items + choices)


def _extract_messages(raw: Column, payload: Column) -> Column:
    def get_messages_at(path: str) -> Column:
        entries = F.try_variant_get(
            payload, path, "array<struct<role:variant,content:variant>>"
        )
        entries_with_role = F.filter(
            entries, lambda entry: _variant_string_or_null(entry.role).isNotNull()
        )
        return let(
            entries_with_role, lambda matches: F.when(F.size(matches) > 0, matches)
        )

    entries = F.coalesce(*map(get_messages_at, REQUEST_SHAPES.values()))
    messages = F.transform(
        entries,
        lambda entry: message(entry.role.cast("string"), _content_text(entry.content)),
    )
    return F.when(payload.isNull() & (raw != ""), user_message(raw)).otherwise(messages)


def _extract_messages_py(raw: str, payload: object) -> list | None:
    if payload is _NOT_JSON:
        return [("user", raw)]
    entries_with_role = [
        entry
        for entry in _list_entries_py(payload, REQUEST_SHAPES)
        if isinstance(field(entry[1], "role"), str)
    ]
    first_shape_entries = [
        entry for shape, entry in entries_with_role if shape == entries_with_role[0][0]
    ]
    return [
        (as_text(entry["role"]), _content_text_py(entry.get("content")))
        for entry in first_shape_entries
    ] or None


def _extract_query(raw: Column, payload: Column) -> Column:
    return let(
        F.try_variant_get(payload, "$.query", "variant"), _variant_string_or_null
    )


def _extract_query_py(raw: str, payload: object) -> str | None:
    query = field(payload, "query")
    return as_text(query) if isinstance(query, str) else None


def _extract_results(raw: Column, payload: Column) -> Column:
    def stringify_fields(result: Column) -> Column:
        return F.when(
            result.isNotNull(),
            F.struct(
                *[
                    _variant_to_text(result[name]).alias(name)
                    for name in ("content", "url")
                ]
            ),
        )

    return F.transform(
        F.try_variant_get(
            payload, "$.results", "array<struct<content:variant,url:variant>>"
        ),
        stringify_fields,
    )


def _extract_results_py(raw: str, payload: object) -> list | None:
    def stringify_fields(result: object) -> tuple | None:
        return (
            (as_text(result.get("content")), as_text(result.get("url")))
            if isinstance(result, dict)
            else None
        )

    results = field(payload, "results")
    return list(map(stringify_fields, results)) if isinstance(results, list) else None


def _extract_tool_output(raw: Column, payload: Column) -> Column:
    def get_field_text(value: Column, name: str) -> Column:
        return let(F.try_variant_get(value, f"$.{name}", "variant"), _variant_to_text)

    def parse_response(content: Column) -> Column:
        def extract_value(parsed_content: Column) -> Column:
            needs_fallback = (content == _LOSSY_MARKER) | _may_exceed_parser_limits(
                content, parsed_content
            )
            return F.when(needs_fallback, _LOSSY_MARKER).otherwise(
                get_field_text(parsed_content, "value")
            )

        return let(_parse_json_strict(content), extract_value)

    fields = [get_field_text(payload, name).alias(name) for name in _CALL_FIELDS]
    return F.struct(
        *fields,
        let(get_field_text(payload, "content"), parse_response).alias("response"),
    )


def _extract_tool_output_py(raw: str, payload: object) -> tuple:
    parsed_content = _try_load_json(as_text(field(payload, "content")))
    return *(as_text(field(payload, name)) for name in _CALL_FIELDS), as_text(
        field(parsed_content, "value")
    )


# Extracts ``struct(shape, text)`` from the first user message in a request.
QUESTION = PayloadParser(_extract_question, _extract_question_py)
# Extracts ``struct(shape, text)`` from the first message item in a response, falling back to its first choice.
ANSWER = PayloadParser(_extract_answer, _extract_answer_py)
# Extracts a request's messages as ``array<struct<role, content>>``. Plain text becomes a single user message.
MESSAGES = PayloadParser(_extract_messages, _extract_messages_py)
# Extract a retriever's input query and its ``array<struct<content, url>>`` results, respectively.
QUERY = PayloadParser(_extract_query, _extract_query_py)
RESULTS = PayloadParser(_extract_results, _extract_results_py)
# Extracts ``struct(tool_call_id, name, status, response)``; the response is the ``value`` field of the JSON content.
TOOL_OUTPUT = PayloadParser(_extract_tool_output, _extract_tool_output_py)
