"""DuckDB text and JSON expression builders shared by the other ``*_sql`` modules."""

_WHITESPACE_CHARS = r"\s\x{0b}\x{85}\p{Z}"


def strip(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def tokenize_sql(text: str) -> str:
    """Build SQL that splits text into a list of whitespace-delimited tokens."""
    return f"regexp_extract_all({text}, '[^{_WHITESPACE_CHARS}]+')"


def words(text: str) -> str:
    """Build SQL that extracts distinct lowercase alphanumeric tokens. Null input yields an empty list."""
    return rf"list_distinct(regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}]+'))"


def parsed(text: str) -> str:
    """Build SQL that parses text as JSON. Invalid JSON yields null."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def entries(document: str, path: str) -> str:
    """Build SQL that extracts the elements of the JSON array at ``path``, or null if there is no array."""
    return f"(CASE WHEN json_type({document}, '{path}') = 'ARRAY' THEN json_extract({document}, '{path}[*]') END)"
