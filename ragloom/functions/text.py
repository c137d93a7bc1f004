"""Text expressions. Whitespace always means the Unicode White_Space property, which includes no-break spaces."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TOKEN_PATTERN = r"(?U)\S+"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(_TOKEN_PATTERN)


def tokenize(text: Column) -> Column:
    """Split the text into whitespace-delimited tokens, preserving order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def token_count(text: Column) -> Column:
    """Count whitespace-delimited tokens. Null input returns null."""
    return F.regexp_count(text, F.lit(_TOKEN_PATTERN))


def truncate_tokens(text: Column, limit: int) -> Column:
    """Truncate the text to at most ``limit`` tokens, joined by single spaces."""
    return F.array_join(F.slice(tokenize(text), 1, limit), " ")


def extract_words(text: Column) -> Column:
    """Extract lowercased alphanumeric words in order, keeping duplicates. Null input returns an empty array."""
    matches = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    return F.transform(matches, lambda word: F.lower(word))


def words(text: Column) -> Column:
    """Return the distinct words in the text. Null input returns an empty array."""
    return F.array_distinct(extract_words(text))


def matches_term(text: Column, term: str) -> Column:
    """Return whether the text contains a search term, ignoring case.

    As in SQL ``LIKE``, ``_`` matches one character and ``%`` matches any sequence. All other characters, including
    quotes and backslashes, match literally. An empty term matches any non-null text.
    """
    patterns = [
        ".".join(map(re.escape, part.split("_"))) for part in term.split("%") if part
    ]
    if not patterns:
        return text.isNotNull()
    # The earliest match of each pattern is always sufficient, so use atomic groups to prevent backtracking.
    return text.rlike("(?isu)^" + "".join(f"(?>.*?{pattern})" for pattern in patterns))


def parse_judge_label(
    response: Column, positive_label: str, negative_label: str
) -> Column:
    """Convert the first ``[[label]]`` in a judge's response to a boolean, or null if neither label is present."""
    label = F.regexp_extract(
        response,
        rf"\[\[({re.escape(positive_label)}|{re.escape(negative_label)})\]\]",
        1,
    )
    return F.nullif(label, F.lit("")) == positive_label


def host_of(url: Column) -> Column:
    """Extract the host between ``://`` and the next slash, preserving case. Empty if the URL has no ``://``."""
    return F.regexp_extract(url, "://([^/]*)", 1)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, used as a comparison key to avoid shuffling the full text."""
    return F.unhex(F.sha2(text, 256))
