"""Column expressions that find personal identifiers (PII) in a text, with their offsets in code points.

A span is ``struct(start, rank, end)``, where ``end`` is exclusive and ``rank`` is the index of its kind in
``IDENTIFIER_KINDS``. All patterns run in linear time and without recursion, so no input can stall a task or cause a
stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ragloom.functions.expressions import let

_CONTEXT_CHARS = 64
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class IdentifierFormat:
    """The regex and validation rules for one kind of identifier.

    ``hint`` is a cheap prefilter that passes every text containing a match. ``fits`` checks that a match has the
    right format, and ``checks_out`` validates its value, for example with a checksum.
    """

    pattern: str
    hint: Callable[[Column], Column]
    fits: Callable[[Column], Column] = lambda value: F.lit(True)
    checks_out: Callable[[Column], Column] = lambda value: F.lit(True)


def _strip_separators(value: Column) -> Column:
    return F.translate(value, "+ ().-", "")


def _has_digit(text: Column) -> Column:
    return text.rlike("^[^0-9]*+[0-9]")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.split(F.reverse(_strip_separators(value)), "")
    return (
        F.aggregate(
            F.transform(reversed_digits, to_luhn_value),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


# Each pattern tries a run of its leading characters only from the start of the run or the end of the previous match.
IDENTIFIER_FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
    ),
    "ip": IdentifierFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_digit,
        checks_out=_has_valid_octets,
    ),
    "card": IdentifierFormat(
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _has_digit,
        lambda value: F.length(_strip_separators(value)) <= 19,
        _passes_luhn,
    ),
    "phone": IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        lambda value: F.length(_strip_separators(value)).between(10, 15),
    ),
}
IDENTIFIER_KINDS = tuple(IDENTIFIER_FORMATS)

# Matches possible identifiers of unknown format: name@host, seven or more grouped digits, or an alphanumeric code of
# five or more characters.
_CANDIDATE = (
    r"(?<![\p{L}\p{N}_%+.@-])(?:"
    r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+"
    r"|[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?![\p{L}])"
    r"|(?=[A-Za-z-]*+[0-9])[A-Za-z0-9](?:[:-]{0,2}+[A-Za-z0-9]){4,}+"
    r")"
)


def find_format_matches(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each format that pass its ``fits`` check.

    Each match has ``start, rank, end, value, valid`` and the context ``before`` and ``after`` it.
    """

    def match_format(rank: int, fmt: IdentifierFormat) -> Column:
        def build_match(
            start: Column, end: Column, value: Column, before: Column, after: Column
        ) -> Column:
            valid = F.when(fmt.fits(value), fmt.checks_out(value))
            return _named_struct(
                start=start,
                rank=F.lit(rank),
                end=end,
                value=value,
                valid=valid,
                before=before,
                after=after,
            )

        return F.when(
            fmt.hint(text), _find_regex_matches(text, fmt.pattern, build_match)
        ).otherwise(F.array())

    matches = F.concat(
        *[
            match_format(rank, fmt)
            for rank, fmt in enumerate(IDENTIFIER_FORMATS.values())
        ]
    )
    well_formed_matches = F.filter(matches, lambda match: match["valid"].isNotNull())
    return F.when(may_contain_identifier(text), well_formed_matches).otherwise(
        F.array()
    )


def candidates(text: Column) -> Column:
    """Return all candidate identifiers, each with ``start, end, value`` and the context ``before`` and ``after``."""

    def build_match(
        start: Column, end: Column, value: Column, before: Column, after: Column
    ) -> Column:
        return _named_struct(
            start=start, end=end, value=value, before=before, after=after
        )

    return _find_regex_matches(text, _CANDIDATE, build_match)


def may_contain_identifier(text: Column) -> Column:
    """Check whether a text contains a digit or ``@``, as every match and candidate does."""
    return text.rlike("^[^0-9@]*+[0-9@]")


def valid_spans(matches: Column) -> Column:
    """Return the spans of the format matches that passed validation."""
    valid_matches = F.filter(matches, lambda match: match["valid"])
    return F.transform(
        valid_matches,
        lambda match: _named_struct(
            start=match["start"], rank=match["rank"], end=match["end"]
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. ``spans`` is an array of ``kind, start, end`` sorted by start.

    Overlapping spans are masked once. A text without spans, including a null text, is returned unchanged.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def extract_gap(index: Column, stop: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap_bytes = F.substring(utf32, 4 * start + 1, 4 * (stop - start))
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            overlaps_previous = span["start"] < F.get(max_ends, index - 1)
            return F.when(overlaps_previous, "").otherwise(
                F.concat(
                    extract_gap(index, span["start"]), _mask_placeholder(span["kind"])
                )
            )

        return F.concat(
            F.concat_ws("", F.transform(spans, mask_span)),
            extract_gap(F.size(spans), F.length(text)),
        )

    # UTF-32 is fixed-width, so a range of code points can be sliced without scanning from the start of the text.
    max_ends = _prefix_scan(spans["end"], F.greatest)
    masked_text = let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def _mask_placeholder(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _find_regex_matches(
    text: Column, pattern: str, build_match: Callable[..., Column]
) -> Column:
    """Return ``build_match(start, end, value, before, after)`` for each match. Offsets are prefix sums of lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def get_context(i: Column) -> tuple[Column, Column]:
            return F.right(gaps[i], F.lit(_CONTEXT_CHARS)), F.left(
                gaps[i + 1], F.lit(_CONTEXT_CHARS)
            )

        def build_matches(ends: Column) -> Column:
            return F.transform(
                values,
                lambda v, i: build_match(
                    ends[i] - F.length(v), ends[i], v, *get_context(i)
                ),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(_prefix_scan(segment_lengths, lambda a, b: a + b), build_matches)

    def split_and_locate(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: locate_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_locate)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of non-negative numbers.

    Uses a Hillis-Steele scan, because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[column.alias(name) for name, column in fields.items()])
