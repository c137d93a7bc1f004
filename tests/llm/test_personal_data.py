"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re

from ragloom.llm.identifiers import IDENTIFIER_KINDS
from ragloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    mask_personal_data,
)
from tests.support import get_executed_plan, collect_sorted_tuples


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def plain_spans(text):
    """Return the expected PII spans, using a reference regex and a validator for each identifier kind."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))


def collect_new_matches(result_df):
    rows = collect_sorted_tuples(result_df, "text", "spans")
    return sorted(
        (kind, text[start:end])
        for text, spans in rows
        for kind, start, end, is_new in spans
        if is_new
    )


def test_regex_spans_match_reference_without_python_udfs(docs, cluttered):
    fragments = [*"0123456789.. --+@_()aé😀\n", "256", "000"]
    fragments += ["4111 1111 1111 1111", "10.0.0.1", "a@b.cc", "+1 (202) 555-0101"]
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.cc_d@e.ff",
        "1.2.3.4.5.6.7.8",
        "1.2.3.4@5.6",
        "999.1.2.3.4",
        "+30569309025904",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)
    ]
    result_df = find_personal_data(cluttered(docs(texts), "spans", "found")).select(
        "doc_id", "spans"
    )
    actual = [
        [span[:3] for span in spans if not span[3]]
        for _, spans in collect_sorted_tuples(result_df)
    ]
    assert actual == list(map(plain_spans, texts))
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_long_repetitive_input_does_not_hang_or_overflow_stack(docs):
    repetitive_texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "1." * 200_000 + "x",
        "x@y" + ".z" * 200_000,
    ]
    masked_rows = collect_sorted_tuples(
        mask_personal_data(docs([*repetitive_texts, "é a@b.cc " * 50_000]))
    )
    assert [text for _, text in masked_rows] == [
        *repetitive_texts[:3],
        "[IP]." * 50_000 + "x",
        "[EMAIL]",
        "é [EMAIL] " * 50_000,
    ]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(docs):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [f"Please call me on +1 202 555 02{n:02}" for n in range(60)] + [
        f"So CALL me on {n}" for n in local_numbers
    ]
    texts += [
        f"my desk line: {number}" for number in [*local_numbers, "(020) 7946 0958"]
    ]
    texts += [
        "call me on Monday",
        "call me on 4111 1111 1111 1112",
        "order number 555-0100",
    ]
    first_pass_matches = sorted(("phone", number) for number in local_numbers)
    assert (
        collect_new_matches(
            find_personal_data(docs(texts), BootstrapConfig(iterations=1))
        )
        == first_pass_matches
    )
    assert collect_new_matches(find_personal_data(docs(texts))) == sorted(
        [*first_pass_matches, *first_pass_matches, ("phone", "(020) 7946 0958")]
    )


def test_every_valid_match_seeds_bootstrapping(docs):
    short_ip_texts = [f"the gateway 10.0.0.{n}" for n in range(4)] + [
        "the gateway fe80::1"
    ]
    embedded_ip_texts = [f"connect to 192.168.100.{n} 443" for n in range(4)] + [
        "connect to fe80::2"
    ]
    new_matches = collect_new_matches(
        find_personal_data(docs([*short_ip_texts, *embedded_ip_texts]))
    )
    assert new_matches == [("ip", "fe80::1"), ("ip", "fe80::2")]


def test_learned_patterns_exclude_adjacent_identifiers(docs):
    texts = [f"u{n}@example.org 10.0.0.{n} ann@example.org" for n in range(9)] + [
        "example.org ISO-9001 ann@"
    ]
    assert collect_new_matches(find_personal_data(docs(texts))) == []


def test_no_pattern_is_learned_from_duplicates_or_ambiguous_contexts(docs):
    duplicate_texts = ["write to ann@example.org"] * 50 + ["write to root@localhost"]
    ambiguous_texts = [
        f"see the {value}"
        for n in range(9)
        for value in (f"10.0.0.{n}", f"u{n}@example.org", f"ISO-900{n}")
    ]
    assert (
        collect_new_matches(
            find_personal_data(docs([*duplicate_texts, *ambiguous_texts]))
        )
        == []
    )


def test_masking_preserves_rows_and_schema(docs, cluttered):
    rows = [
        (1, "😀 a@b.cc\ufeff, 10.0.0.1."),
        (1, "1.2.3.4@5.6 x"),
        *[(2, "a@b.cc")] * 2,
        (3, ""),
        (None, None),
    ]
    docs_df = cluttered(docs(rows), "spans", "rest")
    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == [
        (None, None),
        (1, "[EMAIL] x"),
        (1, "😀 [EMAIL]\ufeff, [IP]."),
        (2, "[EMAIL]"),
        (2, "[EMAIL]"),
        (3, ""),
    ]
    assert collect_sorted_tuples(mask_personal_data(docs([]))) == []
