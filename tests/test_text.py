from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from ragloom.functions import dates, text
from ragloom.functions.tokenizing import split_tokens
from tests.support import at


def apply_column_function(frame, function, values, data_type="string"):
    return [
        row[0]
        for row in frame(f"value {data_type}", zip(values))
        .select(function(F.col("value")))
        .collect()
    ]


def test_spark_and_python_split_on_same_whitespace(frame):
    values = [f"a{chr(code_point)}b" for code_point in range(1, 0x3100)]
    counts = apply_column_function(frame, text.token_count, values)
    assert counts == [len(split_tokens(value)) for value in values]
    assert (
        "".join(value[1] for value, count in zip(values, counts) if count == 2)
        == text.WHITE_SPACE
    )


def test_strip_and_is_blank_handle_unicode_whitespace(frame):
    values = ["\xa0\t a \u3000b\u2003\r\n", text.WHITE_SPACE, "", None, "\u200b"]
    assert apply_column_function(frame, text.strip, values) == [
        "a \u3000b",
        "",
        "",
        None,
        "\u200b",
    ]
    assert apply_column_function(frame, text.is_blank, values) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_words_returns_distinct_lowercase_tokens(frame):
    values = ["Rate_limit, RATE-2 größe 検索!", "cafe\u0301 caf\xe9", "…", None]
    expected = [["rate", "limit", "2", "größe", "検索"], ["cafe", "caf\xe9"], [], []]
    assert apply_column_function(frame, text.words, values) == expected


def test_matches_term_handles_wildcards_case_and_special_characters(spark):
    cases = [
        ("", "anything", True),
        ("A_C", "xabcx", True),
        ("a_c", "a\nc", True),
        ("a_c", "a\U0001f642c", True),
        ("a_c", "ac", False),
        ("a%b%a", "b a\nb\na", True),
        ("a%b%a", "b a b", False),
        ("start.", "starts", False),
        ("CAFÉ", "un café", True),
        ("C:\\work", "in c:\\WORK", True),
        ("') OR 1=1 -- [\\E", "x", False),
        ("it's (a) $5 #1 & ~", "IT'S (A) $5 #1 & ~", True),
        ("a%" * 30 + "b", "a" * 5000, False),
    ]
    matches_df = spark.range(1).select(
        F.array(*[text.matches_term(F.lit(value), term) for term, value, _ in cases])
    )
    assert matches_df.first()[0] == [expected for *_, expected in cases]


def test_parse_judge_label_uses_first_label(frame):
    replies = [
        "x [[yes]] [[not_yes]]",
        "[[not_yes]] [[yes]]",
        "[[Yes]] [yes]",
        "",
        None,
    ]
    labels = apply_column_function(
        frame, lambda reply: text.parse_judge_label(reply, "yes", "not_yes"), replies
    )
    assert labels == [True, False, None, None, None]


def test_extracts_host_from_url(frame):
    urls = [
        "https://Docs.example:8/a/b",
        "x://only",
        "no/scheme",
        "a/b?next=http://c/d",
    ]
    assert apply_column_function(frame, text.host_of, urls) == [
        "Docs.example:8",
        "only",
        "",
        "c",
    ]


def test_date_functions_use_utc(frame):
    timestamps = [
        at(1, 23, 59),
        at(2, 1, 59),
        at(2, 2),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    march = [date(2025, 3, day) for day in (1, 2, 3)]
    assert apply_column_function(frame, dates.utc_date, timestamps, "timestamp") == [
        march[0],
        march[1],
        march[1],
        date(1969, 12, 31),
    ]
    next_runs = apply_column_function(
        frame, lambda ts: dates.next_run_date(ts, 2), timestamps, "timestamp"
    )
    assert next_runs == [march[1], march[1], march[2], date(1970, 1, 1)]
