"""Tests for URL allow/block rules. All URLs are synthetic."""

import random

import pytest

from ragloom.llm.queries import URL_RULES
from ragloom.llm.url_rules import apply_url_rules
from tests.support import collect_sorted_tuples

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_known_urls_get_expected_rule_and_verdict(frame, cluttered):
    long_host = "a." * 50_000 + "com"
    long_path = "/de/" + "b" * 500_000
    cases = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://com/de/b://org/": ("com", "/de/b://org/", "com/de/", "block"),
        "http://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        f"x://{long_host}{long_path}": (long_host, long_path, "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = cluttered(
        frame(PAGES, enumerate(cases)), "host", "path", "verdict", "digest"
    )
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, frame(RULES, URL_RULES))
    ) == [(n, *case) for n, case in enumerate(cases.values())]


def test_hash_prefix_collisions_do_not_affect_results(frame):
    rng = random.Random(0)

    def generate_host_and_path():
        host_labels = rng.choices("abc", k=rng.randint(1, 4))
        path_chars = rng.choices("xy/", k=rng.randint(0, 5))
        return ".".join(host_labels), "/" + "".join(path_chars)

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [generate_host_and_path() for _ in range(1000)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            (v, h, p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(
            [(len(h + p), len(h), v, h + p) for v, h, p in matching_rules],
            default=("block", None),
        )
        expected.append((page_id, host, path, rule, verdict))
    pages_df = frame(PAGES, enumerate(f"http://{host}{path}" for host, path in pages))
    assert (
        collect_sorted_tuples(
            apply_url_rules(
                pages_df, frame(RULES, rules), default="block", prefix_bytes=1
            )
        )
        == expected
    )


def test_handles_edge_case_rules_and_rows(frame):
    pages_df = frame(
        PAGES, [(1, "x://a.b"), (1, "x://a.b"), (None, "x://c/d"), (2, None)]
    )
    rules = [
        ("allow", "B", None),
        ("block", "b", ""),
        (None, "c", "/"),
        ("block", None, "/"),
        ("block", "", ""),
    ]
    expected = [
        (None, None, "allow"),
        (1, "b", "block"),
        (1, "b", "block"),
        (2, None, "allow"),
    ]
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, frame(RULES, rules)), "page_id", "rule", "verdict"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, frame(RULES, [])), "rule", "verdict"
        )
        == [(None, "allow")] * 4
    )
    assert (
        collect_sorted_tuples(apply_url_rules(frame(PAGES, []), frame(RULES, rules)))
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages_df, frame(RULES, [("deny", "a", "/")]))
