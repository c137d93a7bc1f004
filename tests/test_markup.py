import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ragloom.functions import markup
from tests import brute_force

HTML_FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        '<DIV Class="main">',
        "<div class='main wide'>",
        "<h1>",
        "</H1>",
        '<h1 id="a">',
        "<h10>",
    ),
    *(
        "<p>",
        "<br>",
        '<img alt="a > <h1>">',
        "<!-- <h1></div> -->",
        "<script>'</div><h1>'</script>",
    ),
    *(
        "<style>p > b {}</style>",
        "one",
        " two\t",
        "\n",
        "\xa0",
        "&amp;lt;",
        "&nbsp;",
        "&#x2192;",
        "größe",
    ),
]
pages = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<div class=main>a<div>b</div><p>c</div>d",
            "<div class=main>a<div>b</div><p>c</div>",
        ),
        ("<DIV\n CLASS = 'main'>a</Div >b", "<DIV\n CLASS = 'main'>a</Div >"),
        ('<div class="main">never closed \xa0\n', '<div class="main">never closed'),
        (
            '</div><div title="</div>" class="main">&amp;</div>',
            '<div title="</div>" class="main">&amp;</div>',
        ),
        ("<p it's><div class=main>a</div><p it's>", "<div class=main>a</div>"),
        (
            '<div data-class="main"><div title=\'class="main"\'><divide class="main"><div class="Main">',
            None,
        ),
        ('<!-- never closed <div class="main">a</div>', None),
        ('<script>never closed <div class="main">a</div>', None),
        ('<div class="main"', None),
        ("", None),
    ],
)
def test_first_element(page, expected):
    assert markup.first_element(page, "div", "main") == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a<h1>b <i>c</i></h1>d", [(False, "a"), (True, "b\nc"), (False, "d")]),
        ("<h1>a<h1>b", [(True, "a"), (True, "b")]),
        ("<!DOCTYPE html>a<!-- x -->b<?php ?>", [(False, "a\nb")]),
        ("1 < 2 and x<y", [(False, "1 < 2 and x<y")]),
        ("&amp;lt;h1&gt;&nbsp;&lt;h1&gt;", [(False, "&lt;h1> <h1>")]),
        ("a\x1cb\u2003c", [(False, "a\x1cb c")]),
        ("<h1> </h1><p>\n</p>", []),
    ],
)
def test_sections(page, expected):
    assert markup.sections(page) == expected


@given(pages)
@settings(max_examples=300, deadline=None)
def test_matches_reference_html_parser(page):
    assert markup.first_element(page, "div", "main") == brute_force.element(
        page, "div", "main"
    )
    assert markup.sections(page) == [
        (is_heading, "\n".join(lines))
        for is_heading, lines in brute_force.sections(page)
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "<a ",
        "<script ",
        "<style>",
        "<!--",
        "<!",
        '<a b="',
        "<a b= ",
        "<script></script ",
    ],
)
def test_malformed_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    markup.sections(unit * 100_000)
    assert time.process_time() - start_time < 5
