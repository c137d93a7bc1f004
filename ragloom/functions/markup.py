"""Extract elements and visible text from a single, possibly malformed, HTML page."""

import re
from collections.abc import Iterator
from html import unescape

from ragloom.functions.text import WHITE_SPACE
from ragloom.functions.tokenizing import split_tokens

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Matches a comment, an entire script or style element, a tag, or a declaration. Each may be truncated at end of input.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<hidden>script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=hidden)(?=[\s/>])[^>]*>?|\Z)"
    rf"|(?:(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})|[!?][^>]*+)(?:>|(?P<cut>\Z)))",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Python rejects integer strings with thousands of digits. Truncating to eight is safe: that exceeds every code point.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def first_element(page: str, tag: str, css_class: str | None) -> str | None:
    """Return the raw HTML of the first matching element, up to the end of the page if it is never closed.

    Only tags with the same name affect the nesting depth, so other unclosed tags are ignored.
    """
    start, depth = 0, 0
    for match in _iter_markup(page):
        if not _is_tag(match, tag.lower()):
            continue
        if depth:
            depth += -1 if match["closing"] else 1
            if not depth:
                return page[start : match.end()]
        elif not match["closing"] and (
            css_class is None or _get_class_attribute(match) == css_class
        ):
            start, depth = match.start(), 1
    return page[start:].rstrip(WHITE_SPACE) if depth else None


def sections(page: str) -> list[tuple[bool, str]]:
    """Split a page into ``(is_heading, text)`` sections at ``h1`` tags, dropping those with no visible text.

    Each text node becomes one line, with entities decoded and whitespace collapsed.
    """
    raw_sections, position = [(False, [])], 0
    for match in _iter_markup(page):
        raw_sections[-1][1].append(page[position : match.start()])
        position = match.end()
        if _is_tag(match, "h1"):
            raw_sections.append((not match["closing"], []))
    raw_sections[-1][1].append(page[position:])
    return [
        (is_heading, text)
        for is_heading, text_nodes in raw_sections
        if (text := _extract_visible_text(text_nodes))
    ]


def _iter_markup(page: str) -> Iterator[re.Match]:
    """Iterate over markup matches, treating a "<" with no closing ">" as plain text."""
    return (match for match in _MARKUP.finditer(page) if match["cut"] is None)


def _is_tag(match: re.Match, name: str) -> bool:
    return (match["name"] or "").lower() == name


def _get_class_attribute(match: re.Match) -> str | None:
    attributes = _ATTRIBUTE.findall(match["attributes"])
    return next(
        (
            _unescape_html("".join(value))
            for name, *value in attributes
            if name.lower() == "class"
        ),
        None,
    )


def _extract_visible_text(text_nodes: list[str]) -> str:
    lines = (
        " ".join(split_tokens(_unescape_html(node))) for node in text_nodes if node
    )
    return "\n".join(filter(None, lines))


def _unescape_html(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
