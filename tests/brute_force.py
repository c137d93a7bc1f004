"""Naive reference implementations of the corpus logic, using standard library parsers, to verify the Spark jobs."""

import re
from collections.abc import Callable
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

_TOKEN_PATTERN = re.compile(r"[\S\x1c-\x1f]+")
_SITEMAP_NAMESPACE = "http://www.sitemaps.org/schemas/sitemap/0.9"


def tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text)


def size(text: str) -> int:
    return len(tokenize(text))


def words(text: str | None) -> set[str]:
    return {word.lower() for word in re.findall(r"[^\W_]+", text or "")}


def host(url: str) -> str:
    return url.partition("://")[2].partition("/")[0]


def sitemaps(responses: list[dict]) -> dict[str, list[str] | None]:
    """Map each sitemap to the URLs it lists, or to None if it is malformed."""
    urls_by_sitemap = {}
    for row in responses:
        if (row["attempt"], row["status"], row["content_type"]) == (
            1,
            200,
            "application/xml",
        ):
            try:
                elements = minidom.parseString(
                    row["body"] or b""
                ).getElementsByTagNameNS(_SITEMAP_NAMESPACE, "loc")
            except ExpatError:
                urls_by_sitemap[row["url"]] = None
                continue
            texts = (
                "".join(node.data for node in element.childNodes).strip()
                for element in elements
            )
            urls_by_sitemap[row["url"]] = [text for text in texts if text]
    return urls_by_sitemap


def get_last_attempts(responses: list[dict], urls: set[str]) -> dict[str, dict]:
    responses_by_key = {(row["url"], row["attempt"]): row for row in responses}
    last_attempts = {}
    for url in urls:
        for attempt in (1, 2, 3, 4):
            last_attempts[url] = responses_by_key.get(
                (url, attempt), {"status": None, "body": None}
            )
            if last_attempts[url]["status"] not in (None, 429):
                break
    return last_attempts


def extract_crawled_documents(responses: list[dict]) -> dict[str, str]:
    page_urls = {url for urls in sitemaps(responses).values() for url in urls or ()}
    bodies = {
        url: row["body"]
        for url, row in get_last_attempts(responses, page_urls).items()
        if row["status"] == 200
    }
    pages = {
        url: (body or b"").decode(errors="replace") for url, body in bodies.items()
    }
    texts = {
        url: element(page, "div", "theme-doc-markdown markdown")
        for url, page in pages.items()
    }
    return {url: text for url, text in texts.items() if text is not None}


def get_stored_documents(raw_docs: list[dict]) -> dict[str, str]:
    return dict(
        sorted((row["url"], row["text"]) for row in raw_docs if row["text"] is not None)
    )


class _HtmlEventParser(HTMLParser):
    """Parses an HTML page into ``(kind, tag name or text, attributes, offset)`` events."""

    def __init__(self, page: str):
        super().__init__()
        self.events = []
        self._line_starts = [0] + [match.end() for match in re.finditer("\n", page)]
        self.feed(page)
        self.close()

    def _add(self, kind, value, attributes=()):
        line, column = self.getpos()
        self.events.append(
            (kind, value, dict(attributes), self._line_starts[line - 1] + column)
        )

    def handle_starttag(self, tag, attrs):
        self._add("start", tag, attrs)

    def handle_endtag(self, tag):
        self._add("end", tag)

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self._add("text", data)


def element(page: str, tag: str, css_class: str | None = None) -> str | None:
    start, depth = None, 0
    for kind, name, attributes, offset in _HtmlEventParser(page).events:
        if kind == "text" or name != tag:
            continue
        if (
            start is None
            and kind == "start"
            and css_class in (None, attributes.get("class"))
        ):
            start = offset
        if start is not None:
            depth += 1 if kind == "start" else -1
            if depth == 0:
                return page[start : page.index(">", offset) + 1]
    return None if start is None else page[start:].strip()


def sections(page: str) -> list[tuple[bool, list[str]]]:
    all_sections = [(False, [])]
    for kind, value, _, _ in _HtmlEventParser(page).events:
        if kind != "text" and value == "h1":
            all_sections.append((kind == "start", []))
        elif kind == "text" and tokenize(value):
            all_sections[-1][1].append(" ".join(tokenize(value)))
    return [section for section in all_sections if section[1]]


def split_blocks(
    page: str, max_size: int = 500, length_fn: Callable[[str], int] = size
) -> list[list[list[str]]]:
    """Split a page into blocks. Each block is a list of sections, and each section is a list of lines."""
    blocks, block_size = [], 0
    for _, lines in sections(page):
        length = sum(map(length_fn, lines))
        if not blocks or block_size + length > max_size / 2:
            blocks.append([])
            block_size = 0
        blocks[-1].append(lines)
        block_size += length
    return blocks


def pack_chunks(
    pieces, separator, split_oversized, max_size, overlap, length_fn
) -> list[str]:
    """Greedily pack pieces into chunks. An oversized piece flushes the buffer and is passed to ``split_oversized``."""
    chunks, buffer = [], []
    for piece in pieces:
        length = length_fn(piece)
        if buffer and (
            length >= max_size or sum(n for _, n in buffer) + length > max_size
        ):
            chunks.append(separator.join(text for text, _ in buffer))
            max_overlap = -1 if length >= max_size else min(overlap, max_size - length)
            while buffer and sum(n for _, n in buffer) > max_overlap:
                buffer.pop(0)
        if length >= max_size:
            chunks += split_oversized(piece)
        else:
            buffer.append((piece, length))
    return chunks + ([separator.join(text for text, _ in buffer)] if buffer else [])


def chunk_page(
    page: str,
    max_size: int = 500,
    overlap: int = 50,
    length_fn: Callable[[str], int] = size,
) -> list[str]:
    """Split a page into chunks without filtering out short ones."""
    size_args = (max_size, overlap, length_fn)

    def split_line(line):
        return pack_chunks(
            line.split(" "),
            " ",
            lambda word: pack_chunks(word, "", list, *size_args),
            *size_args
        )

    return [
        chunk
        for block in split_blocks(page, max_size, length_fn)
        for chunk in pack_chunks(sum(block, []), "\n", split_line, *size_args)
    ]


def chunk_text(
    text: str, max_size: int = 500, overlap: int = 50, separators=("\n\n", "\n", " ")
) -> list[str]:
    """Split plain text into chunks, including short ones. Each separator is kept as a prefix of the next piece."""
    for i, separator in enumerate(separators):
        if separator in text:
            first, *rest = text.split(separator)
            pieces, next_separators = [
                first,
                *(separator + piece for piece in rest),
            ], separators[i + 1 :]
            chunks = pack_chunks(
                pieces,
                "",
                lambda piece: chunk_text(piece, max_size, overlap, next_separators),
                max_size,
                overlap,
                size,
            )
            return [chunk.strip() for chunk in chunks if chunk.strip()]
    return [text.strip()] if text.strip() else []


def chunk_documents(documents: dict[str, str]) -> list[tuple[str, int, str]]:
    """Return ``url, chunk_no, content`` tuples using the default chunk settings."""
    chunks_by_url = {
        url: [chunk for chunk in chunk_page(page) if size(chunk) > 20]
        for url, page in documents.items()
    }
    return [
        (url, chunk_no, chunk)
        for url, chunks in chunks_by_url.items()
        for chunk_no, chunk in enumerate(chunks)
    ]
