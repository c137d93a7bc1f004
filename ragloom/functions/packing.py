"""Split text into token-bounded chunks. Each boundary depends on the previous one, so this runs as a Python loop."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from ragloom.functions.text import WHITE_SPACE
from ragloom.functions.tokenizing import Tokenizer, whitespace_tokenizer
from ragloom.identity import fingerprint_function, fingerprint_settings
from ragloom.validation import require_at_least

# Separators in order of preference. The empty string splits between characters.
SEPARATORS = ("\n\n", "\n", " ", "")


@dataclass(frozen=True)
class ChunkSettings:
    """Chunks have more than ``min_tokens`` and at most ``max_tokens``, and share up to ``overlap`` tokens."""

    max_tokens: int = 500
    min_tokens: int = 20
    overlap: int = 50
    tokenizer: Tokenizer = whitespace_tokenizer

    def __post_init__(self) -> None:
        require_at_least(2, max_tokens=self.max_tokens)
        require_at_least(0, min_tokens=self.min_tokens, overlap=self.overlap)
        if max(self.min_tokens, self.overlap) >= self.max_tokens:
            raise ValueError("min_tokens and overlap must be below max_tokens")

    @property
    def identity(self) -> str:
        """Settings fingerprint stored with the chunk table. The tokenizer is identified by ``name`` if it has one."""
        tokenizer_id = getattr(self.tokenizer, "name", None) or fingerprint_function(
            self.tokenizer
        )
        return fingerprint_settings(
            self.max_tokens, self.min_tokens, self.overlap, tokenizer_id
        )


def pack_greedily(
    sizes: Sequence[int], limit: int, overlap: int = 0
) -> Iterator[slice]:
    """Greedily yield slices of consecutive items totaling at most ``limit``; an oversized item gets its own slice.

    Each subsequent slice starts with the longest suffix of the previous one that fits within ``overlap`` and
    leaves room for the next item.
    """
    offsets = [0, *accumulate(sizes)]
    start = stop = 0
    while stop < len(sizes):
        if stop:
            min_start_offset = max(offsets[stop] - overlap, offsets[stop + 1] - limit)
            start = (
                bisect_left(offsets, min_start_offset, start, stop) if overlap else stop
            )
        stop = max(bisect_right(offsets, offsets[start] + limit) - 1, stop + 1)
        yield slice(start, stop)


def merge_sections(
    sections: list[str], settings: ChunkSettings
) -> list[tuple[int, int, str]]:
    """Merge adjacent sections up to half of ``max_tokens`` and return ``(n_sections, n_tokens, text)`` per group."""
    token_counts = settings.tokenizer(sections)
    windows = pack_greedily(token_counts, settings.max_tokens // 2)
    return [
        (
            len(token_counts[window]),
            sum(token_counts[window]),
            "\n".join(sections[window]),
        )
        for window in windows
    ]


def chunks(
    text: str, settings: ChunkSettings, separators: Sequence[str] = SEPARATORS
) -> list[tuple[str, int]]:
    """Split text into overlapping ``(content, n_tokens)`` chunks, without filtering by ``min_tokens``."""
    stripped_text = text.strip(WHITE_SPACE)
    (n_tokens,) = settings.tokenizer([stripped_text])
    if n_tokens < settings.max_tokens:
        return [(stripped_text, n_tokens)] if stripped_text else []
    stripped_chunks = (
        chunk.strip(WHITE_SPACE)
        for chunk in _split_recursively(text, settings, separators)
    )
    contents = list(filter(None, stripped_chunks))
    # Subword token counts are not additive across splits, so recount the final chunks.
    return list(zip(contents, settings.tokenizer(contents)))


def _split_recursively(
    text: str, settings: ChunkSettings, separators: Sequence[str]
) -> Iterator[str]:
    matching_separators = [separator for separator in separators if separator in text]
    if not matching_separators:
        yield text
        return
    separator, *fallback_separators = matching_separators
    splits = text.split(separator) if separator else list(text)
    splits_with_counts = zip(splits, settings.tokenizer(splits))
    for is_oversized, group in groupby(
        splits_with_counts, lambda pair: pair[1] >= settings.max_tokens
    ):
        texts, token_counts = zip(*group)
        if is_oversized:
            yield from (
                chunk
                for split in texts
                for chunk in _split_recursively(split, settings, fallback_separators)
            )
        else:
            yield from (
                separator.join(texts[window])
                for window in pack_greedily(
                    token_counts, settings.max_tokens, settings.overlap
                )
            )
