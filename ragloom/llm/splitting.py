"""The byte-level BPE pre-tokenization regex, implemented as a finite-state transducer with 11 states.

The pattern is  's|'t|'re|'ve|'m|'ll|'d| ?letters| ?numbers| ?others|spaces not before a non-space|spaces.
It needs one character of lookahead, so a transition can emit a split before the current or the previous character.
"""

from enum import IntEnum
from functools import cache

import numpy as np

from ragloom.llm import transducers
from ragloom.llm.transducers import END, WIDTH, Chunks

# Placeholder for an entire special token. This byte never occurs in valid UTF-8.
SPECIAL = 0xFE

# STMD, RV, E and L are the letters used in contractions. EDGE is a special token or the end of a text, and INNER is
# a UTF-8 continuation byte.
Kind = IntEnum(
    "Kind", "OTHER APOSTROPHE NUMBER LETTER STMD RV E L BLANK WHITE EDGE INNER", start=0
)
# BLANK and WHITE follow a single whitespace character. The RUN states follow several and are named after the last
# one. QUOTE follows a "'" at the start of a piece.
State = IntEnum(
    "State",
    "FRESH LETTERS NUMBERS OTHERS BLANK WHITE RUN_BLANK RUN_WHITE QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

_NO_CUT, _CUT_HERE, _CUT_BEFORE = 0, 1, 2
_NAMED_KINDS = {
    "'": Kind.APOSTROPHE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
    " ": Kind.BLANK,
}
_RUN_STATE_BY_KIND = {
    **dict.fromkeys([Kind.OTHER, Kind.APOSTROPHE], State.OTHERS),
    **dict.fromkeys([Kind.LETTER, Kind.STMD, Kind.RV, Kind.E, Kind.L], State.LETTERS),
    Kind.NUMBER: State.NUMBERS,
    Kind.BLANK: State.RUN_BLANK,
    Kind.WHITE: State.RUN_WHITE,
    Kind.EDGE: State.FRESH,
}
_START_STATE_BY_KIND = _RUN_STATE_BY_KIND | {
    Kind.APOSTROPHE: State.QUOTE,
    Kind.BLANK: State.BLANK,
    Kind.WHITE: State.WHITE,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.STMD): State.FRESH,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.FRESH,
    (State.QUOTE_L, Kind.L): State.FRESH,
}


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a piece, in the layout of ``Chunks.of(data, bounds)``."""
    kinds = Chunks.of(_classify_bytes(data), bounds)
    cut_flags = transducers.outputs(_splitter(), kinds)
    starts = (cut_flags & _CUT_HERE).view(bool)
    offset, chunk = np.divmod(
        np.flatnonzero(cut_flags >= _CUT_BEFORE), cut_flags.shape[1]
    )
    while len(offset):
        chunk, offset = np.divmod(chunk * WIDTH + offset - 1, WIDTH)
        is_continuation = kinds.symbols[offset, chunk] == Kind.INNER
        starts[offset[~is_continuation], chunk[~is_continuation]] = True
        offset = offset[is_continuation]
        chunk = chunk[is_continuation]
    return starts


def _transition(state: State, kind: Kind) -> tuple[State, int]:
    if kind == Kind.INNER:
        return state, _NO_CUT
    if (state, kind) in _CONTRACTIONS:
        return _CONTRACTIONS[state, kind], _NO_CUT
    if state == State.QUOTE:
        return _transition(State.OTHERS, kind)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, cut_flags = _transition(State.LETTERS, kind)
        return next_state, cut_flags | _CUT_BEFORE
    if kind == Kind.EDGE:
        return State.FRESH, _CUT_HERE
    after_space = state in (State.BLANK, State.WHITE, State.RUN_BLANK, State.RUN_WHITE)
    if state in (_RUN_STATE_BY_KIND[kind], State.BLANK) or (
        after_space and kind in (Kind.BLANK, Kind.WHITE)
    ):
        return _RUN_STATE_BY_KIND[kind], _NO_CUT
    if state == State.RUN_BLANK:
        return _RUN_STATE_BY_KIND[kind], _CUT_BEFORE
    return _START_STATE_BY_KIND[kind], _CUT_HERE | (
        _CUT_BEFORE if state == State.RUN_WHITE else _NO_CUT
    )


class _Splitter:
    """Transition table that maps ``state << 8 | kind`` to ``next_state << 8 | cut_flags``."""

    def __init__(self) -> None:
        self._table = np.zeros(len(State) << 8, np.int16)
        for state in State:
            for symbol, kind in [*enumerate(Kind), (END, Kind.EDGE)]:
                next_state, cut_flags = _transition(state, kind)
                self._table[state << 8 | symbol] = next_state << 8 | cut_flags

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self._table.take(states << 8 | symbols)
        return transitions >> 8, transitions.astype(np.uint8)


_splitter = cache(_Splitter)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the ``Kind`` of each byte. The leading byte of a character takes that character's kind."""
    kinds = np.frombuffer(bytearray(data).translate(_build_byte_kind_table()), np.uint8)
    multibyte_idx = np.flatnonzero((data >= 0x80) & (data < SPECIAL))
    code_points = np.frombuffer(
        data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    by_code_point = np.bincount(code_points)
    unique_code_points = np.flatnonzero(by_code_point)
    by_code_point[unique_code_points] = [
        _classify_char(chr(code_point)) for code_point in unique_code_points
    ]
    kinds[multibyte_idx[data[multibyte_idx] >= 0xC0]] = by_code_point[code_points]
    return kinds


@cache
def _build_byte_kind_table() -> bytes:
    return bytes(
        [
            *map(_classify_char, map(chr, range(0x80))),
            *[Kind.INNER] * (SPECIAL - 0x80),
            Kind.EDGE,
            Kind.EDGE,
        ]
    )


@cache
def _classify_char(character: str) -> Kind:
    """Classify a character by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    from tokenizers.pre_tokenizers import ByteLevel

    for characters, kind in _NAMED_KINDS.items():
        if character in characters:
            return kind
    for probe, kind in (("a", Kind.LETTER), ("1", Kind.NUMBER), ("\n", Kind.WHITE)):
        if (
            len(ByteLevel(add_prefix_space=False).pre_tokenize_str(probe + character))
            == 1
        ):
            return kind
    return Kind.OTHER
