"""Exact token counts using a byte-level BPE vocabulary compiled into finite-state transducers.

Tokens are never materialized. One transducer finds the pre-tokenization boundaries of a text, and a second one reads
the bytes and emits the token count delta on each transition. Both are vectorized over all chunks of a batch; see
``transducers``.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ragloom.llm import transducers
from ragloom.llm.batches import flatten_bytes, sanitize_text, with_computed_columns
from ragloom.llm.splitting import SPECIAL, piece_starts
from ragloom.llm.transducers import END, START, Chunks
from ragloom.llm.vocabulary import Vocabulary, token_bytes
from ragloom.validation import require_at_least

# Bit set on the first byte of each pre-tokenized piece.
_PIECE_START_FLAG = 0x100
_NEVER = 1 << 30

# A token ending at some position, and the exclusive upper bound on the rank of a merge that can still consume it.
PendingToken = tuple[bytes, int]
# For one position: the bytes read since, its token count minus the current count, and its pending tokens by length.
CounterState = tuple[bytes, int, tuple[PendingToken, ...]]


def count_tokens(
    docs: DataFrame, vocabulary: str, *, text: str = "text", max_states: int = 50_000
) -> DataFrame:
    """Add ``n_tokens``, the number of ids ``tokenizers`` produces for the full text, excluding added BOS/EOS tokens.

    ``vocabulary`` is the path to a byte-level BPE file available on every executor. A special token in the text counts
    as one token. Null and empty texts count as 0. Rows are counted independently, regardless of length or other
    columns, so duplicates are preserved and empty input gives empty output. An existing ``n_tokens`` is overwritten.

    Each worker caches its compiled states (about 3 KB each) and resets the cache once it exceeds ``max_states``.
    """
    require_at_least(1, max_states=max_states)
    Vocabulary.read(vocabulary).require_byte_level()

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_load_token_counter(vocabulary, max_states).count(texts)]

    return with_computed_columns(
        docs, sanitize_text(text), "n_tokens bigint", count_batch
    )


class TokenCounter:
    """Deterministic transducer that maps bytes to token count deltas, built from a vocabulary's BPE merges.

    Appending a byte only affects the end of an encoding: the byte merges with a preceding pending token, the result
    merges with another, and so on. A state therefore tracks only the recent positions that such a merge chain can
    still reach. These all lie within one token, so the state space is finite. It is too large to enumerate, though,
    so transitions are compiled lazily on first use.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int) -> None:
        self._max_states = max_states
        self._specials = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._rank_of: dict[tuple[bytes, bytes], int] = {}
        # Maps (left token, prefix of right token) to the ranks of the merges that further bytes could complete.
        self._pending: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        known_tokens = {bytes([byte]) for byte in range(0x100)}
        for rank, merge in enumerate(vocabulary.merges):
            left, right = map(token_bytes, merge)
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"every merge must make a new token from earlier ones, unlike {merge}"
                )
            known_tokens.add(left + right)
            self._rank_of[left, right] = rank
            for length in range(len(right)):
                self._pending[left, right[:length]].append(rank)
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each non-null text."""
        if len(self._states) > self._max_states:
            self._forget()
        data, offsets = flatten_bytes(
            self._mark_specials(texts.cast(pa.large_binary()))
        )
        chunks = Chunks.of(data, offsets)
        symbols = chunks.symbols | piece_starts(data, offsets) * np.uint16(
            _PIECE_START_FLAG
        )
        return transducers.sum_outputs(self, Chunks(symbols, chunks.bounds))

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = (states * (symbols < _PIECE_START_FLAG)) << 8 | symbols & 0xFF
        transitions = self._table.take(indices)
        if not transitions.all():
            missing = np.flatnonzero(transitions == 0)
            transitions[missing] = [
                self._move(index) for index in indices[missing].tolist()
            ]
        return transitions >> 16, (transitions & 0xFFFF) - 0x8000

    def walk(self, symbols: list[int]) -> int:
        state, total = START, 0
        for symbol in symbols:
            transition = self._move(
                symbol & 0xFF if symbol >= _PIECE_START_FLAG else state << 8 | symbol
            )
            state = transition >> 16
            total = total + (transition & 0xFFFF) - 0x8000
        return total

    def _mark_specials(self, texts: pa.Array) -> pa.Array:
        if not self._specials:
            return texts
        pattern = "|".join(
            "".join(f"\\x{byte:02x}" for byte in special.encode())
            for special in self._specials
        )
        return pc.replace_substring_regex(texts, pattern, bytes([SPECIAL]))

    def _forget(self) -> None:
        self._states: list[tuple[CounterState, ...]] = [((b"", 0, ()),)]
        self._numbers = {self._states[START]: START}
        self._table = np.zeros(0x100, np.int64)

    def _move(self, index: int) -> int:
        """Return the transition table entry at ``state << 8 | byte``, compiling it on first use."""
        if not self._table.item(index):
            state, byte = divmod(index, 0x100)
            target, delta = (
                (self._states[START], 0)
                if byte == END
                else self._read(self._states[state], bytes([byte]))
            )
            if target not in self._numbers:
                self._numbers[target] = len(self._states)
                self._states.append(target)
                if len(self._states) << 8 > len(self._table):
                    self._table.resize(len(self._table) + (1 << 20), refcheck=False)
            self._table[index] = self._numbers[target] << 16 | delta + 0x8000
        return self._table.item(index)

    def _read(
        self, state: tuple[CounterState, ...], byte: bytes
    ) -> tuple[tuple[CounterState, ...], int]:
        """Consume one byte and return the next state and the token count delta."""
        by_suffix = {
            suffix + byte: (count, pending) for suffix, count, pending in state
        }
        token, new_pending = byte, []
        while merge := self._first_merge(by_suffix[token][1], token):
            new_pending.append((token, merge[1]))
            token = merge[0] + token
        delta = by_suffix[token][0] + 1

        target, reachable = [], {b""}
        for suffix, (count, pending) in [
            (b"", (delta, [*new_pending, (token, _NEVER)])),
            *by_suffix.items(),
        ]:
            if suffix in reachable:
                pending = self._still_loose(pending, suffix)
                reachable.update(left + suffix for left, _ in pending)
                target.append((suffix, count - delta, pending))
        return tuple(target), delta

    def _first_merge(
        self, pending: tuple[PendingToken, ...], token: bytes
    ) -> tuple[bytes, int] | None:
        for left, rank_limit in pending:
            if (rank := self._rank_of.get((left, token), _NEVER)) < rank_limit:
                return left, rank
        return None

    def _still_loose(
        self, pending: tuple[PendingToken, ...], prefix: bytes
    ) -> tuple[PendingToken, ...]:
        """Return the pending tokens that can still merge with a token starting with ``prefix``.

        Rank limits are tightened so that equivalent states compare equal.
        """
        mergeable = []
        for left, rank_limit in pending:
            ranks = self._pending.get((left, prefix), ())
            if num_eligible := bisect_left(ranks, rank_limit):
                mergeable.append((left, ranks[num_eligible - 1] + 1))
        return tuple(mergeable)


@lru_cache(maxsize=1)
def _load_token_counter(vocabulary: str, max_states: int) -> TokenCounter:
    return TokenCounter(Vocabulary.read(vocabulary), max_states)
