"""Vectorized execution of a deterministic transducer over a batch of chunked texts.

A transducer reads symbols sequentially, which cannot be vectorized directly. Instead, texts are split into chunks,
each chunk is reduced to a map from entry state to exit state and emitted count, and a prefix scan composes the maps
(Ladner and Fischer 1980; Mytkowicz et al. 2014). The number of array operations then scales with the chunk width
rather than the text length.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from ragloom.llm.batches import lengths_to_bounds

START = 0
# Terminates every text and pads its last chunk. This byte never occurs in UTF-8.
END = 0xFF
WIDTH = 256

# Number of preceding symbols used to predict a chunk's entry state.
_LOOKBACK = 32
# Maximum entry states per chunk map. A transducer with at most this many states never needs the sequential fallback.
_MAP_SLOTS = 16


class Transducer(Protocol):
    """A deterministic state machine that starts in state ``START`` and emits a count on every transition."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the emitted count for each (state, symbol) pair."""

    def walk(self, symbols: list[int]) -> int:
        """Process one full text sequentially and return the sum of the emitted counts."""


@dataclass(frozen=True)
class Chunks:
    """Texts stored as ``symbols[position, chunk]``, where text ``i`` occupies chunks ``bounds[i]:bounds[i + 1]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Chunks":
        """Split the texts in a flat byte array into padded, fixed-width chunks."""
        full_chunks, remainders = np.divmod(np.diff(text_offsets), WIDTH)
        bounds = lengths_to_bounds(full_chunks + 1)
        data_mask = np.ones((bounds[-1], WIDTH), bool)
        data_mask[bounds[1:] - 1] = np.arange(WIDTH) < remainders[:, None]
        padded = np.full(data_mask.shape, END, np.uint8)
        padded[data_mask] = data
        return cls(np.ascontiguousarray(padded.T), bounds)


def sum_outputs(transducer: Transducer, chunks: Chunks) -> np.ndarray:
    """Return the sum of the transducer's outputs for each text."""
    entry_states, slots, prefix_sums = _scan(transducer, chunks)
    sums = np.diff(prefix_sums[chunks.bounds])
    # Sequential fallback for map overflow. Only long periodic texts cause it, as their states fail to converge.
    for text_idx in np.flatnonzero(slots[chunks.bounds[1:] - 1] == len(entry_states)):
        text_symbols = chunks.symbols[
            :, chunks.bounds[text_idx] : chunks.bounds[text_idx + 1]
        ]
        sums[text_idx] = transducer.walk(text_symbols.T.ravel().tolist())
    return sums


def outputs(transducer: Transducer, chunks: Chunks) -> np.ndarray:
    """Return the output for each symbol, shaped like ``chunks.symbols``. Supports at most 16 states."""
    entry_states, slots, _ = _scan(transducer, chunks)
    states = entry_states[slots, np.arange(len(slots))]
    emitted = np.empty(chunks.symbols.shape, np.uint8)
    for position, symbols in enumerate(chunks.symbols):
        states, emitted[position] = transducer.step(states, symbols)
    return emitted


def _scan(
    transducer: Transducer, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the maps' entry states, each chunk's actual entry slot, and the exclusive prefix sums of the counts."""
    entry_states, next_slots, counts = _build_state_maps(transducer, chunks)
    stride = 1
    while stride < next_slots.shape[1]:
        mid_slots = next_slots[:, :-stride]
        counts[:, stride:] = counts[:, :-stride] + np.take_along_axis(
            counts[:, stride:], mid_slots, 0
        )
        next_slots[:, stride:] = np.take_along_axis(
            next_slots[:, stride:], mid_slots, 0
        )
        stride *= 2
    return entry_states, np.append(0, next_slots[0, :-1]), np.append(0, counts[0])


def _build_state_maps(
    transducer: Transducer, chunks: Chunks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entry state, the resulting slot in the next chunk, and the emitted count for each slot and chunk.

    Each map starts with the predicted entry state and is extended with every exit state of the previous chunk.
    An extra overflow slot, which propagates to the end of the text, represents the states that did not fit.
    """
    num_chunks = chunks.symbols.shape[1]
    is_last_chunk = np.zeros(num_chunks, bool)
    is_last_chunk[chunks.bounds[1:] - 1] = True
    predicted, _ = _run_transducer(
        transducer, np.full(num_chunks, START, np.int32), chunks.symbols[-_LOOKBACK:]
    )
    active = np.arange(num_chunks)
    states = np.roll(np.where(is_last_chunk, START, predicted), 1)

    entry_states = np.full((_MAP_SLOTS, num_chunks), -1, np.int32)
    next_slots = np.zeros((_MAP_SLOTS + 1, num_chunks), np.intp)
    counts = np.zeros((_MAP_SLOTS + 1, num_chunks), np.int64)
    slot = 0
    while len(active) and slot < _MAP_SLOTS:
        entry_states[slot, active] = states
        symbols = chunks.symbols[:, active] if slot else chunks.symbols
        exit_states, counts[slot, active] = _run_transducer(transducer, states, symbols)
        exit_states = np.where(is_last_chunk[active], START, exit_states)
        next_chunks = (active + 1) % num_chunks
        matches = entry_states[: slot + 1, next_chunks] == exit_states
        is_new = ~matches.any(0)
        next_slots[slot, active] = np.where(is_new, slot + 1, matches.argmax(0))
        active = next_chunks[is_new]
        states = exit_states[is_new]
        slot = slot + 1
    next_slots[slot] = np.where(is_last_chunk, 0, slot)
    return entry_states[:slot], next_slots[: slot + 1], counts[: slot + 1]


def _run_transducer(
    transducer: Transducer, states: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(states), np.int32)
    for step_symbols in symbols:
        states, emitted = transducer.step(states, step_symbols)
        counts += emitted
    return states, counts
