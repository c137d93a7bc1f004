"""Tests for splitting documents into pieces and bin-packing them into sequences."""

import random
from itertools import accumulate, groupby

import numpy as np
from tokenizers import Tokenizer

from ragloom.llm import queries
from ragloom.llm.sequence_packing import (
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from ragloom.llm.vocabulary import vocabulary_path
from tests.llm.texts import LONG_TEXTS, generate_edge_case_texts
from tests.support import collect_sorted_tuples

BYTE_VOCABULARY_PATH = vocabulary_path(queries.BYTE_VOCABULARY)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return the number of sequences."""
    sequences = [
        list(rows)
        for _, rows in groupby(
            collect_sorted_tuples(packed_df, "sequence_id", "offset", "length"),
            lambda r: r[0],
        )
    ]
    for rows in sequences:
        *expected_offsets, total_length = accumulate(
            [length for _, _, length in rows], initial=0
        )
        assert [
            offset for _, offset, _ in rows
        ] == expected_offsets and total_length <= capacity
    return len(sequences)


def test_pieces_match_reference_token_ids_and_only_first_is_partial(docs, cluttered):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        *generate_edge_case_texts(600),
        *LONG_TEXTS,
    ]
    expected = []
    for doc_id, encoding in enumerate(
        Tokenizer.from_file(BYTE_VOCABULARY_PATH).encode_batch(
            [text or "" for text in texts]
        )
    ):
        ids = np.array([*encoding.ids, 7], "<u4")
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, stop - 64)
            expected.append(
                (doc_id, piece_index, start, stop - start, ids[start:stop].tobytes())
            )
    assert (
        collect_sorted_tuples(
            split_into_pieces(
                cluttered(docs(texts), "piece", "ids"),
                BYTE_VOCABULARY_PATH,
                capacity=64,
                end_id=7,
            )
        )
        == expected
    )


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])


def test_multi_level_packing_is_close_to_global_best_fit(frame):
    rng = random.Random(0)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(6000)]
    packed_df = pack_pieces(
        frame("n int, length int", enumerate(lengths)),
        capacity=2048,
        task_items=200,
        fan_in=4,
    )
    assert collect_sorted_tuples(packed_df, "n", "length") == list(enumerate(lengths))
    assert validate_and_count_sequences(packed_df, 2048) <= 1.005 * len(
        set(best_fit(sorted(lengths, reverse=True), 2048)[0])
    )


def test_merges_underfull_bins_across_partitions(frame):
    packed_df = pack_pieces(
        frame("length int", [(1,)] * 400), capacity=400, task_items=16, fan_in=4
    )
    assert validate_and_count_sequences(packed_df, 400) == 1


def test_no_mergeable_sequences_remain_despite_many_underfull_bins(frame):
    rng = random.Random(0)
    lengths = [(rng.randint(35, 48),) for _ in range(3000)] + [
        (rng.randint(20, 28),) for _ in range(60)
    ]
    packed_df = pack_pieces(
        frame("length int", lengths), capacity=100, task_items=200, fan_in=4
    )
    sequence_lengths = [
        length
        for (length,) in collect_sorted_tuples(
            packed_df.groupBy("sequence_id").sum("length"), "sum(length)"
        )
    ]
    assert (
        sum(length < 98 for length in sequence_lengths) > 1000
        and sequence_lengths[0] + sequence_lengths[1] > 100
    )


def test_preserves_unmergeable_bins(frame):
    packed_df = pack_pieces(
        frame("length int", [(6,)] * 100), capacity=10, task_items=16, fan_in=8
    )
    assert validate_and_count_sequences(packed_df, 10) == 100


def test_rows_with_invalid_length_get_null_offset(frame, cluttered):
    pieces_df = cluttered(
        frame("length int", [(None,), (0,), (4,), (11,)]), "item", "bin", "offset"
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert collect_sorted_tuples(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (4, 0),
        (11, None),
    ]
    assert set(collect_sorted_tuples(packed_df, "item", "bin")) == {
        ("clutter", "clutter")
    }
    assert collect_sorted_tuples(pack_pieces(pieces_df.limit(0), capacity=10)) == []


def test_assemble_sequences_includes_null_and_duplicate_rows(docs):
    pieces_df = split_into_pieces(
        docs([(1, "a b"), (1, "a b"), (None, None)]),
        BYTE_VOCABULARY_PATH,
        capacity=8,
        end_id=0,
    )
    ((_, ids, doc_ids, lengths),) = collect_sorted_tuples(
        assemble_sequences(pack_pieces(pieces_df, capacity=8))
    )
    assert np.frombuffer(ids, "<u4").tolist() == [64, 275, 0, 64, 275, 0, 0]
    assert (doc_ids, lengths) == ((1, 1, None), (3, 3, 1))
