"""Tests for exact deduplication based on content-defined chunking."""

import pytest

from ragloom.llm.exact_copies import MAX_CHUNK_BYTES, find_exact_duplicates, with_chunks
from tests.llm.texts import LONG_TEXTS, generate_random_text, generate_edge_case_texts
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("identifier_bytes", [8, 1])
def test_groups_identical_texts_despite_identifier_collisions(
    docs, cluttered, identifier_bytes
):
    long_text = generate_random_text(1, 200_000)
    base_texts = [
        *[generate_random_text(seed, 300) for seed in range(200)],
        *generate_edge_case_texts(400),
        *LONG_TEXTS,
        long_text,
        long_text + " ",
        "A",
        "a",
    ]
    texts = [None, *base_texts, *reversed(base_texts[::2])]
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    docs_df = cluttered(docs(texts), "kept", "chunks", "recipe")
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df, identifier_bytes=identifier_bytes)
    ) == sorted(expected)


def test_keeps_one_row_per_group_and_prefers_non_null_ids(docs):
    result_df = find_exact_duplicates(
        docs([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (5, "c")]), carry=["text"]
    )
    assert collect_sorted_tuples(result_df) == [
        (None, None, 1, True, "b"),
        (None, 5, 3, False, "a"),
        (5, 5, 1, True, "c"),
        (5, 5, 3, False, "a"),
        (5, 5, 3, True, "a"),
    ]
    assert collect_sorted_tuples(find_exact_duplicates(docs([]))) == []


def test_chunk_size_is_bounded_and_edits_only_affect_nearby_chunks(docs):
    text = generate_random_text(2, 20_000)
    texts = [text, "new start " + text, "a" * 50_000, ""]
    chunks_per_doc = [
        row[1]
        for row in collect_sorted_tuples(with_chunks(docs(texts)), "doc_id", "chunks")
    ]
    assert [b"".join(chunks).decode() for chunks in chunks_per_doc] == texts
    assert (
        max(len(chunk) for chunks in chunks_per_doc for chunk in chunks)
        <= MAX_CHUNK_BYTES
    )
    assert (
        len(chunks_per_doc[0]) > 50
        and len(set(chunks_per_doc[1]) - set(chunks_per_doc[0])) <= 2
    )
