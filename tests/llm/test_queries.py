"""Integration tests for the built-in queries and the corpus pipeline on the test tables."""

import hashlib
import runpy
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ragloom.llm import queries, queries_sql
from ragloom.llm.vocabulary import vocabulary_path
from ragloom.sources.scratch import materialize
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_sequence_packing import validate_and_count_sequences
from tests.llm.texts import generate_random_text
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    data_dir,
    read_rows,
    collect_sorted_tuples,
)

DATA_DIR = data_dir("sf0.01")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def documents():
    return {row["doc_id"]: row for row in read_rows(DATA_DIR, "documents")}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(vocabulary_name, documents):
    texts = [row["text"] for row in documents.values()]
    encodings = Tokenizer.from_file(vocabulary_path(vocabulary_name)).encode_batch(
        texts, add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(documents, encodings)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copies, queries_sql.EXACT_COPIES),
        (queries.url_verdicts, queries_sql.URL_VERDICTS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.near_copy_components, queries_sql.NEAR_COPY_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, sql):
    assert_matches_sql(query(spark, DATA_DIR), sql, DATA_DIR)


def test_token_counts_and_packing(spark, documents):
    ids_by_doc = reference_token_ids(queries.BYTE_VOCABULARY, documents)
    expected_counts = [
        (
            doc_id,
            len(row["text"].encode()),
            len(ids_by_doc[doc_id]),
            len(ids_by_doc[doc_id]) > 512,
        )
        for doc_id, row in documents.items()
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, DATA_DIR)) == sorted(
        expected_counts
    )

    packed_df = queries.packed_documents(spark, DATA_DIR)
    pieces = collect_sorted_tuples(packed_df, "doc_id", "start", "length", "ids_crc32")
    for doc_id, start, length, checksum in pieces:
        assert checksum == zlib.crc32(
            np.array([*ids_by_doc[doc_id], 0], "<u4")[start : start + length]
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())
    assert sum(length for _, _, length, _ in pieces) == total_tokens
    assert (
        validate_and_count_sequences(packed_df, 2048) <= 1.005 * total_tokens / 2048 + 1
    )


def test_bpe_round_trip(spark, documents):
    decode = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY)).decode
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, DATA_DIR)) == sorted(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in reference_token_ids(
            queries.WORD_VOCABULARY, documents
        ).items()
    )


def test_personal_data_spans(spark, documents):
    expected = []
    for doc_id, row in documents.items():
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (doc_id, *counts, sha256(serialized_spans), serialized_spans, 0)
        )
    assert collect_sorted_tuples(
        queries.personal_data_spans(spark, DATA_DIR)
    ) == sorted(expected)


def test_language_accuracy_on_held_out_set(spark, documents):
    predictions = collect_sorted_tuples(queries.predicted_languages(spark, DATA_DIR))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in sorted(documents)
    ]
    assert (
        np.mean(
            [
                lang == documents[doc_id]["lang"]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_quality_recall_on_held_out_set(spark, documents):
    scored_rows = collect_sorted_tuples(queries.quality_scores(spark, DATA_DIR))
    assert [row[:2] for row in scored_rows] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in sorted(documents)
    ]
    labels = {row["doc_id"]: row["quality"] for row in read_rows(DATA_DIR, "labels")}
    for label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_cli_lists_operators_and_writes_query_output(
    spark, docs, tmp_path, monkeypatch, capsys
):
    def run_cli(*args):
        monkeypatch.setattr("sys.argv", ["ragloom.llm", *map(str, args)])
        runpy.run_module("ragloom.llm", run_name="__main__")

    run_cli("list")
    assert len(capsys.readouterr().out.splitlines()) == 10
    docs(["a", "b", "a"]).write.parquet(str(tmp_path / "documents.parquet"))
    run_cli("query", "exact_copies", tmp_path, "--output", tmp_path / "copies")
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "copies")), "doc_id", "keep_id"
    ) == [(0, 2), (1, 1), (2, 2)]


def test_each_stage_transforms_rows_and_preserves_schema(spark, frame, cluttered):
    text = generate_random_text(1, 200)
    other_text = generate_random_text(2, 200)
    # The email address is synthetic.
    texts = {
        1: text,
        2: text,
        3: f"{text} more",
        4: "123 !",
        5: None,
        6: other_text,
        7: "w1 ann@example.org",
        None: "w2 w3",
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, 0)
        for doc_id, text in [*texts.items(), (6, other_text)]
    ]
    docs_df = cluttered(
        frame(DOCUMENTS_SCHEMA, rows),
        "score",
        "kept",
        "place",
        "component_id",
        "spans",
        "length",
    )
    expected_ids_per_stage = [
        [None, 1, 2, 3, 6, 6, 7],
        [None, 2, 3, 6, 7],
        [None, 2, 6, 7],
        [None, 2, 6, 7],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        input_dtypes, docs_df = docs_df.dtypes, materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ] == expected_ids
    assert collect_sorted_tuples(
        docs_df.filter("doc_id = 7"), "text", "n_chars", "spans"
    ) == [("w1 [EMAIL]", 10, "clutter")]
    assert collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, docs_df, ""), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_language_filter_on_unlabelled_data_drops_only_texts_without_letters(
    spark, frame
):
    docs_df = frame(DOCUMENTS_SCHEMA, [(1, "text"), (2, "42"), (3, None)])
    assert collect_sorted_tuples(
        corpus_pipeline.identify_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


def test_pipeline_handles_empty_table(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
