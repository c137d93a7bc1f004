import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.models.embedding import HashingEmbedder, embed
from ragloom.operators import indexing as operators
from ragloom.plans import index as jobs
from ragloom.queries import indexing, indexing_sql
from tests import brute_force
from tests.builders import make_strict_embedder
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    at,
    read_rows,
    collect_sorted_tuples,
)

EMBEDDER = HashingEmbedder()


def assert_embedding_matches(content, embedding):
    if not brute_force.tokenize(content or ""):
        assert embedding is None
    else:
        [expected] = EMBEDDER([content])
        np.testing.assert_allclose(
            embedding, expected / np.linalg.norm(expected), atol=1e-6
        )


@pytest.mark.parametrize(
    "model",
    [EMBEDDER, HashingEmbedder(512, word_pairs=True)],
    ids=lambda model: model.name,
)
def test_hashing_embedder_is_independent_of_batching(folder, model):
    texts = [
        "?!",
        " padded ",
        *(row["content"] for row in read_rows(folder, "doc_chunks") if row["content"]),
    ]
    batch_embeddings = model(texts)
    assert batch_embeddings.any(axis=1).all()
    np.testing.assert_array_equal(
        batch_embeddings, np.vstack([model([text]) for text in texts])
    )


def test_texts_with_shared_words_have_higher_similarity():
    anchor, similar, unrelated = EMBEDDER(
        [
            "raise the upload quota today",
            "Raise the upload quota",
            "ships sail across oceans",
        ]
    )
    assert anchor @ similar / np.linalg.norm(similar) > 2 * abs(
        anchor @ unrelated
    ) / np.linalg.norm(unrelated)


def test_embed_rejects_zero_vectors(frame):
    class ZeroVectorEmbedder:
        name, dimensions = "broken", 2

        def __call__(self, texts):
            return [[0.0, 0.0]] * len(texts)

    with pytest.raises(Exception, match="zero or not finite"):
        frame("text string", [("a",)]).select(
            embed(F.col("text"), ZeroVectorEmbedder())
        ).collect()


def test_build_vector_index(spark, folder):
    index_rows = collect_sorted_tuples(indexing.build_vector_index(spark, folder))
    assert [row[:4] for row in index_rows] == sorted(
        tuple(row.values()) for row in read_rows(folder, "doc_chunks")
    )
    for *_, content, embedding in index_rows:
        assert_embedding_matches(content, embedding)


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_build_index_rejects_duplicate_or_null_keys(warehouse, table, ids):
    with pytest.raises(ValueError, match="unique and never null"):
        jobs.build_index(
            warehouse,
            table("doc_chunks", [(key, "r", None, "a") for key in ids]),
            EMBEDDER,
        )


def test_build_index_is_atomic_and_idempotent(warehouse, frame, stop_before):
    chunks_df = frame(
        "code string, retriever string, body string",
        [("x", "guides", "a"), ("y", "api", "b")],
    )
    stop_before("chunk_index")
    with pytest.raises(SimulatedCrash):
        jobs.build_index(warehouse, chunks_df, EMBEDDER, key="code", text="body")
    assert not warehouse.table("chunk_index").exists()
    index_rows = collect_sorted_tuples(
        jobs.sync_index(warehouse, chunks_df, EMBEDDER, key="code", text="body")
    )
    assert (
        collect_sorted_tuples(
            jobs.build_index(
                warehouse, chunks_df, make_strict_embedder(), key="code", text="body"
            )
        )
        == index_rows
    )
    assert collect_sorted_tuples(
        warehouse.table("chunk_index").read_partition("api"), "code"
    ) == [("y",)]


def test_sync_vector_index(spark, folder):
    chunks_by_id = {row["id"]: row for row in read_rows(folder, "doc_chunks")}
    index_by_id = {row["id"]: row for row in read_rows(folder, "chunk_index")}
    synced_rows = indexing.sync_vector_index(spark, folder).toArrow().to_pylist()
    assert sorted(row["id"] for row in synced_rows) == sorted(chunks_by_id)
    for row in synced_rows:
        chunk = chunks_by_id[row["id"]]
        existing = index_by_id.get(row["id"])
        assert chunk.items() <= row.items()
        if existing is None or existing["content"] != chunk["content"]:
            assert row["action"] == ("reembedded" if existing else "inserted")
            assert_embedding_matches(row["content"], row["embedding"])
        else:
            assert row["action"] == (
                "kept" if chunk.items() <= existing.items() else "relabelled"
            )
            assert repr(row["embedding"]) == repr(existing["embedding"])


def test_sync_embeds_only_changed_content_and_recovers_from_crash(
    warehouse, table, stop_before
):
    initial_df = table(
        "doc_chunks",
        [(1, "r", "u", "same"), (2, "r", "u", "old"), (3, "r", "u", "gone")],
    )
    updated_df = table(
        "doc_chunks",
        [(1, "moved", None, "same"), (2, "r", "u", "edited"), (4, "r", "u", "added")],
    )
    initial_rows = collect_sorted_tuples(
        jobs.sync_index(warehouse, initial_df, EMBEDDER)
    )
    stop_before("chunk_index")
    with pytest.raises(SimulatedCrash):
        jobs.sync_index(warehouse, updated_df, make_strict_embedder("edited", "added"))
    assert collect_sorted_tuples(warehouse.table("chunk_index").read()) == initial_rows
    synced_rows = collect_sorted_tuples(
        jobs.sync_index(warehouse, updated_df, make_strict_embedder("edited", "added"))
    )
    assert synced_rows == collect_sorted_tuples(
        operators.with_embeddings(updated_df, EMBEDDER)
    )
    assert (
        collect_sorted_tuples(
            jobs.sync_index(warehouse, updated_df, make_strict_embedder())
        )
        == synced_rows
    )
    with pytest.raises(Exception, match="AssertionError"):
        jobs.sync_index(
            warehouse, updated_df, make_strict_embedder(name="another model")
        )


def test_sync_rewrites_only_files_with_changed_rows(warehouse, table):
    def sync_and_list_files(*contents):
        chunks_df = table(
            "doc_chunks",
            [
                (key, f"retriever {key}", None, text)
                for key, text in enumerate(contents)
            ],
        )
        jobs.sync_index(warehouse, chunks_df, EMBEDDER, table=table_name)
        assert collect_sorted_tuples(
            warehouse.spark.table(table_name), "id", "content"
        ) == list(enumerate(contents))
        return set(warehouse.table(table_name).read().inputFiles())

    table_name = "spark_catalog.synced.chunk_index"
    initial_files = sync_and_list_files(*"abc")
    files_after_update = sync_and_list_files(*"aBc")
    files_after_delete = sync_and_list_files(*"aB")
    assert (
        len(initial_files & files_after_update) == 2
        and files_after_delete < files_after_update
        and collect_sorted_tuples(jobs.get_last_sync_changes(warehouse, table_name))
        == [(2, "deleted")]
    )


def test_update_is_skipped_only_if_last_sync_used_same_source_table(warehouse, table):
    for table_name in ("first", "second"):
        warehouse.table(table_name).replace(
            table("doc_chunks", [(1, "r", None, table_name)])
        )
        assert collect_sorted_tuples(
            jobs.update_index(warehouse, EMBEDDER, table_name), "content"
        ) == [(table_name,)]
    jobs.sync_index(warehouse, warehouse.read("first"), EMBEDDER)
    assert collect_sorted_tuples(
        jobs.update_index(warehouse, EMBEDDER, "second"), "content"
    ) == [("second",)]
    synced_version = warehouse.table(jobs.INDEX_TABLE).latest()
    jobs.update_index(warehouse, EMBEDDER, "second")
    assert warehouse.table(jobs.INDEX_TABLE).latest() == synced_version


def test_index_rejects_mismatched_embedding_model(warehouse, table):
    jobs.build_index(warehouse, table("doc_chunks", [(1, "r", None, "text")]), EMBEDDER)
    jobs.require_same_embedding_model(warehouse, EMBEDDER)
    jobs.require_same_embedding_model(
        warehouse, EMBEDDER, "spark_catalog.elsewhere.chunk_index"
    )
    with pytest.raises(ValueError, match=f"embedded by {EMBEDDER.name}"):
        jobs.require_same_embedding_model(warehouse, HashingEmbedder(word_pairs=True))


def test_embedding_failure_affects_only_the_failing_row(warehouse, table):
    def failing_embedder(texts):
        assert "poison" not in texts
        return EMBEDDER(texts)

    failing_embedder.name, failing_embedder.dimensions = (
        EMBEDDER.name,
        EMBEDDER.dimensions,
    )
    chunks_df = table(
        "doc_chunks",
        [(key, "r", None, text) for key, text in enumerate(["a", "poison", "b"])],
    ).coalesce(1)
    assert collect_sorted_tuples(
        jobs.build_index(warehouse, chunks_df, failing_embedder).filter(
            "embedding is null"
        ),
        "id",
    ) == [(1,)]
    retried_df = jobs.sync_index(
        warehouse, chunks_df, make_strict_embedder("poison"), retry_failed=True
    )
    assert collect_sorted_tuples(retried_df) == collect_sorted_tuples(
        operators.with_embeddings(chunks_df, EMBEDDER)
    )


def test_apply_change_feed_is_idempotent(warehouse, table):
    change_events = [
        (1, "delete", 5, None),
        (1, "insert", 5, "back"),
        (2, "update_postimage", 3, "late"),
        (2, "delete", 4, None),
        (3, "insert", 2, "weaker"),
        (3, "update_postimage", 2, None),
        (3, "update_preimage", 9, "ignored"),
    ]
    rows = [
        (key, "r", None, text, change_type, version, at(1))
        for key, change_type, version, text in change_events
    ]
    changes_df = table("chunk_changes", rows)
    for _ in range(2):
        merged_df = jobs.apply_change_feed(warehouse, changes_df)
        assert collect_sorted_tuples(merged_df, "id", "content", "commit_version") == [
            (1, "back", 5),
            (3, None, 2),
        ]
    jobs.apply_change_feed(warehouse, changes_df.limit(0))
    assert warehouse.table("doc_chunks").note(jobs.LAST_COMMIT_VERSION) == 9


def test_validation_normalizes_valid_vectors_and_quarantines_invalid_ones(
    warehouse, table
):
    index_df = table(
        "chunk_index",
        [(1, "r", None, None, [3.0, 4.0]), (2, "r", None, None, [0.0, 0.0])],
    )
    jobs.validate_index(warehouse, index_df, dimensions=2)
    assert collect_sorted_tuples(
        warehouse.table("usable_index").read(), "id", "embedding"
    ) == [(1, pytest.approx((0.6, 0.8)))]
    assert collect_sorted_tuples(
        warehouse.table("index_quarantine").read(), "id", "verdict"
    ) == [(2, "zero")]


def test_stream_index_sync(spark, folder):
    index_df = indexing.stream_index_sync(spark, folder)
    expected_sql = (
        f"SELECT * EXCLUDE (commit_version) FROM ({indexing_sql.APPLY_CHUNK_CHANGES})"
    )
    assert_matches_sql(index_df.drop("embedding"), expected_sql, folder)
    for content, embedding in collect_sorted_tuples(index_df, "content", "embedding"):
        assert_embedding_matches(content, embedding)


def test_stream_compaction_bounds_file_count_and_removes_superseded_rows(
    spark, folder, caplog
):
    with caplog.at_level("INFO", "ragloom.streaming.corpus"):
        assert_matches_sql(
            indexing.stream_compaction(spark, folder),
            indexing_sql.APPLY_CHUNK_CHANGES,
            folder,
        )
    _, file_counts, superseded_counts = zip(
        *[record.args for record in caplog.records if record.name.startswith("ragloom")]
    )
    assert (
        len(file_counts) >= 20
        and max(file_counts) <= 8
        and min(superseded_counts[10:]) == 0 < max(superseded_counts)
    )
