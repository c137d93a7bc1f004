import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ragloom.models.embedding import HashingEmbedder
from ragloom.operators import cell_search, topk
from ragloom.operators.cell_search import CellIndex
from ragloom.operators.cells import CellConfig
from ragloom.operators.keyword_search import KeywordIndex, build_vocabulary
from ragloom.operators.retrievers import (
    ApproximateRetriever,
    KeywordRetriever,
    VectorRetriever,
)
from ragloom.operators.vector_search import cosine_scorer, find_nearest_chunks
from ragloom.plans.index import (
    get_or_build_cell_index,
    load_cell_index,
    partition_by_cell,
)
from ragloom.queries import indexing, retrieval
from ragloom.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    count_scanned_rows,
    collect_sorted_tuples,
)

SMALL_TILE_LIMITS = topk.SearchLimits(
    broadcast_bytes=0, tile_queries=16, tile_items=1000
)
INDEX_SCHEMA = "id long, retriever string, embedding array<float>"
QUESTIONS_SCHEMA = "question_id long, retriever string, embedding array<float>"


def unit(vector):
    return np.array(vector, np.float64) / np.linalg.norm(np.array(vector, np.float64))


def usable(folder, table_name, key_column):
    """Return ``key -> (retriever, unit vector)`` for the rows that have a valid embedding."""
    rows = [
        row
        for row in read_rows(folder, table_name)
        if len(row["embedding"] or ()) == 64
    ]
    rows = [row for row in rows if None not in row["embedding"]]
    rows = [
        row
        for row in rows
        if all(map(math.isfinite, row["embedding"])) and any(row["embedding"])
    ]
    return {row[key_column]: (row["retriever"], unit(row["embedding"])) for row in rows}


def best(scores, k=5):
    return sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:k]


def make_skewed_rows(count, seed):
    """Generate skewed rows: a third share one vector, and most share one retriever."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 4)).astype(np.float32)
    vectors[: count // 3] = [1, 2, 3, 4]
    retrievers = rng.choice(["hot", "cold", f"only-{seed}"], count, p=[0.9, 0.05, 0.05])
    return list(
        zip(rng.permutation(count).tolist(), retrievers.tolist(), vectors.tolist())
    )


@pytest.mark.parametrize(
    "limits", [topk.SearchLimits(), SMALL_TILE_LIMITS], ids=["broadcast", "tiles"]
)
def test_exact_search_matches_brute_force(frame, limits):
    chunks = [*make_skewed_rows(3000, 1), (-1, "tiny", [1.0, 0, 0, 0])]
    questions = [*make_skewed_rows(60, 2), (-1, "tiny", [-2.0, 0, 0, 0])]
    invalid_rows = [
        (-2, "hot", None),
        (-3, "hot", [0.0] * 4),
        (-4, "hot", [1.0]),
        (-5, None, [1.0] * 4),
    ]
    expected = []
    for question_id, retriever, vector in questions:
        scores = {
            key: float(unit(vector) @ unit(chunk_vector))
            for key, chunk_retriever, chunk_vector in chunks
            if chunk_retriever == retriever
        }
        expected += [
            (question_id, rank, key, scores[key])
            for rank, key in enumerate(best(scores, 3), 1)
        ]
    questions_df = frame(QUESTIONS_SCHEMA, questions + invalid_rows)
    index = frame(INDEX_SCHEMA, chunks + invalid_rows).coalesce(2)
    assert_same_rows(
        find_nearest_chunks(questions_df, index, dimensions=4, k=3, limits=limits),
        expected,
    )


@pytest.mark.parametrize("width", [1, 4, 640, 641, 5000])
def test_top_k_breaks_ties_by_lowest_column_index(width):
    scores = np.random.default_rng(width).integers(-300, 300, (50, width)) / 3e6
    expected = np.argsort(-np.rint(scores * 1e6), axis=1, kind="stable")[:, :5]
    np.testing.assert_array_equal(
        np.sort(topk._top_k_columns(scores, 5)), np.sort(expected)
    )


def test_skewed_group_is_searched_in_bounded_tiles(frame, monkeypatch):
    def size_checking_scorer(item_vectors):
        assert len(item_vectors) < 1200
        return cosine_scorer(item_vectors)

    monkeypatch.setattr(topk, "_MAX_BROADCAST_GROUPS", 0)
    queries = frame(
        "question_id long, group string, vector array<float>", make_skewed_rows(60, 1)
    )
    items = frame(
        "id long, group string, vector array<float>", make_skewed_rows(9000, 1)
    )
    assert (
        topk.top_k(
            queries,
            items,
            size_checking_scorer,
            keys=["question_id"],
            k=1,
            limits=SMALL_TILE_LIMITS,
        ).count()
        == 60
    )


def test_small_query_set_does_not_shuffle_index(spark, folder):
    questions, index = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("eval_questions", "chunk_index")
    )
    downstream_plan, upstream_plan = get_executed_plan(
        find_nearest_chunks(questions, index, dimensions=64)
    ).split("MapInArrow")
    assert (
        "WindowGroupLimit" in downstream_plan
        and "Exchange" not in upstream_plan
        and "content" not in upstream_plan
    )


def test_small_query_set_prunes_partitions_by_retriever(warehouse, frame):
    rows = [(key, f"retriever {key % 10}", [1.0, key]) for key in range(1000)]
    index = warehouse.table("index", partition_by="retriever").replace(
        frame(INDEX_SCHEMA, rows)
    )
    assert (
        count_scanned_rows(
            find_nearest_chunks(frame(QUESTIONS_SCHEMA, rows[:2]), index, dimensions=2)
        )
        == 200
    )


def assert_nearest_cells_assigned(points, cell_ids, distances):
    centroids = {
        cell_id: points[cell_ids == cell_id].mean(axis=0) for cell_id in set(cell_ids)
    }
    squared_distances = np.array(
        [
            [np.square(point - centroid).sum() for centroid in centroids.values()]
            for point in points
        ]
    )
    np.testing.assert_allclose(
        distances,
        [np.square(p - centroids[c]).sum() for p, c in zip(points, cell_ids)],
        atol=1e-7,
    )
    assert np.mean(distances <= squared_distances.min(axis=1) + 1e-6) >= 0.95


def test_train_index_cells(spark, folder):
    chunks = usable(folder, "chunk_index", "id")
    ids, retrievers, cell_ids, distances = map(
        np.array, zip(*collect_sorted_tuples(indexing.train_index_cells(spark, folder)))
    )
    assert dict(zip(ids, retrievers)) == {
        key: retriever for key, (retriever, _) in chunks.items()
    }
    assert set(cell_ids) <= set(range(16))
    points = np.array([chunks[key][1] for key in ids])
    assert_nearest_cells_assigned(points, cell_ids, distances)

    centroids = points[np.random.default_rng(0).choice(len(points), 16, replace=False)]
    for _ in range(100):
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        centroids = np.array(
            [
                points[squared_distances.argmin(axis=1) == cell_id].mean(axis=0)
                for cell_id in set(squared_distances.argmin(axis=1))
            ]
        )
    assert distances.sum() <= 1.05 * squared_distances.min(axis=1).sum()


def test_cells_converge_on_all_rows_regardless_of_row_order(frame):
    rows = make_skewed_rows(2000, 3)
    config = CellConfig(fan_out=8, block_rows=64)
    cell_index, reversed_index = (
        CellIndex.build(frame(INDEX_SCHEMA, input_rows), 4, 6, shape=config)
        for input_rows in (rows, rows[::-1])
    )
    assert collect_sorted_tuples(cell_index.cells) == collect_sorted_tuples(
        reversed_index.cells
    )
    vectors, cell_ids, distances = map(
        np.array,
        zip(*collect_sorted_tuples(cell_index.rows, "embedding", "cell", "distance")),
    )
    assert_nearest_cells_assigned(
        np.array([unit(vector) for vector in vectors]), cell_ids, distances
    )


def test_builds_tree_when_cell_count_exceeds_fan_out(frame):
    index = frame(INDEX_SCHEMA, make_skewed_rows(1500, 1))
    questions = frame(QUESTIONS_SCHEMA, make_skewed_rows(60, 2))
    tree = CellIndex.build(
        index, 4, shape=CellConfig(cell_rows=20, fan_out=32, block_rows=1500)
    )
    sizes = sorted(
        size for _, size in collect_sorted_tuples(tree.rows.groupBy("cell").count())
    )
    assert len(sizes) > 40 and sum(sizes) == 1500 and sizes[-2] < 80
    exact_hits = set(
        collect_sorted_tuples(
            find_nearest_chunks(questions, index, dimensions=4, within=None),
            "question_id",
            "id",
        )
    )
    approx_hits = set(
        collect_sorted_tuples(tree.search(questions, recall=0.9), "question_id", "id")
    )
    assert len(approx_hits) == len(exact_hits) and len(
        approx_hits & exact_hits
    ) >= 0.9 * len(exact_hits)


def test_persisted_cell_index_expands_search_until_k_hits(warehouse, frame):
    index = frame(INDEX_SCHEMA, make_skewed_rows(40, 1))
    questions = frame(QUESTIONS_SCHEMA, make_skewed_rows(20, 2))
    partition_by_cell(warehouse, index, dimensions=4, n_cells=12)
    cell_index = load_cell_index(warehouse)
    assert (
        warehouse.table("cell_index").read_partition(3).count()
        == cell_index.cells.filter("cell = 3").first()["size"]
    )
    exact_hits = collect_sorted_tuples(
        find_nearest_chunks(questions, index, dimensions=4, within=None, k=40)
    )
    assert_same_rows(
        cell_index.search(questions, recall=0.9, k=40, limits=SMALL_TILE_LIMITS),
        exact_hits,
    )
    assert_same_rows(cell_index.search(questions, recall=1, k=40), exact_hits)


def test_expanding_search_does_not_rescore_cells(frame, monkeypatch):
    def top_k_spy(queries, items, scorer, **options):
        if scorer is cosine_scorer:
            passes.append(collect_sorted_tuples(queries, "question_id", "cell"))
        return topk.top_k(queries, items, scorer, **options)

    passes = []
    index = frame(INDEX_SCHEMA, make_skewed_rows(40, 1))
    questions = frame(QUESTIONS_SCHEMA, make_skewed_rows(20, 2))
    monkeypatch.setattr(cell_search, "top_k", top_k_spy)
    hits = CellIndex.build(index, 4, n_cells=12).search(questions, recall=0.8, k=40)
    assert_same_rows(
        hits,
        collect_sorted_tuples(
            find_nearest_chunks(questions, index, dimensions=4, within=None, k=40)
        ),
    )
    assert len(passes) == 3 and set(
        Counter(probe for probes in passes for probe in probes).values()
    ) == {1}


def test_persisted_cell_index_is_reused_only_for_same_dimensions(warehouse, frame):
    with pytest.raises(FileNotFoundError, match="chunk_index"):
        get_or_build_cell_index(warehouse, dimensions=2)
    warehouse.table("chunk_index").replace(
        frame(INDEX_SCHEMA, [(1, "r", [1.0, 0]), (2, "r", [1.0, 0, 0])])
    )
    indexed_ids = [
        collect_sorted_tuples(
            get_or_build_cell_index(warehouse, dimensions=size).rows, "id"
        )
        for size in (2, 2, 3)
    ]
    assert indexed_ids == [[(1,)], [(1,)], [(2,)]]
    assert warehouse.table("chunk_index_cells").latest().number == 2


def test_duplicate_vectors_are_pruned_before_scoring(frame):
    index = frame(INDEX_SCHEMA, make_skewed_rows(900, 1))
    questions = frame(QUESTIONS_SCHEMA, make_skewed_rows(20, 2))
    cell_index = CellIndex.build(index, 4)
    limits = topk.SearchLimits(tile_items=100)
    assert cell_index._contenders(5, limits, materialize).count() == 900 - 300 + 5
    exact_hits = collect_sorted_tuples(
        find_nearest_chunks(questions, index, dimensions=4, within=None)
    )
    assert_same_rows(
        cell_index.search(questions, recall=0.99, limits=limits), exact_hits
    )


def test_approximate_search_within_retriever_returns_as_many_hits_as_exact(frame):
    chunks = [*make_skewed_rows(400, 1), (-1, "tiny", [1.0] * 4)]
    question_rows = [*make_skewed_rows(80, 2), (-1, "tiny", [-1.0] * 4)]
    index = frame(INDEX_SCHEMA, chunks)
    questions = frame(QUESTIONS_SCHEMA, question_rows)
    exact_hits = collect_sorted_tuples(
        find_nearest_chunks(questions, index, dimensions=4), "question_id", "rank", "id"
    )
    hits_df = CellIndex.build(
        index, 4, within="retriever", shape=CellConfig(cell_rows=20)
    ).search(questions, recall=0.9)
    approx_hits = collect_sorted_tuples(hits_df, "question_id", "rank", "id")
    assert [row[:2] for row in approx_hits] == [row[:2] for row in exact_hits] and len(
        set(approx_hits) & set(exact_hits)
    ) > 0.9 * len(exact_hits)
    retriever_by_chunk, retriever_by_question = (
        {key: retriever for key, retriever, _ in rows}
        for rows in (chunks, question_rows)
    )
    assert all(
        retriever_by_chunk[key] == retriever_by_question[question_id]
        for question_id, _, key in approx_hits
    )


def test_retrieve_top_k_approx(spark, folder):
    chunks = usable(folder, "chunk_index", "id")
    questions = usable(folder, "eval_questions", "question_id")
    hits = defaultdict(dict)
    for question_id, _, key, score in collect_sorted_tuples(
        retrieval.retrieve_top_k_approx(spark, folder)
    ):
        hits[question_id][key] = score
    num_correct = 0
    for question_id, (_, vector) in questions.items():
        scores = {
            key: vector @ chunk_vector for key, (_, chunk_vector) in chunks.items()
        }
        assert len(hits[question_id]) == 5 and list(hits[question_id]) == best(
            hits[question_id]
        )
        assert hits[question_id] == pytest.approx(
            {key: scores[key] for key in hits[question_id]}
        )
        num_correct += sum(
            score >= scores[best(scores)[-1]] - 1e-6
            for score in hits[question_id].values()
        )
    assert len(hits) == len(questions) and num_correct >= 0.95 * 5 * len(questions)


def test_retrieval_recall_by_probes(spark, folder):
    chunks = usable(folder, "chunk_index", "id")
    questions = usable(folder, "eval_questions", "question_id")
    cell_index = CellIndex.build(
        spark.read.parquet(f"{folder}/chunk_index.parquet"), 64, 16
    )
    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_tuples(cell_index.cells, "cell", "centre")
        ]
    )
    cell_by_chunk = {
        key: np.square(vector - centroids).sum(axis=1).argmin()
        for key, (_, vector) in chunks.items()
    }
    hit_probes, pair_probes = [], []
    for retriever, vector in questions.values():
        probe_ranks = np.square(vector - centroids).sum(axis=1).argsort().argsort() + 1
        scores = {
            key: vector @ chunk_vector
            for key, (chunk_retriever, chunk_vector) in chunks.items()
            if chunk_retriever == retriever
        }
        hit_probes += [probe_ranks[cell_by_chunk[key]] for key in best(scores)]
        pair_probes += [probe_ranks[cell_by_chunk[key]] for key in scores]
    expected = [
        (
            probes,
            len(hit_probes),
            np.mean(np.array(hit_probes) <= probes),
            np.mean(np.array(pair_probes) <= probes),
        )
        for probes in (1, 2, 4, 8, 16)
    ]
    assert_same_rows(retrieval.retrieval_recall_by_probes(spark, folder), expected)
    assert expected[2][2] > max(0.6, expected[2][3])


@pytest.mark.parametrize(
    "limits", [topk.SearchLimits(), SMALL_TILE_LIMITS], ids=["broadcast", "tiles"]
)
def test_keyword_search_matches_brute_force(table, limits):
    rng = np.random.default_rng(0)

    def sample_tokens(length):
        return [f"w{word_id}" for word_id in rng.zipf(1.5, length)]

    texts = [sample_tokens(length) for length in rng.integers(0, 12, 200)]
    queries = [
        *(sample_tokens(3) for _ in range(30)),
        [],
        ["unknown"],
        ["w1"],
        ["w1", "w2"],
        sample_tokens(60),
    ]
    doc_freq = Counter(word for text in texts for word in set(text))
    mean_length = np.mean([len(text) for text in texts])

    def bm25_term_score(word, text):
        idf = math.log(1 + (len(texts) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
        return (
            idf
            * text.count(word)
            * 2.2
            / (text.count(word) + 1.2 * (0.25 + 0.75 * len(text) / mean_length))
        )

    expected = []
    for question_id, query in enumerate(queries):
        scores = {
            key: float(sum(bm25_term_score(word, text) for word in set(query)))
            for key, text in enumerate(texts)
        }
        expected += [
            (question_id, rank, key, round(scores[key], 6))
            for rank, key in enumerate(best(scores), 1)
        ]
    chunks = table(
        "doc_chunks",
        [
            (-1, "r"),
            *((key, "r", None, " ".join(text)) for key, text in enumerate(texts)),
        ],
    )
    rows = [
        (question_id, " ".join(query).upper(), None, "r")
        for question_id, query in enumerate(queries)
    ]
    questions = table("eval_questions", [*rows, (-1, None, None, "r")])
    index = KeywordIndex.build(chunks, build_vocabulary(chunks), shard_chunks=30)
    assert_same_rows(index.search(questions, limits=limits), expected)


def test_keyword_search_prunes_chunks_that_cannot_reach_top_k(spark, table):
    chunks = table(
        "doc_chunks",
        [
            (key, "r", None, f"the usual words on topic{key // 10}")
            for key in range(2000)
        ],
    )
    questions = table(
        "eval_questions",
        [
            (topic_id, f"the words of topic{topic_id}", None, "r")
            for topic_id in range(200)
        ],
    )
    index = KeywordIndex.build(chunks, build_vocabulary(chunks))
    scored_pairs = spark.sparkContext.accumulator(0)
    hits = collect_sorted_tuples(
        index.search(questions, scored_pairs=scored_pairs), "question_id", "id"
    )
    assert hits == [
        (topic_id, 10 * topic_id + offset)
        for topic_id in range(200)
        for offset in range(5)
    ]
    assert scored_pairs.value == 200 * 10


def test_retrieve_by_text_finds_source_page(spark, folder):
    pages = {
        (row["retriever"], row["url"])
        for row in read_rows(folder, "doc_chunks")
        if row["content"] and row["url"]
    }
    hits = set(
        collect_sorted_tuples(
            retrieval.retrieve_by_text(spark, folder), "question_id", "url"
        )
    )
    questions = [
        row for row in read_rows(folder, "eval_questions") if row["request"] is not None
    ]
    answerable_questions = [
        row for row in questions if (row["retriever"], row["source_url"]) in pages
    ]
    assert (
        np.mean(
            [
                (row["question_id"], row["source_url"]) in hits
                for row in answerable_questions
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize("kind", ["vector", "approximate", "keyword"])
def test_retrievers_return_hits_for_all_queries_including_blank(table, frame, kind):
    contents = {1: "upload quota", 2: "ships", 3: " ", 4: None}
    chunks = table(
        "doc_chunks",
        [(key, f"retriever {key}", None, content) for key, content in contents.items()],
    )
    retriever = (
        KeywordRetriever.over(chunks)
        if kind == "keyword"
        else VectorRetriever.over(chunks, HashingEmbedder())
    )
    if kind == "approximate":
        retriever = ApproximateRetriever(
            CellIndex.build(retriever.index, 64), retriever.model, recall=0.9
        )
    hits = collect_sorted_tuples(
        retriever(frame("query string", [("Ships?",), ("",)])),
        "query",
        "rank",
        "id",
        "content",
    )
    for input_query in ("", "Ships?"):
        assert sorted(key for query, _, key, _ in hits if query == input_query) == [
            1,
            2,
            3,
        ]
    assert ("Ships?", 1, 2, "ships") in hits
