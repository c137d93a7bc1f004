import numpy as np

from ragloom.operators.cell_search import CellIndex
from tests.support import collect_sorted_tuples


def test_cell_count_scales_with_index_size_and_preserves_recall(frame):
    rng = np.random.default_rng(0)
    vectors, query_vectors = (
        rng.normal(size=(count, 4)).astype(np.float32) for count in (12_000, 100)
    )
    index = CellIndex.build(
        frame("id long, embedding array<float>", list(enumerate(vectors.tolist()))), 4
    )
    assert 64 < index.cells.count() < 100 and index.rows.count() == 12_000

    exact_neighbors = np.argsort(
        -query_vectors @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T,
        axis=1,
    )[:, :5]
    questions = frame(
        "question_id long, embedding array<float>",
        list(enumerate(query_vectors.tolist())),
    )
    hits = collect_sorted_tuples(
        index.search(questions, recall=0.95), "question_id", "id"
    )
    assert (
        len(hits) == 500
        and np.mean(
            [hit_id in exact_neighbors[question_id] for question_id, hit_id in hits]
        )
        >= 0.95
    )
