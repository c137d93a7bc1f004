import numpy as np

from ragloom.operators.retrievers import KeywordRetriever


def test_query_with_only_common_words_fully_scores_few_chunks(spark, table):
    rng = np.random.default_rng(0)
    common_words = [f"w{i}" for i in range(20)]
    chunks = table(
        "doc_chunks",
        [
            (chunk_id, "r", None, " ".join(rng.choice(common_words, 30)))
            for chunk_id in range(2000)
        ],
    )
    questions = table(
        "eval_questions",
        [
            (question_id, " ".join(rng.choice(common_words, 8, replace=False)))
            for question_id in range(50)
        ],
    )
    scored_pairs = spark.sparkContext.accumulator(0)
    assert (
        KeywordRetriever.over(chunks)
        .index.search(questions, scored_pairs=scored_pairs)
        .count()
        == 50 * 5
    )
    assert scored_pairs.value <= 50 * 20
