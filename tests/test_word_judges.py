from pyspark.sql import functions as F

from ragloom.operators import judging
from ragloom.operators.scoring import RetrievalGroundedness
from tests.support import assert_same_rows, get_executed_plan, settings


def count_exploded_rows(plan):
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if plan.nodeName() == "Generate"
        else 0
    )
    return node_row_count + sum(
        count_exploded_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_groundedness_tokenizes_answer_once_without_exploding_words(
    spark, frame, tmp_path
):
    text = " ".join(f"w{i}" for i in range(200))
    path = str(tmp_path / "records")
    rows = [(str(record_id), {"response": text}, [text] * 5) for record_id in range(10)]
    frame(
        "record_id string, outputs struct<response:string>, passages array<string>",
        rows,
    ).write.parquet(path)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scores_df = RetrievalGroundedness()(spark.read.parquet(path))
        plan = get_executed_plan(scores_df)
    assert (
        50 <= count_exploded_rows(scores_df._jdf.queryExecution().executedPlan()) <= 150
    )
    assert plan.count("regexp_extract_all") == 2
    assert_same_rows(
        scores_df, [(str(record_id), True, None) for record_id in range(10)]
    )


def test_answer_support_is_independent_of_n_passages_column(frame):
    # The answers and passages are synthetic test data.
    answer_rows = [
        ("few", "A b c d e"),
        ("many", "a b c"),
        ("alone", "a"),
        ("silent", None),
        (None, "a b"),
    ]
    answers_df = frame(
        "record_id string, answer string",
        [*answer_rows, ("twice", "a b"), ("twice", "b c d")],
    )
    passage_rows = [("few", text, 3) for text in ("a B b", "b c d x", None)] + [
        ("many", f"a x{i}", 99) for i in range(99)
    ]
    passage_rows += [
        ("silent", "a", 1),
        (None, "a", 1),
        ("unasked", "a", 1),
        ("twice", "a b", 1),
        ("twice", "b d", None),
    ]
    passages_df = frame(
        "record_id string, content string, n_passages int", passage_rows
    )
    expected = [
        ("few", 5, 4, True, None),
        ("many", 3, 1, False, None),
        ("alone", 1, 0, False, None),
        ("silent", 0, 0, None, None),
        (None, 2, 0, False, None),
        ("twice", 3, 3, True, None),
    ]
    for variant_df in (
        passages_df,
        passages_df.drop("n_passages"),
        passages_df.withColumn("n_passages", F.lit(1)),
    ):
        assert_same_rows(
            judging.supports_answer_words(answers_df, variant_df), expected
        )
