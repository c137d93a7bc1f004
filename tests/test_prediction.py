from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from ragloom.functions.tools import deploy_tools
from ragloom.models.chat import ChatModel
from ragloom.models.sql_tools import build_model_tools
from ragloom.operators import prediction as operators
from ragloom.plans import prediction
from ragloom.queries.prediction import translate_chunks
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)


def test_request_contains_user_message_context_and_model_settings(warehouse, table):
    def echo_request(request):
        return repr(
            (request.messages, request.context, request.max_tokens, request.temperature)
        )

    chunks = [("far", [0.0, 1]), ("near", [1.0, 0]), (None, [1.0, 0])]
    index = table(
        "chunk_index", [(key, "r", None, *chunk) for key, chunk in enumerate(chunks)]
    )
    questions = table("eval_questions", [(1, "Why?", None, "r", None, [1.0, 0])])
    result_df = prediction.predict_with_context(
        warehouse, questions, index, ChatModel(echo_request), dimensions=2
    )
    assert result_df.first().answer == repr(
        ([{"role": "user", "content": "Why?"}], ["near", "far"], 512, 0.01)
    )


def test_changed_question_with_same_id_invalidates_cached_answer(warehouse, table):
    index = table(
        "chunk_index",
        [(1, "r", None, "east", [1.0, 0]), (2, "r", None, "north", [0.0, 1])],
    )

    def run(attempt, inputs):
        def complete(request):
            return " ".join([attempt, request.messages[0]["content"], *request.context])

        rows = [
            (key, text, None, retriever, None, vector)
            for key, (text, retriever, vector) in enumerate(inputs)
        ]
        questions = table("eval_questions", rows)
        model = ChatModel(complete, name="one model")
        result_df = prediction.predict_with_context(
            warehouse, questions, index, model, dimensions=2, k=1
        )
        return [
            answer
            for _, answer in collect_sorted_tuples(result_df, "question_id", "answer")
        ]

    original = ("Why?", "r", [1.0, 0])
    assert run("old", [original] * 4) == ["old Why? east"] * 4
    edited = [
        original,
        ("How?", "r", [1.0, 0]),
        ("Why?", None, [1.0, 0]),
        ("Why?", "r", [0.0, 1]),
    ]
    assert run("new", edited) == [
        "old Why? east",
        "new How? east",
        "new Why?",
        "new Why? north",
    ]


@pytest.mark.parametrize("threads", [1, 4])
def test_model_errors_are_isolated_per_row(warehouse, frame, threads):
    def faulty_complete(request):
        return {"fine": "ok", "number": 7, "surrogate": "\ud800"}[
            request.messages[0]["content"]
        ]

    df = frame(
        "id int, text string", enumerate(["fine", "crash", "number", "surrogate", None])
    )
    result_df = prediction.answer_column(
        warehouse, df, ChatModel(faulty_complete, threads=threads), text="text"
    )
    outcomes = [
        (answer, error and error.partition(":")[0])
        for _, _, answer, error in collect_sorted_tuples(result_df)
    ]
    failures = [
        (None, error) for error in ("KeyError", "TypeError", "UnicodeEncodeError")
    ]
    assert outcomes == [("ok", None), *failures, (None, None)]


def test_resume_after_crash_computes_only_missing_answers(
    spark, warehouse, stop_before
):
    def run(attempt):
        def infer(df):
            return df.withColumn("attempt", F.lit(attempt))

        return prediction.run_cached_inference(
            warehouse.table("replies"), spark.range(50_000), ["id"], infer, "one model"
        )

    stop_before("replies", skip=1)
    with pytest.raises(SimulatedCrash):
        run(1)
    checkpointed_rows = collect_sorted_tuples(
        warehouse.table("replies").read(), "id", "attempt"
    )
    final_rows = collect_sorted_tuples(run(2))
    assert 0 < len(checkpointed_rows) < 50_000 and set(checkpointed_rows) < set(
        final_rows
    )
    assert [key for key, _ in final_rows] == list(range(50_000))


def test_cache_is_per_model_and_retrying_failures_is_opt_in(warehouse, frame):
    def run(complete, name=None, **options):
        df = frame("text string", [("a",), ("b",)])
        persistence = prediction.Persistence(**options)
        model = ChatModel(complete, name=name)
        return collect_sorted_tuples(
            prediction.answer_column(
                warehouse, df, model, text="text", persistence=persistence
            ),
            "answer",
        )

    assert (run(lambda request: "A"), run(lambda request: "B")) == (
        [("A",)] * 2,
        [("B",)] * 2,
    )
    assert run(
        lambda request: {"a": "first"}[request.messages[0]["content"]], "flaky"
    ) == [(None,), ("first",)]
    assert run(lambda request: "second", "flaky") == [(None,), ("first",)]
    assert run(lambda request: "third", "flaky", retry_failed=True) == [
        ("first",),
        ("third",),
    ]


def test_deploying_new_model_replaces_sql_tools(spark):
    session = spark.newSession()
    for reply in ("one two", "three four"):
        deploy_tools(session, build_model_tools(ChatModel(lambda request: reply)))
        result_df = session.sql(
            "SELECT ask_ai('{%s}'), summarize('a', 1), translate(' ', 'fr'), summarize('a', NULL)"
        )
        assert collect_sorted_tuples(result_df) == [
            (reply, reply.split()[0], None, None)
        ]


def test_summarize_enforces_word_limit_and_skips_blank_texts(warehouse, table):
    def complete_over_limit(request):
        assert (
            "at most 2 words" in request.messages[0]["content"]
            and request.messages[1]["content"].strip()
        )
        return "one  two three"

    chunks = table(
        "doc_chunks", [(1, "r", None, "text"), (2, "r", None, "\xa0"), (3, "r")]
    )
    result_df = prediction.summarize_column(
        warehouse, chunks, ChatModel(complete_over_limit), max_words=2
    )
    assert collect_sorted_tuples(result_df, "id", "summary", "error") == [
        (1, "one two", None),
        (2, None, None),
        (3, None, None),
    ]


def test_duplicate_texts_share_one_model_call(warehouse, table):
    chunks = table(
        "doc_chunks", [(key, "r", None, "the same notice") for key in range(20)]
    )
    result_df = prediction.summarize_column(
        warehouse, chunks, ChatModel(lambda request: uuid4().hex), max_words=2
    )
    summaries = collect_sorted_tuples(result_df, "summary")
    assert len(summaries) == 20 and len(set(summaries)) == 1


def test_retranslates_only_when_text_or_language_changes(warehouse, table):
    def run(reply, language, *texts):
        chunks = table(
            "doc_chunks", [(key, "r", None, text) for key, text in enumerate(texts)]
        )
        model = ChatModel(lambda request: reply, name="one model")
        return collect_sorted_tuples(
            prediction.translate_column(warehouse, chunks, model, language=language),
            "id",
            "translation",
        )

    run("first", "German", "same", "old", None)
    assert run("second", "German", "same", "edited", None) == [
        (0, "first"),
        (1, "second"),
        (2, None),
    ]
    assert run("third", "French", "same") == [(0, "third")]


def test_translate_chunks_round_trips(spark, folder):
    translations = dict(
        collect_sorted_tuples(translate_chunks(spark, folder), "id", "translation")
    )
    restored = {
        key: [word[::-1] for word in brute_force.tokenize(text or "")]
        for key, text in translations.items()
    }
    assert restored == {
        row["id"]: brute_force.tokenize(row["content"] or "")
        for row in read_rows(folder, "doc_chunks")
    }


def test_chain_stops_at_failed_stage_and_calls_each_model_once(frame):
    stages = {
        "first": ChatModel(
            lambda request: str(1 // len(request.messages[0]["content"]))
        ),
        "second": ChatModel(lambda request: f"saw {len(request.messages)}"),
    }
    chain_df = operators.run_stages(frame("question string", [("",), ("q",)]), stages)
    replies = collect_sorted_tuples(
        chain_df.filter("message_no > 0").select(
            "question", "stage", "content", F.isnotnull("error")
        )
    )
    assert replies == [
        ("", "first", None, True),
        ("", "second", None, True),
        ("q", "first", "1", False),
        ("q", "second", "saw 2", False),
    ]
    plan = get_executed_plan(chain_df)
    assert plan.count("ArrowEvalPython") == 2 and "Exchange" not in plan
