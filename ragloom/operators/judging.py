"""Evaluate retrieval for relevance (passages match the query) and groundedness (passages support the answer).

A failed judge call returns an error and a null verdict, so an outage never lowers the agent's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.expressions import let
from ragloom.functions.text import parse_judge_label, strip, extract_words, words
from ragloom.models import prompts
from ragloom.models.chat import ChatModel
from ragloom.operators import spans as span_log
from ragloom.operators import traces
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.numbering import number_within_groups

# Takes a query and a passage, and returns struct(verdict boolean, error string).
RelevanceJudge = Callable[[Column, Column], Column]
# Takes ``record_id, answer`` rows and ``record_id, content`` passages; returns ``record_id, grounded, error`` per answer.
# The passages may include ``n_passages``, the number of passages in their record.
GroundednessJudge = Callable[[DataFrame, DataFrame], DataFrame]

_PASSAGE_SEPARATOR = "\n\n"
_SMALL_CONTEXT_MAX_PASSAGES = 64


def shares_query_words(query: Column, passage: Column) -> Column:
    """Judge relevance offline: the passage must contain at least one, and at least half, of the query's words."""

    def has_min_overlap(query_words: Column) -> Column:
        return 2 * F.size(_intersect_words(passage, query_words)) >= F.greatest(
            F.size(query_words), F.lit(1)
        )

    return F.struct(
        let(words(query), has_min_overlap).alias("verdict"),
        F.lit(None).cast("string").alias("error"),
    )


def supports_answer_words(answers: DataFrame, passages: DataFrame) -> DataFrame:
    """Judge groundedness offline: the passages together must contain at least 80% of the answer's words.

    Also returns ``n_words`` and ``n_supported``. Each passage is intersected with the answer's words before
    aggregation, so a record's full context is never collected in one place. Records known to have few passages
    aggregate whole arrays. All others are exploded into words, which bounds the aggregation state per record.
    """
    is_small_context = (
        F.zeroifnull("n_passages").between(1, _SMALL_CONTEXT_MAX_PASSAGES)
        if "n_passages" in passages.columns
        else F.lit(False)
    )
    # A placeholder passage keeps every answer in the join, even one with a null id, so it is tokenized only once.
    join_key = F.struct("record_id").alias("record")
    keyed_passages = passages.dropna(subset=["record_id"]).select(
        join_key, "content", is_small_context.alias("few")
    )
    padded_passages = keyed_passages.unionByName(
        answers.select(join_key).distinct(), allowMissingColumns=True
    )
    joined_df = skew_safe_join(
        padded_passages,
        answers.select(join_key, words(F.col("answer")).alias("claimed")),
        "record",
    )
    words_to_collect, words_to_explode = (
        F.when(F.col("few") == is_small, F.col("found")) for is_small in (True, False)
    )
    supported_words = F.array_union(
        F.flatten(F.collect_set("listed")), F.collect_set("word")
    )
    counts = (
        joined_df.withColumn(
            "found", _intersect_words(F.col("content"), F.col("claimed"))
        )
        .select(
            "record.record_id",
            F.size("claimed").alias("n_words"),
            words_to_collect.alias("listed"),
            words_to_explode.alias("loose"),
        )
        .select(
            "record_id", "n_words", "listed", F.explode_outer("loose").alias("word")
        )
        .groupBy("record_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(supported_words).alias("n_supported"),
        )
    )
    grounded = F.when(
        F.col("n_words") > 0, 5 * F.col("n_supported") >= 4 * F.col("n_words")
    )
    return counts.withColumns(
        {"grounded": grounded, "error": F.lit(None).cast("string")}
    )


@dataclass(frozen=True)
class ModelRelevanceJudge:
    """Judges each passage's relevance with an LLM. A null passage is marked not relevant without a model call."""

    model: ChatModel

    def __call__(self, query: Column, passage: Column) -> Column:
        reply = self.model.reply(prompts.relevance(query, passage))
        not_relevant = F.struct(
            F.lit(False).alias("verdict"), F.lit(None).cast("string").alias("error")
        )
        return F.when(passage.isNull(), not_relevant).otherwise(
            _parse_verdict(reply, "relevant")
        )


@dataclass(frozen=True)
class ModelGroundednessJudge:
    """Judges each answer's groundedness with an LLM.

    A context that is too long for the model is split into windows, and the answer is judged sentence by sentence.
    The answer is then grounded if every sentence is supported by at least one window.
    """

    model: ChatModel
    max_context_characters: int = 400_000

    def __call__(self, answers: DataFrame, passages: DataFrame) -> DataFrame:
        sentences = F.split(strip(F.col("answer")), r"(?U)(?<=[.!?])\s+")
        claim = F.explode_outer(
            F.when(F.col("is_cut"), sentences).otherwise(F.array("answer"))
        ).alias("claim")
        claims = skew_safe_join(
            self._windows(passages), answers, "record_id", "right"
        ).select("*", claim)
        prompt = prompts.build_groundedness_prompt(
            F.col("claim"), F.coalesce("context", F.lit(""))
        )
        judged_df = claims.withColumn(
            "judged", _parse_verdict(self.model.reply(prompt), "grounded")
        )

        # Report a failed call only if the successful calls do not already determine the verdict.
        error = F.max(F.when(F.isnotnull("claim"), F.col("judged.error")))
        supported = F.when(
            F.bool_or("judged.verdict") | error.isNull(), F.bool_or("judged.verdict")
        )
        claim_verdicts = judged_df.groupBy("record_id", "claim").agg(
            supported.alias("supported"), error.alias("error")
        )
        grounded = F.when(
            ~F.bool_and("supported") | (F.count("supported") == F.count("*")),
            F.bool_and("supported"),
        )
        error = F.when(grounded.isNull(), F.max("error"))
        return claim_verdicts.groupBy("record_id").agg(
            grounded.alias("grounded"), error.alias("error")
        )

    def _windows(self, passages: DataFrame) -> DataFrame:
        """Pack each record's distinct passages into windows that fit the model's context limit.

        Returns ``record_id, context, is_cut``.
        """
        limit = self.max_context_characters
        segment = F.explode(
            F.regexp_extract_all("content", F.lit(f"(?s).{{1,{limit}}}+"), 0)
        ).alias("piece")
        segments = passages.select("record_id", segment).dropna().distinct()
        segments = number_within_groups(
            segments, "record_id", [F.xxhash64("piece")], "number"
        )
        # Each segment's size includes a trailing separator. A window's last segment has none, so add one to the capacity.
        size = F.length("piece") + len(_PASSAGE_SEPARATOR)
        capacity = limit + len(_PASSAGE_SEPARATOR)
        exceeds_limit = F.sum(size) > capacity
        segments_per_window = F.floor(capacity / F.max(size))
        sizes = segments.groupBy("record_id").agg(
            exceeds_limit.alias("is_cut"), segments_per_window.alias("per_window")
        )
        window_id = F.when(
            F.col("is_cut"), F.floor(F.col("number") / F.col("per_window"))
        ).alias("window")
        context = F.array_join(
            F.sort_array(F.collect_list("piece")), _PASSAGE_SEPARATOR
        ).alias("context")
        return (
            skew_safe_join(segments, sizes, "record_id")
            .groupBy("record_id", "is_cut", window_id)
            .agg(context)
        )


def relevance(
    retrievals: DataFrame,
    keys: Sequence[str],
    judge: RelevanceJudge = shares_query_words,
) -> DataFrame:
    """Compute ``*keys, n_results, n_relevant, relevance, error`` for rows with a ``query`` and a ``passages`` array.

    The counts are null if either input column is null. Passages that the judge failed on are excluded from both counts.
    """
    # Compute the flag before the explode, or every exploded row would carry a copy of the whole array.
    flagged_df = retrievals.withColumn(
        "readable", F.isnotnull("query") & F.isnotnull("passages")
    )
    exploded_passage = F.posexplode_outer(
        F.when(F.col("readable"), F.col("passages"))
    ).alias("place", "passage")
    results = flagged_df.select(*keys, "query", "readable", exploded_passage)
    judged_df = results.withColumn(
        "judged", F.when(F.isnotnull("place"), judge(F.col("query"), F.col("passage")))
    )
    n_results = F.count("judged.verdict")
    n_relevant = F.count_if("judged.verdict")
    return judged_df.groupBy(*keys).agg(
        F.when(F.bool_or("readable"), n_results).cast("int").alias("n_results"),
        F.when(F.bool_or("readable"), n_relevant).cast("int").alias("n_relevant"),
        F.try_divide(n_relevant, n_results).alias("relevance"),
        F.max("judged.error").alias("error"),
    )


def judge_span_relevance(
    spans: DataFrame, judge: RelevanceJudge = shares_query_words
) -> DataFrame:
    """Compute ``relevance`` for each distinct retriever span."""
    retrievals = span_log.parse_retriever_spans(spans).select(
        *span_log.SPAN_KEY, "query", F.col("results.content").alias("passages")
    )
    return relevance(
        retrievals.dropDuplicates(span_log.SPAN_KEY), span_log.SPAN_KEY, judge
    )


def judge_trace_groundedness(
    raw_traces: DataFrame,
    spans: DataFrame,
    judge: GroundednessJudge = supports_answer_words,
) -> DataFrame:
    """Judge the groundedness of the answer in each trace that has a retriever span, keyed by ``trace_id``."""
    record_id = F.col("trace_id").alias("record_id")
    retrieval_trace_ids = (
        spans.filter(F.col("span_type") == span_log.RETRIEVER)
        .select(record_id)
        .distinct()
    )
    answers = traces.extract_answers(raw_traces).select(
        F.col("request_id").alias("record_id"), "answer"
    )
    passages = span_log.get_retrieved_results(spans).select(record_id, "content")
    return judge(
        answers.join(retrieval_trace_ids, "record_id"), passages
    ).withColumnRenamed("record_id", "trace_id")


def _intersect_words(text: Column, target_words: Column) -> Column:
    return F.array_intersect(extract_words(text), target_words)


def _parse_verdict(reply: Column, label: str) -> Column:
    def parse_reply(outcome: Column) -> Column:
        verdict = parse_judge_label(outcome["result"], label, f"not_{label}")
        error = F.when(
            verdict.isNull(),
            F.coalesce(outcome["error"], F.lit("the reply holds no label")),
        )
        return F.struct(verdict.alias("verdict"), error.alias("error"))

    return let(reply, parse_reply)
