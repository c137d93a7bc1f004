"""Prediction jobs: run batch LLM inference over a table and cache each response."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.text import digest
from ragloom.identity import fingerprint_settings
from ragloom.models.chat import ChatModel
from ragloom.operators import agents, prediction, tool_usage
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.vector_search import NUM_RESULTS, find_nearest_chunks
from ragloom.sources.scratch import workspace
from ragloom.sources.tables import Table, Warehouse
from ragloom.validation import require_at_least

log = logging.getLogger(__name__)

# Adds response columns to a DataFrame of requests.
InferenceFn = Callable[[DataFrame], DataFrame]

_MODEL_IDENTITY_COLUMN = "asker"


@dataclass(frozen=True)
class Persistence:
    """Settings for checkpointing the results of expensive model calls.

    Requests are processed and written in at most ``max_parts`` batches of about ``part_rows`` rows. Each write has a
    fixed overhead, such as a scan of an agent's corpus, so fast batches are combined: as many as fit into
    ``write_seconds`` at the previous write's throughput. An interruption therefore loses one batch, or about that many
    seconds of work. Failed calls are stored with their error and retried only if ``retry_failed`` is set.
    """

    part_rows: int = 20_000
    max_parts: int = 100
    retry_failed: bool = False
    write_seconds: int = 120

    def __post_init__(self) -> None:
        require_at_least(1, part_rows=self.part_rows, max_parts=self.max_parts)
        require_at_least(0, write_seconds=self.write_seconds)


def run_cached_inference(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    infer: InferenceFn,
    model_identity: str,
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Run ``infer`` on uncached rows, append the results to ``table``, and return the stored responses for all rows.

    ``model_identity`` scopes the cache. It identifies the model and every setting that affects a response.
    """
    keys = list(keys)
    is_same_model = F.col(_MODEL_IDENTITY_COLUMN) == model_identity
    uncached = df
    snapshot = table.version()
    if snapshot:
        if persistence.retry_failed:
            _delete_failed_replies(
                table,
                df.select(*keys, F.lit(model_identity).alias(_MODEL_IDENTITY_COLUMN)),
            )
        uncached = df.join(table.read().filter(is_same_model), keys, "left_anti")
    with workspace(df.sparkSession) as store:
        uncached = store(uncached)
        n_batches = min(
            persistence.max_parts, -(-uncached.count() // persistence.part_rows)
        )
        batch_id, n_done, batches_per_write = (
            F.pmod(F.xxhash64(*keys), F.lit(n_batches)),
            0,
            1,
        )
        # Create the table even if the input is empty.
        while n_done < (n_batches if snapshot else max(n_batches, 1)):
            start_time = time.perf_counter()
            batch = (
                uncached.filter(
                    batch_id.between(n_done, n_done + batches_per_write - 1)
                )
                if n_batches > 1
                else uncached
            )
            table.append(
                infer(batch).withColumn(_MODEL_IDENTITY_COLUMN, F.lit(model_identity))
            )
            n_done += batches_per_write
            batches_per_write = max(
                1,
                int(
                    batches_per_write
                    * persistence.write_seconds
                    / (time.perf_counter() - start_time)
                ),
            )
    stored = table.read().filter(is_same_model).drop(_MODEL_IDENTITY_COLUMN)
    return (
        stored.join(df, keys, "left_semi").select(stored.columns)
        if snapshot
        else stored
    )


def predict_with_context(
    warehouse: Warehouse,
    questions: DataFrame,
    index: DataFrame,
    model: ChatModel,
    *,
    dimensions: int,
    k: int = NUM_RESULTS,
    table: str = "predictions",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Answer each non-null ``request`` with the content of its retriever's ``k`` nearest chunks as context.

    A cached answer is invalidated when the question's text, retriever or embedding changes.
    """
    keys = ["question_id", "request_key"]

    def infer(batch: DataFrame) -> DataFrame:
        chunks_with_content = index.dropna(subset=["content"])
        hits = find_nearest_chunks(
            batch, chunks_with_content, dimensions=dimensions, k=k, columns=["content"]
        )
        requests = batch.select(*keys, F.col("request").alias("question"))
        return prediction.answer(
            prediction.with_context(requests, hits, "question_id"),
            model,
            passages="passages",
        )

    request_key = digest(F.to_json(F.struct("request", "retriever", "embedding")))
    valid_questions = questions.dropna(subset=["request"]).withColumn(
        "request_key", request_key
    )
    model_identity = fingerprint_settings(model.identity, dimensions, k)
    return run_cached_inference(
        warehouse.table(table),
        valid_questions,
        keys,
        infer,
        model_identity,
        persistence,
    ).drop("request_key")


def answer_column(
    warehouse: Warehouse,
    df: DataFrame,
    model: ChatModel,
    *,
    text: str,
    table: str = "replies",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Add a cached ``answer`` to each row's text, generated without retrieval, or an ``error`` if the call failed."""
    infer = partial(prediction.answer, model=model, question=text)
    return _infer_per_distinct_text(
        warehouse.table(table), df, text, infer, model.identity, persistence
    )


def summarize_column(
    warehouse: Warehouse,
    df: DataFrame,
    model: ChatModel,
    *,
    max_words: int,
    text: str = "content",
    table: str = "summaries",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Add a cached ``summary`` of each row's text, or an ``error`` if the call failed."""
    infer = partial(prediction.summarize, model=model, text=text, max_words=max_words)
    model_identity = fingerprint_settings(model.identity, max_words)
    return _infer_per_distinct_text(
        warehouse.table(table), df, text, infer, model_identity, persistence
    )


def translate_column(
    warehouse: Warehouse,
    df: DataFrame,
    model: ChatModel,
    *,
    language: str,
    text: str = "content",
    table: str = "translations",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Add a cached ``translation`` of each row's text, or an ``error`` if the call failed."""
    infer = partial(prediction.translate, model=model, text=text, language=language)
    model_identity = fingerprint_settings(model.identity, language)
    return _infer_per_distinct_text(
        warehouse.table(table), df, text, infer, model_identity, persistence
    )


def answer_with_agents(
    warehouse: Warehouse,
    questions: DataFrame,
    team: Sequence[agents.Agent],
    *,
    routed: bool = False,
    table: str = "conversations",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Answer each distinct ``question`` with a team of tool-calling agents and cache the conversation."""
    infer = partial(agents.run_agents, team=team, routed=routed)
    team_identity = fingerprint_settings([agent.identity for agent in team], routed)
    return run_cached_inference(
        warehouse.table(table),
        questions,
        ["question"],
        infer,
        team_identity,
        persistence,
    )


def judge_tool_requirements(
    warehouse: Warehouse,
    questions: DataFrame,
    judge: ChatModel,
    tools: Mapping[str, str] = tool_usage.TOOL_CATALOGUE,
    *,
    table: str = "requirement_replies",
    persistence: Persistence = Persistence(),
) -> DataFrame:
    """Cache the judge's response for each distinct ``question`` and tool pair, and return the parsed verdicts."""
    prompts = tool_usage.build_requirement_prompts(questions, tools)
    infer = partial(prediction.answer, model=judge, question="prompt")
    responses = run_cached_inference(
        warehouse.table(table), prompts, ["prompt"], infer, judge.identity, persistence
    )
    verdicts = tool_usage.parse_requirements(responses)
    log.info(
        "%d verdicts and %d judge errors",
        *verdicts.agg(F.count("required"), F.count("error")).first(),
    )
    return verdicts


def _infer_per_distinct_text(
    table: Table,
    df: DataFrame,
    text: str,
    infer: InferenceFn,
    model_identity: str,
    persistence: Persistence,
) -> DataFrame:
    """Run inference once per distinct text, so duplicates share one call and a changed text triggers a new one."""
    keyed = df.withColumn("request_key", F.coalesce(digest(F.col(text)), F.lit(b"")))
    requests = keyed.select("request_key", text).distinct()
    responses = run_cached_inference(
        table, requests, ["request_key"], infer, model_identity, persistence
    )
    return skew_safe_join(keyed, responses.drop(text), "request_key").drop(
        "request_key"
    )


def _delete_failed_replies(table: Table, keys: DataFrame) -> None:
    snapshot = table.version()
    has_failed = F.isnotnull("error")
    stored = table.read(snapshot)
    if not stored.filter(has_failed).isEmpty():
        unmatched_failures = stored.filter(has_failed).join(
            keys, keys.columns, "left_anti"
        )
        table.replace(
            stored.filter(~has_failed).unionByName(unmatched_failures), only=snapshot
        )
