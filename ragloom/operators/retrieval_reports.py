"""Retrieval quality reports: hit rates, recall by probe count, and page usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.operators.cell_search import CellIndex
from ragloom.operators.cells import filter_valid_embeddings
from ragloom.operators.joins import skew_safe_join
from ragloom.operators.spans import get_retrieved_results
from ragloom.operators.vector_search import NUM_RESULTS, find_nearest_chunks
from ragloom.sources.scratch import materialize


def compute_hit_rates(
    questions: DataFrame, index: DataFrame, *, dimensions: int, k: int = NUM_RESULTS
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank per retriever, using ``source_url`` as the ground truth."""
    labelled_questions = filter_valid_embeddings(questions, dimensions).dropna(
        subset=["retriever", "source_url"]
    )
    hits = find_nearest_chunks(
        labelled_questions, index, dimensions=dimensions, k=k, columns=["url"]
    )
    best_ranks = (
        labelled_questions.join(hits, "question_id", "left")
        .groupBy("question_id", "retriever")
        .agg(
            F.min(F.when(F.col("url") == F.col("source_url"), F.col("rank"))).alias(
                "rank"
            )
        )
    )
    return best_ranks.groupBy("retriever").agg(
        F.count("*").alias("n_questions"),
        F.count("rank").alias("n_found"),
        (F.count("rank") / F.count("*")).alias("hit_rate"),
        F.avg(F.zeroifnull(1 / F.col("rank"))).alias("mrr"),
    )


def compute_recall_by_probes(
    questions: DataFrame, index: CellIndex, probes: Sequence[int], k: int = NUM_RESULTS
) -> DataFrame:
    """Compute recall against exact search and the fraction of candidates scanned for each probe count.

    A question's candidates are the chunks of its retriever. Chunk counts per retriever and cell are multiplied
    by the number of questions that probe the cell, which avoids materializing the question-chunk pairs.
    """
    question_retrievers = questions.select("question_id", "retriever")
    probed_cells = index.nearest_cells(
        questions, max(probes), ["question_id"], materialize
    ).join(question_retrievers, "question_id")
    exact_hits = find_nearest_chunks(
        questions, index.rows, dimensions=index.dimensions, k=k, columns=["cell"]
    )
    hits = exact_hits.join(probed_cells, ["question_id", "cell"], "left").select(
        "probe", F.lit(1).alias("hits")
    )

    cell_sizes = index.rows.groupBy("retriever", "cell").agg(
        F.count("*").cast("double").alias("n_chunks")
    )
    n_pairs = F.col("count") * F.col("n_chunks")
    probe_counts = (
        probed_cells.groupBy("retriever", "cell", "probe")
        .count()
        .join(cell_sizes, ["retriever", "cell"])
    )
    question_counts = (
        filter_valid_embeddings(questions, index.dimensions)
        .groupBy("retriever")
        .count()
    )
    total_pairs = skew_safe_join(cell_sizes, question_counts, "retriever").select(
        n_pairs.alias("all_pairs")
    )
    pair_counts = probe_counts.select("probe", n_pairs.alias("pairs")).unionByName(
        total_pairs, allowMissingColumns=True
    )

    def compute_ratio(value_col: str, total_col: str, n_probes: int) -> Column:
        return F.try_divide(
            F.sum(F.when(F.col("probe") <= n_probes, F.col(value_col)).otherwise(0)),
            F.sum(total_col),
        )

    def build_metrics(n_probes: int) -> Column:
        ratios = [
            compute_ratio("hits", "hits", n_probes).alias("recall"),
            compute_ratio("pairs", "all_pairs", n_probes).alias("scanned"),
        ]
        return F.struct(
            F.lit(n_probes).alias("probes"), F.count("hits").alias("n_true"), *ratios
        )

    combined = hits.unionByName(pair_counts, allowMissingColumns=True)
    return combined.agg(F.array(*map(build_metrics, probes)).alias("rows")).select(
        F.inline("rows")
    )


def summarize_page_usage(spans: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the chunk count, retrieval counts and best position of each page in the corpus or logged results."""
    results = (
        get_retrieved_results(spans)
        .select("trace_id", "span_no", "result_no", "url")
        .dropna()
    )
    # Deduplicate spans and pre-aggregate by page and trace, so a popular page has only one row per trace to sum.
    per_trace = (
        results.distinct()
        .groupBy("url", "trace_id")
        .agg(F.count("*").alias("n_results"), F.min("result_no").alias("best_position"))
    )
    return (
        per_trace.unionByName(chunks.select("url").dropna(), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.count_if(F.isnull("trace_id")).alias("n_chunks"),
            F.zeroifnull(F.sum("n_results")).alias("n_results"),
            F.count("trace_id").alias("n_traces"),
            F.min("best_position").alias("best_position"),
        )
    )
