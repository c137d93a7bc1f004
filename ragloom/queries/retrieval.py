"""Retrieval queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import retrieval_reports
from ragloom.operators.cell_search import CellIndex
from ragloom.operators.vector_search import (
    NamedRetriever,
    query_retrievers,
    find_nearest_chunks,
)
from ragloom.plans.index import build_keyword_index
from ragloom.sources.inputs import read_input
from ragloom.sources.schemas import EMBEDDING_DIMENSIONS
from ragloom.sources.tables import Warehouse
from ragloom.streaming.corpus import StreamingHits
from ragloom.streaming.feeds import replay, build_replay_options

AGENT_RETRIEVERS = [
    NamedRetriever("guides", num_results=5, columns=("content",)),
    NamedRetriever("api", num_results=3, columns=("url",)),
    NamedRetriever("support", num_results=2, columns=("url", "content")),
]


def retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 nearest chunks for each question, searching only that question's retriever."""
    questions, index = _read_questions_and_index(spark, data_dir)
    return find_nearest_chunks(
        questions, index, dimensions=EMBEDDING_DIMENSIONS, columns=["content"]
    )


def retrieve_top_k_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's approximate top 5 chunks across the index, probing enough cells for 95% recall."""
    questions, index = _read_questions_and_index(spark, data_dir)
    cell_index = CellIndex.build(index.select("id", "embedding"), EMBEDDING_DIMENSIONS)
    return cell_index.search(questions, recall=0.95)


def multi_retriever_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits from all three agent retrievers for each question assigned to any of them."""
    questions, index = _read_questions_and_index(spark, data_dir)
    agent_questions = questions.filter(
        F.col("retriever").isin([retriever.name for retriever in AGENT_RETRIEVERS])
    )
    return query_retrievers(
        agent_questions, index, AGENT_RETRIEVERS, dimensions=EMBEDDING_DIMENSIONS
    )


def retrieve_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 chunks for each question by keyword search, using term weights fitted on the corpus."""
    index = build_keyword_index(
        Warehouse.scratch(spark), read_input(spark, data_dir, "doc_chunks", spread=True)
    )
    return index.search(read_input(spark, data_dir, "eval_questions"), columns=["url"])


def stream_retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the questions as a stream and return their exact top-k hits."""
    hits = StreamingHits(Warehouse.scratch(spark))
    index = read_input(spark, data_dir, "chunk_index", spread=True)
    questions = replay(spark, data_dir, "eval_questions")
    options = build_replay_options(spark, data_dir, "eval_questions")
    hits.start(
        questions, index, options, dimensions=EMBEDDING_DIMENSIONS
    ).awaitTermination()
    return hits.read()


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and mean reciprocal rank per retriever, using each question's source page as ground truth."""
    return retrieval_reports.compute_hit_rates(
        *_read_questions_and_index(spark, data_dir), dimensions=EMBEDDING_DIMENSIONS
    )


def retrieval_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and search cost by number of cells probed in a 16-cell index."""
    questions, index = _read_questions_and_index(spark, data_dir)
    cell_index = CellIndex.build(
        index.select("id", "retriever", "embedding"), EMBEDDING_DIMENSIONS, n_cells=16
    )
    return retrieval_reports.compute_recall_by_probes(
        questions, cell_index, [1, 2, 4, 8, 16]
    )


def retrieved_page_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each page is retrieved in logged traffic, including pages that are never retrieved."""
    spans = read_input(spark, data_dir, "trace_spans", spread=True)
    return retrieval_reports.summarize_page_usage(
        spans, read_input(spark, data_dir, "doc_chunks")
    )


def _read_questions_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "eval_questions"), read_input(
        spark, data_dir, "chunk_index", spread=True
    )
