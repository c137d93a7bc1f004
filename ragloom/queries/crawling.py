"""Crawling queries. HTTP responses are replayed from the ``web_responses`` crawl archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.models import offline
from ragloom.models.embedding import HashingEmbedder
from ragloom.operators import crawling
from ragloom.operators.indexing import KEPT
from ragloom.operators.joins import skew_safe_join
from ragloom.plans import corpus, index
from ragloom.sources.inputs import input_path, read_input, create_scratch_warehouse
from ragloom.sources.schemas import EMBEDDING_DIMENSIONS
from ragloom.sources.sitemaps import explode_sitemap_urls
from ragloom.sources.tables import Warehouse
from ragloom.sources.web import RecordedTransport


def recorded_crawl(spark: SparkSession, data_dir: str) -> corpus.Crawl:
    """Build a crawl config that covers all archived sitemaps and replays the recorded responses."""
    transport = RecordedTransport(read_input(spark, data_dir, "web_responses"))
    return corpus.Crawl(input_path(data_dir, "web_responses"), transport)


def sitemap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs listed in each sitemap, in document order."""
    return explode_sitemap_urls(
        corpus.store_sitemaps(Warehouse.scratch(spark), recorded_crawl(spark, data_dir))
    )


def sitemap_index_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL reachable from each root sitemap through nested sitemaps, with its minimum depth."""
    return crawling.find_reachable_urls(
        corpus.store_sitemaps(Warehouse.scratch(spark), recorded_crawl(spark, data_dir))
    )


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch outcome for each archived URL, with the size and SHA-256 hash of the stored body."""
    responses = read_input(spark, data_dir, "web_responses")
    pages = corpus.store_pages(
        Warehouse.scratch(spark), responses, RecordedTransport(responses)
    )
    n_bytes = F.length("body").cast("long").alias("n_bytes")
    sha256 = F.sha2("body", 256).alias("sha256")
    return pages.select("url", "attempts", "status", "outcome", n_bytes, sha256)


def extract_main_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first ``article`` element from every stored page."""
    text = crawling.extract_main_html(F.col("html"), crawling.Selector("article"))[
        "result"
    ].alias("text")
    pages = read_input(spark, data_dir, "pages", spread=True)
    return pages.select("page_id", "url", text).withColumn(
        "usable", F.isnotnull("text")
    )


def ingest_documentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial ingest and return the raw document table."""
    return corpus.ingest(Warehouse.scratch(spark), recorded_crawl(spark, data_dir))


def ingest_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per host, the listed pages dropped because of a failed fetch or a missing content element."""
    return corpus.report_crawl_failures(
        Warehouse.scratch(spark), recorded_crawl(spark, data_dir)
    )


def refresh_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl and return the changes to the stored documents."""
    return corpus.recrawl_documents(
        create_scratch_warehouse(spark, data_dir, "raw_docs"),
        recorded_crawl(spark, data_dir),
    )


def refresh_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl, re-chunk only the changed pages, and return the chunk table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_docs")
    corpus.chunk_documents(warehouse)
    return corpus.refresh_chunks(warehouse, recorded_crawl(spark, data_dir))


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl and return every current or deleted chunk with its page's change type and its index sync action."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_docs")
    tables = corpus.CorpusTables()
    model = HashingEmbedder(EMBEDDING_DIMENSIONS)
    corpus.chunk_documents(warehouse)
    before = index.update_index(warehouse, model, tables.chunks).select(
        "id", "url", "chunk_no"
    )
    after = index.refresh_corpus(
        warehouse, recorded_crawl(spark, data_dir), model, run_id="first"
    )

    combined = after.withColumn("is_current", F.lit(True)).unionByName(
        before, allowMissingColumns=True
    )
    is_current_or_deleted = F.col("is_current") | (F.col("action") == "deleted")
    chunks = combined.join(index.get_last_sync_changes(warehouse), "id", "left").filter(
        is_current_or_deleted
    )
    with_page_changes = skew_safe_join(
        chunks, warehouse.read(tables.outdated), "url", "left"
    )
    columns = ["url", "chunk_no", "change", "action", "content", "embedding"]
    return with_page_changes.fillna({"change": "unchanged", "action": KEPT}).select(
        columns
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and chunking, and return each host's chunks."""
    return corpus.prepare_corpus(
        Warehouse.scratch(spark), recorded_crawl(spark, data_dir), run_id="first"
    )


def sitemap_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index end to end from the sitemaps and return the top five hits for each page's leading tokens."""
    crawl = recorded_crawl(spark, data_dir)
    return index.run_crawl_and_search(
        Warehouse.scratch(spark), crawl, offline.EMBEDDER, run_id="first"
    )
