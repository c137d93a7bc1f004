"""Corpus jobs: crawl the pages listed in sitemaps, store the documents, and split them into chunks."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.packing import ChunkSettings
from ragloom.functions.text import host_of
from ragloom.operators import chunking, crawling
from ragloom.sources import sitemaps
from ragloom.sources.catalog import parse_table_name
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.scratch import workspace
from ragloom.sources.tables import (
    StagedWrite,
    CommitMetadata,
    Table,
    TableVersion,
    Warehouse,
)
from ragloom.sources.web import HttpTransport, Transport, fetch_pages
from ragloom.validation import require_non_blank

log = logging.getLogger(__name__)

_SOURCE_VERSION_KEY = "source_version"
_CRAWLED_VERSION_KEY = "crawled_version"
_SETTINGS_KEY = "settings"


class EmptyCrawlError(RuntimeError):
    """Raised when a crawl yields no documents, which suggests a wrong source or selector rather than an empty site."""


@dataclass(frozen=True)
class Crawl:
    """Configuration for a crawl. ``source`` is any value that ``read_sitemaps`` accepts.

    Every listed URL is fetched as a page, so nested sitemaps are not followed.
    """

    source: str
    transport: Transport = HttpTransport()
    selector: crawling.Selector = crawling.DOCUMENTATION_BODY
    max_urls: int | None = None

    def __post_init__(self) -> None:
        require_non_blank(source=self.source)


@dataclass(frozen=True)
class CorpusTables:
    """Table names for the corpus jobs, either unqualified or as ``catalog.schema.table``."""

    sitemaps: str = "sitemaps"
    fetched: str = "fetched_pages"
    failures: str = "crawl_failures"
    documents: str = "raw_docs"
    outdated: str = "outdated_urls"
    chunks: str = "doc_chunks"
    unchunked: str = "chunk_failures"

    def __post_init__(self) -> None:
        for name in vars(self).values():
            parse_table_name(name)


def store_sitemaps(
    warehouse: Warehouse, config: Crawl, tables: CorpusTables = CorpusTables()
) -> DataFrame:
    """Read and store the crawl's sitemaps, each with its URLs or its parse error."""
    raw_sitemaps = sitemaps.read_sitemaps(
        warehouse.spark, config.source, config.transport
    )
    return warehouse.table(tables.sitemaps).replace(
        sitemaps.parse_sitemaps(raw_sitemaps, config.max_urls)
    )


def store_pages(
    warehouse: Warehouse,
    urls: DataFrame,
    transport: Transport,
    tables: CorpusTables = CorpusTables(),
) -> DataFrame:
    """Fetch and store each distinct URL, so that downstream steps and retries do not refetch it."""
    return warehouse.table(tables.fetched).replace(fetch_pages(urls, transport))


def ingest(
    warehouse: Warehouse, config: Crawl, tables: CorpusTables = CorpusTables()
) -> DataFrame:
    """Populate the document table if it is empty, and return it. Failed URLs are recorded with a reason."""
    table = warehouse.table(tables.documents)
    warehouse.create_schema()
    if table.has_rows():
        log.info("%s has rows, so nothing is fetched", tables.documents)
        return table.read()
    return table.replace(
        _require_documents(_crawl_to_draft(warehouse, config, tables, table), config),
        _build_crawl_notes(table),
    )


def report_crawl_failures(
    warehouse: Warehouse, config: Crawl, tables: CorpusTables = CorpusTables()
) -> DataFrame:
    """Crawl without modifying the document table, and count the outcomes of the listed pages per host."""
    urls = sitemaps.explode_sitemap_urls(store_sitemaps(warehouse, config, tables))
    fetched_df = store_pages(warehouse, urls, config.transport, tables)
    return crawling.count_page_outcomes_by_host(
        urls, crawling.extract_pages(fetched_df, config.selector)
    )


def recrawl_documents(
    warehouse: Warehouse,
    config: Crawl,
    tables: CorpusTables = CorpusTables(),
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Recrawl, overwrite the stored documents, and return ``url, change, text`` for each old or new document.

    The URLs whose chunks must be rebuilt or deleted are written first, so they survive an interruption.
    """
    table = warehouse.table(tables.documents).create(SCHEMAS["raw_docs"])
    version = table.version()
    staged = _require_documents(
        _crawl_to_draft(warehouse, config, tables, table), config
    )
    changes = crawling.detect_document_changes(
        staged.rows, _read_deduplicated_documents(table, version)
    )
    outdated_df = warehouse.table(tables.outdated).replace(
        changes, {_SOURCE_VERSION_KEY: version.number}
    )
    documents = table.replace(staged, {**_build_crawl_notes(table), **(metadata or {})})
    return (
        documents.join(outdated_df, "url", "full")
        .fillna("unchanged", ["change"])
        .select("url", "change", "text")
    )


def chunk_documents(
    warehouse: Warehouse,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
    *,
    only: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the chunk table with the chunks of the stored documents, and return it.

    If ``only`` is given, just the chunks for its ``url`` values are rebuilt or deleted, unless the existing chunks
    were built with different settings. Documents that fail to chunk are written to a separate table with their
    error. If the document table is partitioned by host, so is the chunk table.
    """
    source_table = warehouse.table(tables.documents)
    failures_table = warehouse.table(tables.unchunked)
    source_version = source_table.version()
    documents = _read_deduplicated_documents(source_table, source_version)
    partition_by_host = source_version.partition_by == "host"
    schema = (
        f"host string not null, {chunking.CHUNK_COLUMNS}"
        if partition_by_host
        else chunking.CHUNK_COLUMNS
    )
    chunks_table = warehouse.table(
        tables.chunks, "host" if partition_by_host else None
    ).create(schema)
    only = only if chunks_table.note(_SETTINGS_KEY) == settings.identity else None

    def union_unchanged(updated_df: DataFrame, table: Table) -> DataFrame:
        return (
            updated_df
            if only is None
            else updated_df.unionByName(table.read().join(only, "url", "left_anti"))
        )

    pending_df = documents if only is None else documents.join(only, "url", "left_semi")
    with workspace(warehouse.spark) as materialize:
        pages = materialize(chunking.chunk_pages(pending_df, settings))
        # Unlike dropna, these predicates are pushed down to the scan, which then skips row groups without errors.
        errors = pages.select("url", "error").filter(
            F.isnotnull("url") & F.isnotnull("error")
        )
        failed_df = failures_table.replace(
            union_unchanged(errors, failures_table)
            if failures_table.has_rows()
            else errors
        )
        if (
            only is None
            and (example := failed_df.first())
            and pages.filter(F.isnull("error")).isEmpty()
        ):
            raise RuntimeError(
                f"no document could be chunked, for example {example.url}: {example.error}"
            )
        new_chunks = _with_partition_column(
            chunks_table, chunking.explode_chunks(pages).drop("n_tokens")
        )
        staged = chunks_table.draft(
            union_unchanged(new_chunks, chunks_table), grouped=True
        )
    # Checking the staged ids reads a single column. A second write is needed only in the rare case of a collision.
    resolved_df = chunking.resolve_id_collisions(staged.rows)
    if resolved_df is not staged.rows:
        staged = chunks_table.draft(resolved_df, grouped=True)
    return chunks_table.replace(
        staged,
        {_SOURCE_VERSION_KEY: source_version.number, _SETTINGS_KEY: settings.identity},
    )


def update_chunks(
    warehouse: Warehouse,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
) -> DataFrame:
    """Sync the chunk table with the documents and settings, rechunking as few pages as possible.

    Does nothing if the table is up to date, rechunks only the outdated pages if it is exactly one refresh behind,
    and otherwise does a full rebuild.
    """
    chunks_table = warehouse.table(tables.chunks)
    outdated_table = warehouse.table(tables.outdated)
    docs_version = warehouse.table(tables.documents).latest()
    chunked_version = chunks_table.note(_SOURCE_VERSION_KEY)
    if (
        chunked_version == docs_version.number
        and chunks_table.note(_SETTINGS_KEY) == settings.identity
    ):
        return chunks_table.read()
    is_crawl = docs_version.notes.get(_CRAWLED_VERSION_KEY) == docs_version.number
    is_incremental = (
        is_crawl
        and chunked_version
        == outdated_table.note(_SOURCE_VERSION_KEY)
        == docs_version.number - 1
    )
    return chunk_documents(
        warehouse,
        settings,
        tables,
        only=outdated_table.read() if is_incremental else None,
    )


def refresh_chunks(
    warehouse: Warehouse,
    config: Crawl,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Recrawl the documents, then run ``update_chunks``. A rerun with the same ``run_id`` skips a completed crawl."""
    checkpoint_key = f"refreshed:{run_id}"
    if not warehouse.table(tables.documents).note(checkpoint_key):
        recrawl_documents(
            warehouse, config, tables, {checkpoint_key: 1} if run_id else None
        )
    return update_chunks(warehouse, settings, tables)


def prepare_corpus(
    warehouse: Warehouse,
    config: Crawl,
    *,
    run_id: str,
    settings: ChunkSettings = ChunkSettings(),
    tables: CorpusTables = CorpusTables(),
) -> DataFrame:
    """Ingest and chunk documents, treating each host as a retriever with its own partition in both tables.

    A rerun with the same ``run_id`` skips completed tasks. A new ``run_id`` ingests the hosts that have
    no documents yet.
    """
    ingest_new_hosts(warehouse, config, run_id=run_id, tables=tables)
    return update_chunks(warehouse, settings, tables)


def ingest_new_hosts(
    warehouse: Warehouse,
    config: Crawl,
    *,
    run_id: str,
    tables: CorpusTables = CorpusTables(),
) -> Table:
    """Ingest documents for every listed host that is not yet in the document table. Idempotent per ``run_id``."""
    require_non_blank(run_id=run_id)
    table = warehouse.table(tables.documents, partition_by="host")
    checkpoint_key = f"ingested:{run_id}"
    warehouse.create_schema()
    if table.note(checkpoint_key):
        return table
    if table.has_rows():
        known_hosts = table.read().select("host").distinct()
        table.append(
            _crawl_to_draft(
                warehouse, config, tables, table, skipped_hosts=known_hosts
            ),
            {checkpoint_key: 1},
        )
    else:
        initial_load = _require_documents(
            _crawl_to_draft(warehouse, config, tables, table), config
        )
        table.replace(initial_load, {checkpoint_key: 1, **_build_crawl_notes(table)})
    return table


def _crawl_to_draft(
    warehouse: Warehouse,
    config: Crawl,
    tables: CorpusTables,
    target: Table,
    skipped_hosts: DataFrame | None = None,
) -> StagedWrite:
    """Crawl and stage documents for ``target``. Failed pages and malformed sitemaps are recorded with a reason."""
    parsed_sitemaps = store_sitemaps(warehouse, config, tables)
    urls = sitemaps.explode_sitemap_urls(parsed_sitemaps)
    if skipped_hosts is not None:
        urls = crawling.exclude_hosts(urls, skipped_hosts)
    fetched_df = store_pages(warehouse, urls, config.transport, tables)
    with workspace(warehouse.spark) as materialize:
        extracted_df = materialize(crawling.extract_pages(fetched_df, config.selector))
        staged = target.draft(
            _with_partition_column(
                target, crawling.get_extracted_documents(extracted_df)
            )
        )
        failures = crawling.get_failed_pages(extracted_df).unionByName(
            sitemaps.get_malformed_sitemaps(parsed_sitemaps)
        )
        warehouse.table(tables.failures).replace(failures)
    return staged


def _require_documents(staged: StagedWrite, config: Crawl) -> StagedWrite:
    # isEmpty would open every file, whereas first() stops at the first non-empty one.
    if staged.rows.select("url").first() is None:
        raise EmptyCrawlError(
            f"no page listed by {config.source} could be fetched and matched {config.selector}"
        )
    return staged


def _build_crawl_notes(table: Table) -> CommitMetadata:
    """Build commit metadata that marks the table's next version, and no later one, as the output of a single crawl."""
    current_version = table.version()
    return {_CRAWLED_VERSION_KEY: current_version.number + 1 if current_version else 1}


def _read_deduplicated_documents(table: Table, version: TableVersion) -> DataFrame:
    """Read a version's documents, deduplicated by URL. A single crawl is already unique, so it skips the shuffle."""
    documents = table.read(version)
    return (
        documents
        if version.notes.get(_CRAWLED_VERSION_KEY) == version.number
        else chunking.deduplicate_documents(documents)
    )


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.select(host_of(F.col("url")).alias("host"), "*")
        if table.partition_by == "host"
        else df
    )
