"""Command-line interface with one subcommand per scheduled job, plus subcommands to list and run built-in queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ragloom import queries
from ragloom.functions.packing import ChunkSettings
from ragloom.functions.tokenizing import SubwordTokenizer, whitespace_tokenizer
from ragloom.operators.crawling import DOCUMENTATION_BODY, Selector
from ragloom.operators.retrievers import (
    ApproximateRetriever,
    KeywordRetriever,
    Retriever,
    VectorRetriever,
)
from ragloom.plans import corpus, curation, evaluation, index
from ragloom.plans.prediction import Persistence
from ragloom.session import build_session
from ragloom.sources.inputs import TraceColumns, read_source
from ragloom.sources.tables import Warehouse
from ragloom.sources.web import HttpTransport, RecordedTransport

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser
Query = Callable[[SparkSession, str], DataFrame]
Run = Callable[[Arguments], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    _run_command(_build_parser().parse_args(argv))


def run_query_cli(module: ModuleType, argv: Sequence[str] | None = None) -> None:
    """Run the ``list`` or ``query`` subcommand against the queries in ``module``."""
    parser, _ = _build_query_parser(
        module.__package__, module.__doc__, _discover_queries(module)
    )
    _run_command(parser.parse_args(argv))


def get_builtin_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions in ``ragloom.queries``, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return _discover_queries(*map(importlib.import_module, module_names))


def _run_command(arguments: Arguments) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ragloom").setLevel(logging.INFO)
    arguments.run(arguments)


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and inspect.get_annotations(function)
        == {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    }


def _list_queries(arguments: Arguments) -> None:
    """List the built-in queries."""
    for name, query in sorted(arguments.queries.items()):
        print(f"{name:30}{inspect.getdoc(query)}")


def _query(arguments: Arguments) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    result_df = arguments.queries[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _ingest(arguments: Arguments) -> None:
    """Crawl the pages listed in sitemaps into the document table, unless it is already populated."""
    corpus.ingest(
        _build_warehouse(arguments),
        _build_crawl_config(arguments),
        _names_from_args(corpus.CorpusTables, arguments, "table"),
    )


def _chunk(arguments: Arguments) -> None:
    """Chunk the stored documents and overwrite the chunk table."""
    corpus.chunk_documents(
        _build_warehouse(arguments),
        _build_chunk_settings(arguments),
        _names_from_args(corpus.CorpusTables, arguments, "table"),
    )


def _prepare_corpus(arguments: Arguments) -> None:
    """Ingest and chunk documents, treating each host as a separate retriever."""
    tables = _names_from_args(corpus.CorpusTables, arguments, "table")
    settings = _build_chunk_settings(arguments)
    warehouse = _build_warehouse(arguments)
    crawl_config = _build_crawl_config(arguments)
    corpus.prepare_corpus(
        warehouse,
        crawl_config,
        run_id=arguments.run_id,
        settings=settings,
        tables=tables,
    )


def _refresh_corpus(arguments: Arguments) -> None:
    """Recrawl, then rebuild the chunks and index rows of changed pages."""
    options = {
        "settings": _build_chunk_settings(arguments),
        "tables": _names_from_args(corpus.CorpusTables, arguments, "table"),
    }
    run_options = {"run_id": arguments.run_id, "index_table": arguments.index_table}
    index.refresh_corpus(
        _build_warehouse(arguments),
        _build_crawl_config(arguments),
        arguments.embedder,
        **options,
        **run_options,
    )


def _sync_index(arguments: Arguments) -> None:
    """Build or update the vector index of the chunk table."""
    warehouse = _build_warehouse(arguments)
    chunks_df = index.read_indexable_chunks(warehouse, arguments.chunks_table)
    options = {"table": arguments.index_table, "retry_failed": arguments.retry_failed}
    index.sync_index(warehouse, chunks_df, arguments.embedder, **options)


def _load_traces(arguments: Arguments) -> None:
    """Append exported traces with the given tag value to the flattened trace table."""
    warehouse = _build_warehouse(arguments)
    tables = _names_from_args(curation.CurationTables, arguments, "table")
    raw_traces_df = read_source(warehouse.spark, arguments.raw_traces)
    curation.load_traces(
        warehouse,
        raw_traces_df,
        tag=arguments.tag,
        value=arguments.value,
        tables=tables,
    )


def _submit_reviews(arguments: Arguments) -> None:
    """Queue pending reviews from a Parquet file with trace_id, reviewer and answer columns."""
    warehouse = _build_warehouse(arguments)
    tables = _names_from_args(curation.CurationTables, arguments, "table")
    submissions_df = read_source(warehouse.spark, arguments.submissions)
    curation.submit_reviews(
        warehouse, submissions_df, run_id=arguments.run_id, tables=tables
    )


def _merge_reviews(arguments: Arguments) -> None:
    """Add traces with enough pending reviews to the golden set."""
    curation.merge_reviews(
        _build_warehouse(arguments),
        min_approvals=arguments.min_approvals,
        one_per_question=arguments.one_per_question,
        tables=_names_from_args(curation.CurationTables, arguments, "table"),
        columns=_names_from_args(TraceColumns, arguments, "column"),
    )


def _upsert_golden_set(arguments: Arguments) -> None:
    """Upsert a Parquet file with request and expected_response columns into the golden set."""
    tables = _names_from_args(curation.CurationTables, arguments, "table")
    curation.upsert_golden_set(
        _build_warehouse(arguments), arguments.questions, tables=tables
    )


def _evaluate(arguments: Arguments) -> None:
    """Run a model on the golden set using the stored index, and score relevance and groundedness."""
    warehouse = _build_warehouse(arguments)
    tables = _names_from_args(curation.CurationTables, arguments, "table")
    agent = evaluation.RetrievingAgent(
        _retriever(warehouse, arguments), arguments.model
    )
    options = {
        "tables": tables,
        "persistence": Persistence(retry_failed=arguments.retry_failed),
    }
    evaluation.evaluate(
        warehouse, arguments.questions, agent, run_id=arguments.run_id, **options
    )
    evaluation.RunResults(warehouse).metrics().orderBy(
        "run_id", "scorer", ascending=False
    ).show(truncate=False)


def _retriever(warehouse: Warehouse, arguments: Arguments) -> Retriever:
    embedder = arguments.embedder
    index_table = arguments.index_table
    if embedder is None:
        return KeywordRetriever.over(warehouse.read(index_table))
    index.require_same_embedding_model(warehouse, embedder, index_table)
    if arguments.recall is None:
        return VectorRetriever(warehouse.read(index_table), embedder)
    cell_index = index.get_or_build_cell_index(
        warehouse, index_table, dimensions=embedder.dimensions
    )
    return ApproximateRetriever(cell_index, embedder, arguments.recall)


def _build_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.schema)


def _build_crawl_config(arguments: Arguments) -> corpus.Crawl:
    if arguments.archive:
        transport = RecordedTransport(build_session().read.parquet(arguments.archive))
    else:
        transport = HttpTransport()
    selector = Selector(arguments.content_tag, arguments.content_class or None)
    return corpus.Crawl(arguments.source, transport, selector, arguments.max_urls)


def _build_chunk_settings(arguments: Arguments) -> ChunkSettings:
    tokenizer = (
        SubwordTokenizer(arguments.vocabulary)
        if arguments.vocabulary
        else whitespace_tokenizer
    )
    return ChunkSettings(
        arguments.max_tokens, arguments.min_tokens, arguments.overlap, tokenizer
    )


def _names_from_args(config_cls: type, arguments: Arguments, suffix: str):
    """Build a dataclass of table or column names from the options registered by ``_add_name_options``."""
    return config_cls(
        **{
            field.name: getattr(arguments, f"{field.name}_{suffix}")
            for field in fields(config_cls)
        }
    )


def _add_name_options(parser: Parser, config_cls: type, suffix: str) -> None:
    for field in fields(config_cls):
        parser.add_argument(
            f"--{field.name}-{suffix}".replace("_", "-"),
            default=field.default,
            metavar="NAME",
        )


def _crawl_options(parser: Parser) -> None:
    parser.add_argument(
        "source",
        help="a sitemap's URL, a folder of XML files, or a crawl archive (.parquet)",
    )
    parser.add_argument(
        "--archive", help="replay this crawl archive instead of asking the web"
    )
    parser.add_argument("--content-tag", default=DOCUMENTATION_BODY.tag)
    parser.add_argument(
        "--content-class",
        default=DOCUMENTATION_BODY.css_class,
        help="empty for any class",
    )
    parser.add_argument("--max-urls", type=int, help="per sitemap; all by default")


def _chunk_options(parser: Parser) -> None:
    parser.add_argument("--max-tokens", type=int, default=ChunkSettings.max_tokens)
    parser.add_argument("--min-tokens", type=int, default=ChunkSettings.min_tokens)
    parser.add_argument("--overlap", type=int, default=ChunkSettings.overlap)
    parser.add_argument(
        "--vocabulary",
        help="a subword vocabulary; by default white space separates tokens",
    )


def _retry_option(parser: Parser) -> None:
    parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="make the model calls again that failed before",
    )


def _index_options(parser: Parser, required: bool = True) -> None:
    parser.add_argument(
        "--embedder",
        required=required,
        type=pkgutil.resolve_name,
        help="an Embedder, as module:name",
    )
    parser.add_argument("--index-table", default=index.INDEX_TABLE, metavar="NAME")


def _corpus_tables(parser: Parser) -> None:
    _add_name_options(parser, corpus.CorpusTables, "table")


def _curation_tables(parser: Parser) -> None:
    _add_name_options(parser, curation.CurationTables, "table")


def _run_id(parser: Parser) -> None:
    parser.add_argument(
        "--run-id", required=True, help="give the same id again to resume a stopped run"
    )


def _build_query_parser(
    program: str, description: str, query_registry: Mapping[str, Query]
) -> tuple[Parser, Callable[[str, Run], Parser]]:
    """Return a parser with the ``list`` and ``query`` subcommands, and a function for registering more."""
    parser = Parser(prog=program, description=description)
    parser.set_defaults(queries=query_registry)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Run) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=sorted(query_registry), metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    return parser, add_command


def _build_parser() -> Parser:
    parser, add_command = _build_query_parser("ragloom", __doc__, get_builtin_queries())

    def add_job(
        name: str, handler: Run, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the schemas"
        )
        subparser.add_argument("--schema", default="assistant")
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_job("ingest", _ingest, _crawl_options, _corpus_tables)
    add_job("chunk", _chunk, _chunk_options, _corpus_tables)
    add_job(
        "prepare-corpus",
        _prepare_corpus,
        _crawl_options,
        _chunk_options,
        _corpus_tables,
        _run_id,
    )
    add_job(
        "refresh-corpus",
        _refresh_corpus,
        _crawl_options,
        _chunk_options,
        _corpus_tables,
        _index_options,
        _run_id,
    )
    sync_parser = add_job("sync-index", _sync_index, _index_options, _retry_option)
    sync_parser.add_argument(
        "--chunks-table", default=corpus.CorpusTables.chunks, metavar="NAME"
    )

    load_parser = add_job("load-traces", _load_traces, _curation_tables)
    load_parser.add_argument("raw_traces")
    load_parser.add_argument("--tag", required=True)
    load_parser.add_argument("--value", required=True)
    add_job("submit-reviews", _submit_reviews, _curation_tables, _run_id).add_argument(
        "submissions"
    )
    merge_parser = add_job("merge-reviews", _merge_reviews, _curation_tables)
    merge_parser.add_argument("--min-approvals", type=int, default=1)
    merge_parser.add_argument("--one-per-question", action="store_true")
    _add_name_options(merge_parser, TraceColumns, "column")
    add_job("upsert-golden-set", _upsert_golden_set, _curation_tables).add_argument(
        "questions"
    )

    evaluate_parser = add_job(
        "evaluate", _evaluate, _curation_tables, _retry_option, _run_id
    )
    _index_options(evaluate_parser, required=False)
    evaluate_parser.add_argument("questions")
    evaluate_parser.add_argument(
        "--recall",
        type=float,
        help="search approximately; without --embedder, keywords are used",
    )
    evaluate_parser.add_argument(
        "--model",
        required=True,
        type=pkgutil.resolve_name,
        help="a ChatModel, as module:name",
    )
    return parser
