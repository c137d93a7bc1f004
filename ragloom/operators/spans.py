"""Extract retrievals, tool calls and the agent hierarchy from trace spans.

A span log may contain duplicates. Rows with the same ``trace_id, span_no`` are identical.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ragloom.functions.expressions import let
from ragloom.functions.payloads import QUERY, RESULTS, TOOL_OUTPUT, with_parsed_payloads
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import materialize

SPAN_KEY = ["trace_id", "span_no"]
AGENT = "AGENT"
RETRIEVER = "RETRIEVER"
TOOL = "TOOL"
SUCCESS = "success"

# The code execution tool reports failures in its response text, regardless of its status.
_CODE_TOOL_NAME = "execute_python_code"
_CODE_FAILURE_MESSAGE = "Python code execution failed"

# Spans are bucketed by dropping this many low bits of the span number, so a bucket holds at most 64 spans.
_SPAN_BUCKET_BITS = 6


def parse_retriever_spans(spans: DataFrame) -> DataFrame:
    """Return ``trace_id, span_no, query, results`` for each retriever span. Unparseable values are null."""
    retriever_spans = spans.filter(F.col("span_type") == RETRIEVER)
    parsed = with_parsed_payloads(
        retriever_spans, query=(QUERY, "inputs"), results=(RESULTS, "outputs")
    )
    return parsed.select(*SPAN_KEY, "query", "results")


def get_retrieved_results(spans: DataFrame) -> DataFrame:
    """Return ``trace_id, span_no, query, result_no, content, url`` for each result of each retriever span."""
    return explode_results(parse_retriever_spans(spans))


def explode_results(df: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per entry, with its fields as columns and a 1-based ``result_no``."""
    other_columns = [name for name in df.columns if name != "results"]
    exploded = df.select(
        *other_columns, F.posexplode("results").alias("place", "result")
    )
    return exploded.select(
        *other_columns, (F.col("place") + 1).alias("result_no"), "result.*"
    )


def get_first_retrievals(spans: DataFrame) -> DataFrame:
    """Return ``trace_id, query, results`` for the first retriever span of each trace."""
    first_retrieval = F.min_by(F.struct("query", "results"), "span_no").alias("first")
    return (
        parse_retriever_spans(spans)
        .groupBy("trace_id")
        .agg(first_retrieval)
        .select("trace_id", "first.*")
    )


def tool_calls(spans: DataFrame) -> DataFrame:
    """Return deduplicated tool calls with their id, name, response, status and ``outcome``."""
    return _get_tool_spans(spans).distinct()


def get_call_outcomes(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``trace_id, span_no, tool_name, failed`` and ``extra_columns`` per distinct call. Supports streaming."""
    failed = ~F.col("outcome").eqNullSafe(SUCCESS)
    return (
        _get_tool_spans(spans, *extra_columns)
        .select(*SPAN_KEY, *extra_columns, "tool_name", failed.alias("failed"))
        .distinct()
    )


def _get_tool_spans(spans: DataFrame, *extra_columns: str) -> DataFrame:
    calls = with_parsed_payloads(
        spans.filter(F.col("span_type") == TOOL), output=(TOOL_OUTPUT, "outputs")
    ).select(
        *SPAN_KEY,
        *extra_columns,
        "output.tool_call_id",
        F.coalesce("output.name", "name").alias("tool_name"),
        F.col("output.response").alias("tool_response"),
        F.col("output.status").alias("tool_status"),
    )
    code_outcome = F.when(
        F.col("tool_response").contains(_CODE_FAILURE_MESSAGE), "failed"
    ).otherwise(SUCCESS)
    outcome = F.when(
        F.col("tool_name").contains(_CODE_TOOL_NAME), code_outcome
    ).otherwise(F.col("tool_status"))
    return calls.withColumn("outcome", outcome)


def resolve_tree_paths(spans: DataFrame) -> DataFrame:
    """Compute each span's ``depth``, ``path`` from the root, and nearest agent ancestor (``agent_no``).

    All three are null if an ancestor is missing or the parent links form a cycle. Each span tracks its partial
    path in the ``ascent`` column. Paths are first resolved within small buckets of a trace, which handles
    typical traces in one shuffle. The rest use pointer jumping: each join to an ancestor's partial path doubles
    the resolved length, so no single task has to hold a very large or very deep trace.
    """
    paths = materialize(_resolve_paths_within_buckets(spans))
    resolved_dfs = [paths.filter(~_is_path_unresolved())]
    unresolved = paths.filter(_is_path_unresolved())
    n_unresolved = unresolved.count()
    while n_unresolved:
        all_paths = reduce(DataFrame.unionByName, [*resolved_dfs, unresolved])
        ancestors = all_paths.select(
            "trace_id",
            F.col("span_no").alias("next_no"),
            F.col("ascent").alias("above"),
        )
        joined = skew_safe_join(
            unresolved.select("*", "ascent.next_no"),
            ancestors,
            ["trace_id", "next_no"],
            "left",
        )
        extended_path = F.when(
            F.isnotnull("above"), _concat_paths(F.col("ascent"), F.col("above"))
        )
        paths = materialize(
            joined.withColumn("ascent", extended_path).select(unresolved.columns)
        )
        resolved_dfs.append(paths.filter(~_is_path_unresolved()))
        unresolved = paths.filter(_is_path_unresolved())
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved.count()
        if n_unresolved == prev_n_unresolved:
            # An acyclic path would have resolved at least one span, so all remaining paths lead into cycles.
            break
    final_paths = reduce(DataFrame.unionByName, [*resolved_dfs, unresolved])
    resolved_path = F.when(~_is_path_unresolved(), F.col("ascent"))
    return final_paths.select(
        *SPAN_KEY,
        "span_type",
        *[resolved_path[name].alias(name) for name in ("depth", "path", "agent_no")],
    )


def _is_path_unresolved() -> Column:
    """Check whether a path still has an ancestor to visit. ``ascent`` becomes null if that ancestor is missing."""
    return F.isnotnull("ascent.next_no")


def _path_state(
    next_no: Column, depth: Column, path: Column, agent_no: Column, own_agent_no: Column
) -> Column:
    fields = {
        "next_no": next_no,
        "depth": depth,
        "path": path,
        "agent_no": agent_no,
        "own_agent_no": own_agent_no,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _concat_paths(descendant: Column, ancestor: Column) -> Column:
    """Extend a span's partial path with that of its next unvisited ancestor."""
    return _path_state(
        ancestor.next_no,
        descendant.depth + ancestor.depth + 1,
        F.concat(ancestor.path, F.lit("/"), descendant.path),
        F.coalesce(descendant.agent_no, ancestor.own_agent_no, ancestor.agent_no),
        descendant.own_agent_no,
    )


def _resolve_paths_within_buckets(spans: DataFrame) -> DataFrame:
    own_agent_no = F.when(F.col("span_type") == AGENT, F.col("span_no"))
    initial_state = _path_state(
        F.col("parent_no"),
        F.lit(0),
        F.col("name"),
        F.lit(None).cast("long"),
        own_agent_no,
    )
    buckets = spans.groupBy(
        "trace_id", F.shiftright("span_no", _SPAN_BUCKET_BITS).alias("stretch")
    ).agg(
        F.sort_array(
            F.collect_set(
                F.struct("span_no", "span_type", initial_state.alias("ascent"))
            )
        ).alias("spans")
    )

    def resolve_span(acc: Column, span: Column) -> Column:
        next_no = span.ascent.next_no
        is_earlier_in_bucket = (next_no < span.span_no) & (
            F.shiftright(next_no, _SPAN_BUCKET_BITS) == F.col("stretch")
        )
        parent = F.get(F.filter(acc, lambda candidate: candidate.span_no == next_no), 0)
        extended_path = let(
            parent.ascent,
            lambda parent_path: F.when(
                parent_path.isNotNull(), _concat_paths(span.ascent, parent_path)
            ),
        )
        return F.array_append(
            acc,
            span.withField(
                "ascent",
                F.when(is_earlier_in_bucket, extended_path).otherwise(span.ascent),
            ),
        )

    empty_array = F.array().cast(
        ArrayType(buckets.schema["spans"].dataType.elementType.toNullable())
    )
    return buckets.select(
        "trace_id", F.inline(F.aggregate("spans", empty_array, resolve_span))
    )
