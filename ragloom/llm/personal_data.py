"""Personal data (PII) detection using format matching and bootstrapped context patterns.

Well-formed addresses and numbers are the seeds, and their surrounding words form context patterns. Patterns and
identifiers are scored iteratively against each other (Riloff and Jones 1999; Agichtein and Gravano 2000). A trusted
pattern then flags any candidate identifier in that context. Only built-in expressions, joins and aggregations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm import identifiers
from ragloom.llm.batches import row_key, sanitize_text
from ragloom.llm.identifiers import IDENTIFIER_KINDS
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import Materializer, materialize, workspace
from ragloom.validation import require_at_least

_CONTEXT_TOKEN = r"(?U)[\p{L}\p{N}]++|\S"
_MENTION_FIELDS = ("start", "end", "value", "before", "after")


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern's confidence for a kind is the summed confidence of its identifiers of that kind, divided by one plus its
    total number of distinct identifiers. A trusted pattern needs at least ``min_confidence`` and ``min_support``
    identifiers of that kind. Each of the ``iterations`` rescores patterns using the previous iteration's discoveries.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    min_support: int = 4

    def __post_init__(self) -> None:
        require_at_least(1, iterations=self.iterations, min_support=self.min_support)
        if not 0.5 < self.min_confidence < 1:
            raise ValueError(
                "min_confidence must lie between 0.5 and 1, so that a pattern stands for one kind"
            )


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind, start, end`` of personal data in ``text``, and whether it was ``discovered``.

    Offsets are in code points, with an exclusive end. Spans are sorted by start, then in ``IDENTIFIER_KINDS`` order.
    Valid format matches (see ``identifiers.IDENTIFIER_FORMATS``) are always kept and may overlap if their kinds differ.
    A span discovered from context never overlaps a format match, even one that fails validation, such as a card number
    with an incorrect check digit.

    Patterns are learned from all rows. Identifiers are deduplicated, so duplicates carry no extra weight. Null or empty
    text has no spans, and run time is linear in text length. All rows are preserved, including those with a null or
    duplicate ``doc_id``, and an empty input produces no rows. An existing ``spans`` column is replaced.
    """
    keyed = docs.drop("spans").select(
        F.struct("*").alias("row"),
        sanitize_text().alias("text"),
        row_key().alias("key"),
    )
    with workspace(docs.sparkSession) as store:
        mentions = store(_extract_mentions(keyed))
        candidates = mentions.filter("is_open").select(
            "key", "start", "end", F.explode("patterns").alias("pattern")
        )
        matched = skew_safe_join(
            candidates, _learn_trusted_patterns(mentions, bootstrap, store), "pattern"
        )
        spans = matched.groupBy("key", "start", "end").agg(_best_rank())
        discovered = materialize(
            spans.groupBy("key").agg(
                F.collect_list(F.struct("start", "rank", "end")).alias("found")
            )
        )

    format_spans = identifiers.valid_spans(
        identifiers.find_format_matches(F.col("text"))
    ).alias("by_form")
    joined = skew_safe_join(
        keyed.select("row", "key", format_spans), discovered, "key", "left"
    )
    sorted_spans = F.sort_array(
        F.concat(
            _with_discovered_flag(F.col("by_form"), False),
            _with_discovered_flag(F.coalesce("found", F.array()), True),
        )
    )

    def to_output_span(span: Column) -> Column:
        kind = F.lit(list(IDENTIFIER_KINDS))[span["rank"]].alias("kind")
        return F.struct(
            kind, *[span[name].alias(name) for name in ("start", "end", "discovered")]
        )

    return joined.select(
        "row.*", F.transform(sorted_spans, to_output_span).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with ``[KIND]`` in ``text``, preserving all rows and columns."""
    annotated = find_personal_data(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest")),
        bootstrap,
    )
    masked = identifiers.mask_spans(F.col("text"), F.col("spans"))
    return annotated.select(
        [
            (masked if name == "text" else F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _extract_mentions(keyed: DataFrame) -> DataFrame:
    """Return the seeds (valid format matches, with a ``rank``) and the candidates that do not overlap them.

    Each mention has its context patterns. ``is_open`` marks candidates that overlap no format match, valid or not.
    """
    text = F.col("text")
    exploded = keyed.filter(identifiers.may_contain_identifier(text)).select(
        "key",
        F.explode(
            _tag_and_concat(
                identifiers.find_format_matches(text), identifiers.candidates(text)
            )
        ).alias("either"),
    )
    match = F.col("either.match")
    candidate = F.col("either.candidate")
    common_cols = [
        F.coalesce(match[name], candidate[name]).alias(name) for name in _MENTION_FIELDS
    ]
    # Deduplicate first, so that each window partition below holds the mentions of only one copy of a text.
    rows = exploded.select(
        "key", *common_cols, match["rank"].alias("rank"), match["valid"].alias("valid")
    ).distinct()

    # A candidate that overlaps a seed is the same identifier and must not count against the seed's patterns.
    is_kept = F.coalesce("valid", ~_overlaps(F.col("valid")))
    is_open = ~_overlaps(F.isnotnull("valid"))
    mentions = rows.withColumns({"is_kept": is_kept, "is_open": is_open}).filter(
        "is_kept"
    )
    patterns = _context_patterns(*_clip_context()).alias("patterns")
    return mentions.select(
        "key",
        "start",
        "end",
        F.lower("value").alias("value"),
        "rank",
        "is_open",
        patterns,
    )


def _overlaps(condition: Column) -> Column:
    """Check whether this row's span overlaps any span in the same text that satisfies ``condition``."""
    text_window = Window.partitionBy("key")
    max_end = F.max(F.when(condition, F.col("end"))).over(text_window.orderBy("start"))
    next_start = F.min(F.when(condition, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (max_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )


def _clip_context() -> tuple[Column, Column]:
    """Truncate ``before`` and ``after`` at the neighbouring mentions, so that patterns contain no parts of them."""
    window = Window.partitionBy("key").orderBy("start", "end")
    gap_before = F.col("start") - F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_after = F.lead("start").over(window) - F.col("end")
    before = F.when(gap_before >= 0, F.right("before", gap_before)).otherwise(
        F.col("before")
    )
    return before, F.when(gap_after >= 0, F.left("after", gap_after)).otherwise(
        F.col("after")
    )


def _tag_and_concat(matches: Column, candidates: Column) -> Column:
    """Concatenate both arrays into one array of ``struct(match, candidate)``, with one field null in each element."""
    return F.concat(
        F.transform(
            matches,
            lambda match: F.struct(
                match.alias("match"), F.lit(None).alias("candidate")
            ),
        ),
        F.transform(
            candidates,
            lambda candidate: F.struct(
                F.lit(None).alias("match"), candidate.alias("candidate")
            ),
        ),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Return a mention's context trigrams that contain a word: two tokens before, one on each side, and two after."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(_CONTEXT_TOKEN), 0)
        for side in (before, after)
    )
    tokens = [
        *(F.try_element_at(left, F.lit(index)) for index in (-2, -1)),
        F.lit("{}"),
        F.get(right, 0),
        F.get(right, 1),
    ]
    trigrams = F.array(
        *[
            F.concat(tokens[i], F.lit(" "), tokens[i + 1], F.lit(" "), tokens[i + 2])
            for i in range(3)
        ]
    )
    return F.filter(trigrams, lambda pattern: pattern.rlike(r"\p{L}"))


def _learn_trusted_patterns(
    mentions: DataFrame, bootstrap: BootstrapConfig, store: Materializer
) -> DataFrame:
    """Iteratively score the pattern-identifier graph and return trusted patterns as ``pattern, rank, confidence``."""
    edges = mentions.select(
        "value", "rank", "is_open", F.explode("patterns").alias("pattern")
    )
    edges = store(
        edges.groupBy("pattern", "value").agg(
            F.min("rank").alias("seed"), F.max("is_open").alias("is_open")
        )
    )
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    graph = store(
        skew_safe_join(
            edges, degrees.filter(F.col("degree") >= bootstrap.min_support), "pattern"
        )
    )
    seeds = graph.filter("seed is not null").selectExpr(
        "pattern", "degree", "seed as rank", "1d as confidence"
    )
    unlabelled = graph.filter("seed is null and is_open").select(
        "pattern", "degree", "value"
    )

    votes, n_discovered = seeds, 0
    for remaining in reversed(range(bootstrap.iterations)):
        confidence = (F.sum("confidence") / (F.max("degree") + 1)).alias("confidence")
        scored = votes.groupBy("pattern", "rank").agg(
            F.count("*").alias("support"), confidence
        )
        is_trusted = (F.col("support") >= bootstrap.min_support) & (
            F.col("confidence") >= bootstrap.min_confidence
        )
        trusted = store(
            scored.withColumn("confidence", F.round("confidence", 9))
            .filter(is_trusted)
            .drop("support")
        )
        if not remaining:
            break
        matches_by_value = skew_safe_join(unlabelled, trusted, "pattern").groupBy(
            "value"
        )
        discovered = store(
            matches_by_value.agg(_best_rank(), F.max("confidence").alias("confidence"))
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
        votes = seeds.unionByName(
            skew_safe_join(unlabelled, discovered, "value").drop("value")
        )
    return trusted


def _best_rank() -> Column:
    return F.min(F.struct(-F.col("confidence"), "rank"))["rank"].alias("rank")


def _with_discovered_flag(spans: Column, discovered: bool) -> Column:
    return F.transform(
        spans, lambda span: span.withField("discovered", F.lit(discovered))
    )
