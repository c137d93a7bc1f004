"""Allow or block URLs based on a table of host and path rules."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# The URL's host suffix and path prefix, truncated to the maximum host depth and path length of any rule.
_RULE_HINT_COLUMNS = ("host_end", "path_start")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    key: str = "page_id",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's ``key``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when the
    URL's path starts with the rule's path. The longest rule takes precedence, with ties broken by longer host and then
    by block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is expanded into combinations of host suffix and path prefix, using only lengths that occur in the rules.
    These are equi-joined to the rules on the first ``prefix_bytes`` of their SHA-256, and matches are verified against
    the full digest. URLs that no rule can distinguish are deduplicated, which reduces hot hosts before the shuffle.
    The rules and verdicts are broadcast if their measured sizes allow it; otherwise the skewed keys are split.

    The host follows the first ``://``, has A-Z lowercased, and includes any port or user name. A null URL, or one
    without ``://``, has an empty host and path. Every input page produces one row, including duplicates and null keys.
    A rule with no host or verdict matches nothing, and a rule with no path matches every path. Either table may be
    empty. Other columns are ignored.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be {ALLOW} or {BLOCK}, and prefix_bytes from 1 to 7"
        )
    hash_prefix = (
        F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10)
        .cast("bigint")
        .alias("prefix")
    )

    compiled = materialize(_compile_rules(rules).select("*", hash_prefix))
    invalid = F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")))
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    depths, lengths, invalid = compiled.agg(
        F.collect_set("depth"), F.collect_set("path_length"), invalid
    ).first()
    if invalid is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid!r}"
        )

    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.select(
        F.col(key).alias("key"), _lower_ascii(host).alias("host"), path.alias("path")
    )
    host_end = F.substring_index("host", ".", -max(depths, default=0))
    parsed = parsed.withColumns(
        {
            "host_end": host_end,
            "path_start": F.left("path", F.lit(max(lengths, default=0))),
        }
    )
    lookup_keys = parsed.select(*_RULE_HINT_COLUMNS).distinct()
    expanded = lookup_keys.select(
        "*", F.explode(_expression_digests(depths, lengths)).alias("digest")
    )

    entry = F.struct(
        F.length("rule").alias("length"), "depth", "verdict", "rule", "digest"
    ).alias("entry")
    joined = skew_safe_join(
        expanded.select("*", hash_prefix), compiled.select("prefix", entry), "prefix"
    )
    # Verify the full digest inside the aggregate. As a filter, Spark would push it down and make it a join key.
    best = F.max(
        F.when(F.col("entry.digest") == F.col("digest"), F.col("entry"))
    ).alias("winner")
    matches = (
        joined.groupBy(*_RULE_HINT_COLUMNS)
        .agg(best)
        .select(*_RULE_HINT_COLUMNS, "winner.rule", "winner.verdict")
    )
    classified = skew_safe_join(parsed, matches, _RULE_HINT_COLUMNS, "left")
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return classified.select(F.col("key").alias(key), "host", "path", "rule", verdict)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that can never match a URL, deduplicate the rest and add their digests."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isNotNull()
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    columns = {
        "rule": F.concat(host, path),
        "verdict": F.col("verdict"),
        "depth": F.size(F.split(host, r"\.")),
        "path_length": F.length(path),
    }
    distinct_rules = (
        rules.filter(is_valid)
        .select([column.alias(name) for name, column in columns.items()])
        .distinct()
    )
    return distinct_rules.withColumn("digest", F.sha2("rule", 256))


def _expression_digests(depths: list[int], lengths: list[int]) -> Column:
    """Hash every concatenation of a host suffix at one of ``depths`` and a path prefix of one of ``lengths``."""
    host, path = map(F.col, _RULE_HINT_COLUMNS)
    num_labels = F.size(F.split(host, r"\."))
    suffixes = F.array(
        *[
            F.when(num_labels >= depth, F.substring_index(host, ".", -depth))
            for depth in sorted(depths)
        ]
    )
    valid_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )

    def compute_digests(suffix: Column) -> Column:
        return F.transform(
            valid_lengths,
            lambda length: F.sha2(F.concat(suffix, F.left(path, length)), 256),
        )

    return F.flatten(
        F.transform(F.array_compact(suffixes.cast("array<string>")), compute_digests)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
