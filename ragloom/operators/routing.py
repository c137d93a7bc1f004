"""Keyword-based routing of requests to agent branches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.operators.messages import last_inputs
from ragloom.validation import require_at_least


def match_branch(text: Column, branches: Sequence[str]) -> Column:
    """Return the first of ``branches`` that is a substring of the lower-cased text, or null if none matches."""
    require_at_least(1, branches=len(branches))
    return F.coalesce(
        *[F.when(F.lower(text).contains(branch), branch) for branch in branches]
    )


def route_by_keyword(events: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Return ``request_id, branch, matched`` based on each request's last input. Defaults to the first branch."""
    matches = last_inputs(events).select(
        "request_id", match_branch(F.col("content"), branches).alias("named")
    )
    return matches.select(
        "request_id",
        F.coalesce("named", F.lit(branches[0])).alias("branch"),
        F.isnotnull("named").alias("matched"),
    )
