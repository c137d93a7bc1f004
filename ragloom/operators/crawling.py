"""Build documents from listed URLs and fetched pages, and report the pages that failed."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.guarded import safe_apply
from ragloom.functions.markup import first_element
from ragloom.functions.text import digest, host_of
from ragloom.operators.joins import skew_safe_join
from ragloom.sources.scratch import materialize
from ragloom.sources.sitemaps import explode_sitemap_urls
from ragloom.validation import require_non_blank

# Materialize the visited sitemaps at this depth interval, so a deep traversal does not grow an unbounded query plan.
_LEVELS_PER_PLAN = 8


@dataclass(frozen=True)
class Selector:
    """Selects an HTML element by tag name and, optionally, the exact value of its class attribute."""

    tag: str
    css_class: str | None = None

    def __post_init__(self) -> None:
        require_non_blank(tag=self.tag)


# The element that commonly contains a page's main content on documentation sites.
DOCUMENTATION_BODY = Selector("div", "theme-doc-markdown markdown")


def exclude_hosts(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """Drop the rows whose ``url`` belongs to a ``host`` listed in ``hosts``."""
    return skew_safe_join(
        urls.withColumn("host", host_of(F.col("url"))), hosts, "host", "left_anti"
    ).drop("host")


def extract_main_html(html: Column, selector: Selector) -> Column:
    """Return ``struct(result, error)``, where the result is the HTML of the first matching element, or null."""
    return safe_apply(
        partial(first_element, tag=selector.tag, css_class=selector.css_class),
        html,
        "string",
    )


def extract_pages(fetched_pages: DataFrame, selector: Selector) -> DataFrame:
    """Replace each fetched ``body`` with its main content as ``text``, or with an ``extraction_error``.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    extracted_pages = fetched_pages.withColumn(
        "found",
        extract_main_html(F.make_valid_utf8(F.col("body").cast("string")), selector),
    )
    columns = {"text": F.col("found.result"), "extraction_error": F.col("found.error")}
    return extracted_pages.withColumns(columns).drop("body", "found")


def get_extracted_documents(extracted_pages: DataFrame) -> DataFrame:
    """Return ``url, text`` for the pages that have main content."""
    return extracted_pages.filter(F.isnotnull("text")).select("url", "text")


def get_failed_pages(extracted_pages: DataFrame) -> DataFrame:
    """Return ``url, reason, detail`` for the pages that produced no document."""
    reason = (
        F.when(F.isnotnull("extraction_error"), "extraction_failed")
        .when(F.col("outcome") == "ok", "no_content")
        .otherwise(F.col("outcome"))
    )
    detail = F.coalesce(
        "extraction_error", "error", F.format_string("status %d", "status")
    )
    return extracted_pages.filter(F.isnull("text")).select(
        "url", reason.alias("reason"), detail.alias("detail")
    )


def count_page_outcomes_by_host(
    listings: DataFrame, extracted_pages: DataFrame
) -> DataFrame:
    """Count, per host, the listed URLs that could not be fetched, had no main content, or produced documents."""
    is_fetched = F.col("outcome") == "ok"
    has_content = F.col("usable")
    pages = extracted_pages.select(
        "url", "outcome", F.isnotnull("text").alias("usable")
    )
    return (
        listings.groupBy("url")
        .count()
        .join(pages, "url")
        .groupBy(host_of(F.col("url")).alias("host"))
        .agg(
            F.sum("count").alias("listings"),
            F.count("*").alias("urls"),
            F.count_if(~is_fetched).alias("fetch_failed"),
            F.count_if(is_fetched & ~has_content).alias("no_content"),
            F.count_if(has_content).alias("documents"),
        )
    )


def detect_document_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return ``url, change`` for new, changed and removed documents. Both inputs must have one ``text`` per URL."""
    new_digest = F.col("after")
    old_digest = F.col("before")
    digests = incoming_df.select("url", digest(F.col("text")).alias("after")).join(
        stored_df.select("url", digest(F.col("text")).alias("before")), "url", "full"
    )
    change = (
        F.when(old_digest.isNull(), "new")
        .when(new_digest.isNull(), "removed")
        .otherwise("changed")
    )
    return digests.filter(~new_digest.eqNullSafe(old_digest)).select(
        "url", change.alias("change")
    )


def find_reachable_urls(
    parsed_sitemaps: DataFrame, root_suffix: str = "/sitemap.xml"
) -> DataFrame:
    """Return ``root_url, url, depth, is_sitemap`` for every URL reachable from each root through nested sitemaps.

    The breadth-first search follows only links between sitemaps and materializes each level. Pages, which are far
    more numerous, are added by a single join at the end. Persist ``parsed_sitemaps``, as it is read repeatedly.
    """
    sitemaps = parsed_sitemaps.select(
        F.col("sitemap_url").alias("url"), F.lit(True).alias("is_sitemap")
    )
    links = (
        explode_sitemap_urls(parsed_sitemaps).select("sitemap_url", "url").distinct()
    )
    links = materialize(
        skew_safe_join(links, sitemaps, "url", "left").fillna(False, ["is_sitemap"])
    )

    def follow_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        neighbors = skew_safe_join(
            nodes.withColumnRenamed("url", "sitemap_url"), edges, "sitemap_url"
        )
        return neighbors.groupBy("root_url", "url").agg(
            (F.min("depth") + 1).alias("depth")
        )

    roots = sitemaps.filter(F.col("url").endswith(root_suffix))
    frontier = roots.select(
        F.col("url").alias("root_url"), "url", F.lit(0).alias("depth")
    )
    visited = frontier
    sitemap_links = materialize(links.filter("is_sitemap"))
    for depth in count(1):
        frontier = materialize(
            follow_links(frontier, sitemap_links).join(
                visited, ["root_url", "url"], "left_anti"
            )
        )
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_PLAN == 0:
            visited = materialize(visited)
    pages = follow_links(visited, links.filter(~F.col("is_sitemap")))
    return visited.withColumn("is_sitemap", F.lit(True)).unionByName(
        pages.withColumn("is_sitemap", F.lit(False))
    )
