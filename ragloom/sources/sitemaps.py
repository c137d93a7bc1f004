"""Load sitemaps as ``sitemap_url, body`` rows and extract their URLs."""

from collections.abc import Sequence
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.guarded import safe_apply
from ragloom.functions.text import strip
from ragloom.sources.schemas import SCHEMAS
from ragloom.sources.web import OK, Transport, fetch_pages
from ragloom.validation import require_at_least, require_non_blank

# The element that holds a URL, in the namespace of the sitemap protocol.
_LOC_TAG = "{http://www.sitemaps.org/schemas/sitemap/0.9}loc"


def extract_recorded_sitemaps(responses: DataFrame) -> DataFrame:
    """Return the sitemaps in a crawl archive: XML responses that succeeded on the first attempt."""
    is_sitemap = (
        (F.col("attempt") == 1)
        & (F.col("status") == OK)
        & (F.col("content_type") == "application/xml")
    )
    return responses.filter(is_sitemap).select(
        F.col("url").alias("sitemap_url"), "body"
    )


def read_sitemap_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the ``.xml`` files under a directory."""
    xml_files = spark.read.load(
        directory, format="binaryFile", pathGlobFilter="*.xml", recursiveFileLookup=True
    )
    return xml_files.select(
        F.col("path").alias("sitemap_url"), F.col("content").alias("body")
    )


def fetch_sitemaps(
    spark: SparkSession, urls: Sequence[str], transport: Transport
) -> DataFrame:
    """Fetch the sitemaps at the given URLs. Failed fetches have a null body."""
    pages = fetch_pages(
        spark.createDataFrame([(url,) for url in urls], "url string"), transport
    )
    return pages.select(F.col("url").alias("sitemap_url"), "body")


def read_sitemaps(spark: SparkSession, source: str, transport: Transport) -> DataFrame:
    """Read sitemaps from a URL, a crawl archive whose path ends in ``.parquet``, or a directory of XML files."""
    require_non_blank(source=source)
    if source.startswith(("http://", "https://")):
        return fetch_sitemaps(spark, [source], transport)
    if source.rstrip("/").endswith(".parquet"):
        return extract_recorded_sitemaps(
            spark.read.schema(SCHEMAS["web_responses"]).parquet(source)
        )
    return read_sitemap_files(spark, source)


def parse_sitemaps(sitemaps: DataFrame, max_urls: int | None = None) -> DataFrame:
    """Parse sitemaps into ``sitemap_url, urls, error``: the non-blank URLs in document order, or an error message.

    ``max_urls`` limits each sitemap to its first N URLs; 0 or None means no limit.
    """
    require_at_least(0, max_urls=max_urls or 0)
    parsed = sitemaps.select(
        "sitemap_url",
        safe_apply(_parse_locations, F.col("body"), "array<string>").alias("parsed"),
    )
    urls = F.array_remove(F.transform("parsed.result", strip), "")
    return parsed.select(
        "sitemap_url",
        (F.slice(urls, 1, max_urls) if max_urls else urls).alias("urls"),
        F.when(
            F.isnull("parsed.result"), F.coalesce("parsed.error", F.lit("no body"))
        ).alias("error"),
    )


def explode_sitemap_urls(parsed: DataFrame) -> DataFrame:
    """Return one ``sitemap_url, position, url`` row per entry, including duplicates. Positions are zero-based."""
    return parsed.select("sitemap_url", F.posexplode("urls").alias("position", "url"))


def get_malformed_sitemaps(parsed: DataFrame) -> DataFrame:
    """Return ``url, reason, detail`` for the sitemaps that could not be fetched or parsed."""
    return parsed.filter(F.isnotnull("error")).select(
        F.col("sitemap_url").alias("url"),
        F.lit("malformed_sitemap").alias("reason"),
        F.col("error").alias("detail"),
    )


def _parse_locations(body: bytes | str) -> list[str]:
    # Spark's XML functions ignore namespaces, so they would treat image URLs as page URLs.
    return [
        "".join(element.itertext())
        for element in ElementTree.fromstring(body).iter(_LOC_TAG)
    ]
