"""Size reports for stored chunks, used to tune and validate the chunk size limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.packing import ChunkSettings
from ragloom.functions.text import token_count
from ragloom.functions.tokenizing import Tokenizer, count_tokens, whitespace_tokenizer

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def measure_chunk_sizes(chunks: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return ``id, n_words, n_tokens, over_limit`` for each chunk, using the configured tokenizer."""
    content = F.col("content")
    sizes_df = chunks.select(
        "id",
        token_count(content).alias("n_words"),
        count_tokens(content, settings.tokenizer).alias("n_tokens"),
    )
    return sizes_df.withColumn("over_limit", F.col("n_tokens") > settings.max_tokens)


def audit_chunk_sizes(
    chunks: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Count the chunks per retriever that are empty, too short, within the limits or too long."""
    size = F.col("size")
    aggregations = {
        "n_chunks": F.count("*"),
        "n_empty": F.count_if(size == 0),
        "n_short": F.count_if(size.between(1, settings.min_tokens)),
        "n_fit": F.count_if(size.between(settings.min_tokens + 1, settings.max_tokens)),
        "n_long": F.count_if(size > settings.max_tokens),
        "total_tokens": F.sum(size),
        "max_tokens": F.max(size),
        "n_urls": F.count_distinct("url"),
    }
    sizes_df = chunks.withColumn(
        "size", count_tokens(F.coalesce("content", F.lit("")), settings.tokenizer)
    )
    return sizes_df.groupBy("retriever").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )


def estimate_size_quantiles(
    chunks: DataFrame, tokenizer: Tokenizer = whitespace_tokenizer
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile chunk size per retriever, ignoring chunks with null content."""
    sizes_df = chunks.dropna(subset=["content"]).withColumn(
        "size", count_tokens(F.col("content"), tokenizer)
    )
    estimates = F.percentile_approx(
        "size", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [estimates[i].alias(name) for i, name in enumerate(_QUANTILES)]
    return sizes_df.groupBy("retriever").agg(
        F.count("*").alias("n_chunks"), *quantile_cols
    )
