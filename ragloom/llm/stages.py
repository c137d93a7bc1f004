"""Corpus preparation stages. Each filters a DataFrame of documents and preserves its columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragloom.llm.batches import row_key
from ragloom.llm.exact_copies import find_exact_duplicates
from ragloom.llm.jaccard_join import find_near_duplicates
from ragloom.llm.languages import LETTER, UNDETERMINED, train_language_model
from ragloom.llm.shingles import SimilarityConfig
from ragloom.operators.joins import skew_safe_join


def drop_unknown_languages(docs: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Train a language classifier on ``lang``, then drop texts that have no letters or score below ``min_score``.

    If no row has a language label, there is no training data and only texts without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.counters:
        return docs.filter(F.col("text").rlike(LETTER))
    predictions = model.predict(
        docs.select(F.struct("*").alias("row")), text="row.text"
    )
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ties are broken arbitrarily."""
    keyed_docs = docs.select("doc_id", "text", row_key().alias("key"))
    keys_to_keep = (
        find_exact_duplicates(keyed_docs, carry=["key"]).filter("kept").select("key")
    )
    # Each task drops its duplicate rows before the shuffle, and the join reuses the resulting partitioning.
    rows = docs.select(F.struct("*").alias("row"), row_key().alias("key"))
    unique_rows = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("place = 1")
    return unique_rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates. Rows with a null id are kept."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return skew_safe_join(rows, duplicate_ids, "doc_id", "left_anti").select("row.*")
