"""Predefined queries that run each operator on a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.llm import bpe
from ragloom.llm.exact_copies import find_exact_duplicates
from ragloom.llm.identifiers import IDENTIFIER_KINDS
from ragloom.llm.inner_product_search import quantize, top_inner_products
from ragloom.llm.jaccard_join import find_near_duplicates
from ragloom.llm.languages import train_language_model
from ragloom.llm.personal_data import find_personal_data
from ragloom.llm.quality import train_quality_model
from ragloom.llm.sequence_packing import split_into_pieces, pack_pieces
from ragloom.llm.shingles import SimilarityConfig
from ragloom.llm.token_counts import count_tokens
from ragloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from ragloom.llm.vocabulary import vocabulary_path
from ragloom.session import prepare_session
from ragloom.sources.inputs import input_path, repartition_small_scan

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
QUALITY_THRESHOLD = 0.3

# Each rule is (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read all columns of a table. With ``spread``, repartition it across cores if it has few row groups."""
    path = input_path(data_dir, name)
    df = prepare_session(spark).read.parquet(path)
    return repartition_small_scan(df, path) if spread else df


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one that is kept among its exact duplicates."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(_text_or_empty(), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents", spread=True),
        vocabulary_path(BYTE_VOCABULARY),
    )
    n_bytes = F.octet_length(_text_or_empty()).cast("bigint").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document. The per-kind counts and the digest cover only pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: ~span["discovered"])
    return find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_discovered"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into pieces and assign each piece to a training sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents", spread=True))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence id and offset of each piece, with its token ids replaced by a checksum."""
    pieces = split_into_pieces(
        docs,
        vocabulary_path(BYTE_VOCABULARY),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked according to the URL rules."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), names=["verdict", "host", "path"])
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of an 80% split, then score all documents."""
    held_out = _fold_id(5) == 0
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    model = train_quality_model(read_table(spark, data_dir, "documents"), labels)
    scored = model.score(read_table(spark, data_dir, "documents", spread=True))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and the decoded text."""
    round_tripped = bpe.round_trip(
        read_table(spark, data_dir, "documents", spread=True),
        vocabulary_path(WORD_VOCABULARY),
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split, then predict the language of all documents."""
    held_out = _fold_id(4) == 2
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.predict(read_table(spark, data_dir, "documents", spread=True))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(words=3, threshold=0.9),
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
