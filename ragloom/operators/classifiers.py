"""MLlib logistic regression that handles small, imbalanced or empty training sets."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.functions.expressions import let
from ragloom.functions.text import extract_words
from ragloom.sources.scratch import materialize

# Feature hashing bounds the model size without dropping any terms.
NUM_HASH_FEATURES = 1 << 18

# Chi-squared critical value at a significance level of 0.01.
_CHI_SQUARED_THRESHOLD = 6.63
# The chi-squared test is unreliable for terms that occur in fewer examples than this.
_MIN_EXAMPLES = 3
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3

# Maps each label column to its row counts, indexed by class starting at 0.
ClassCounts = Mapping[str, Sequence[int]]


def hash_terms(text: Column) -> Column:
    """Hash a text's unigrams and bigrams into an array of distinct features."""

    def hash_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        bigrams = F.zip_with(
            tokens,
            next_tokens,
            lambda token, next_token: F.concat_ws(" ", token, next_token),
        )
        hashed = F.transform(
            F.concat(tokens, bigrams),
            lambda term: F.pmod(F.xxhash64(term), F.lit(NUM_HASH_FEATURES)),
        )
        return F.array_distinct(hashed).cast("array<string>")

    return let(extract_words(text), hash_ngrams)


def count_classes(
    examples: DataFrame, labels: Sequence[str], n_classes: int
) -> ClassCounts:
    """Count the rows per class for several label columns in one pass, ignoring null labels."""
    return (
        examples.agg(
            *[_class_count_array(label, n_classes).alias(label) for label in labels]
        )
        .first()
        .asDict()
    )


def fit_text_model(
    examples: DataFrame, labels: Sequence[str], n_classes: int, *, balanced: bool
) -> PipelineModel:
    """Fit one classifier per label column on the ``terms`` chosen by chi-squared feature selection."""
    counts = count_classes(examples, labels, n_classes)
    # The empty term never occurs. It keeps the vocabulary valid when no other term is informative.
    vocabulary = ["", *_select_significant_terms(examples, counts)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features", binary=True
    )
    models = fit_classifiers(
        vectorizer.transform(examples),
        counts,
        n_features=len(vocabulary),
        balanced=balanced,
    )
    return PipelineModel([vectorizer, *models])


def fit_classifiers(
    examples: DataFrame,
    counts: ClassCounts,
    *,
    n_features: int,
    balanced: bool,
    penalty: float = 1.0,
) -> list[LogisticRegressionModel]:
    """Fit one model per label column on the ``features`` vector. Each adds a ``<label>_probabilities`` column.

    With ``balanced``, classes are weighted by inverse frequency. Each class also gets one synthetic all-zero
    example, so the fit is defined even if a class, or the whole DataFrame, has no rows.
    """
    spark = examples.sparkSession
    n_classes = max(map(len, counts.values()))
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), n_features)).alias(
        "features"
    )
    priors = spark.range(0, n_classes, 1, 1).select(
        zero_vector, *[F.col("id").cast("int").alias(name) for name in counts]
    )
    # Collapse duplicate examples into one row with a count to reduce the data scanned per iteration.
    training_df = materialize(
        examples.select(priors.columns)
        .unionByName(priors)
        .groupBy(priors.columns)
        .count()
    )

    def fit(label: str) -> LogisticRegressionModel:
        n_rows = sum(counts[label]) + n_classes
        class_weights = [
            n_rows / (n_classes * (count + 1)) if balanced else 1.0
            for count in counts[label]
        ]
        weight = F.col("count") * F.lit(class_weights)[F.col(label)]
        estimator = LogisticRegression(
            labelCol=label,
            weightCol="weight",
            probabilityCol=f"{label}_probabilities",
            predictionCol=f"{label}_class",
            rawPredictionCol=f"{label}_margins",
            regParam=penalty / n_rows,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        return estimator.fit(
            training_df.dropna(subset=[label]).withColumn("weight", weight)
        )

    with ThreadPoolExecutor(len(counts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), label)
            for label in counts
        ]
    return [future.result() for future in futures]


def _class_count_array(label: str, n_classes: int) -> Column:
    return F.array(
        *[F.count_if(F.col(label) == class_id) for class_id in range(n_classes)]
    )


def _select_significant_terms(examples: DataFrame, counts: ClassCounts) -> list[str]:
    """Return the hashed terms that are significantly associated with any class, using the chi-squared test."""

    def chi_squared(label: str, class_id: int) -> Column:
        n_rows = float(sum(counts[label]))
        n_in_class = float(counts[label][class_id])
        n_with_term = sum(F.col(label)[i] for i in range(len(counts[label]))).cast(
            "double"
        )
        deviation = F.col(label)[class_id] * n_rows - n_with_term * n_in_class
        marginal_product = (
            n_with_term * (n_rows - n_with_term) * (n_in_class * (n_rows - n_in_class))
        )
        return F.when(
            n_with_term >= _MIN_EXAMPLES,
            F.try_divide(n_rows * deviation**2, marginal_product),
        )

    scores = [
        chi_squared(label, class_id)
        for label, class_counts in counts.items()
        for class_id in range(len(class_counts))
    ]
    significant_terms = (
        examples.select(F.explode("terms").alias("term"), *counts)
        .groupBy("term")
        .agg(
            *[
                _class_count_array(label, len(class_counts)).alias(label)
                for label, class_counts in counts.items()
            ]
        )
        .select("term", F.greatest(*scores).alias("dependence"))
        .filter(F.col("dependence") > _CHI_SQUARED_THRESHOLD)
    )
    return sorted(row.term for row in significant_terms.collect())
