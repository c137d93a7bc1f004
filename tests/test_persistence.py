import pytest
from pyspark.sql import functions as F

from ragloom.plans.prediction import Persistence, run_cached_inference
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    ("write_seconds", "n_writes"), [(0, 4), (3600, 2)], ids=["slow", "quick"]
)
def test_inference_batches_are_combined_only_when_fast(
    spark, warehouse, write_seconds, n_writes
):
    def predict(df):
        requested_batches.append([key for (key,) in collect_sorted_tuples(df)])
        return df.withColumn("answer", F.col("id") * 2)

    requested_batches = []
    checkpoint_config = Persistence(part_rows=25, write_seconds=write_seconds)
    cached_df = run_cached_inference(
        warehouse.table("replies"),
        spark.range(100),
        ["id"],
        predict,
        "model",
        checkpoint_config,
    )
    assert collect_sorted_tuples(cached_df) == [(key, 2 * key) for key in range(100)]
    assert len(requested_batches) == n_writes and len(requested_batches[0]) < 50
    assert sorted(key for keys in requested_batches for key in keys) == list(range(100))
