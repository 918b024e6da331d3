"""Areas under the ROC curve."""

from pyspark.sql import functions as F

from featloom.operators.metrics import binary_auc, grouped_auc


def test_auc_scores_each_row_once(spark):
    """Scores may come from a costly model, so they are not computed for every pass."""
    calls = spark.sparkContext.accumulator(0)

    def model(i: int) -> float:
        calls.add(1)
        return i / 100

    rows = spark.range(100).select(F.udf(model, "double")("id").alias("score"), (F.col("id") % 4 == 3).cast("int").alias("label"))
    assert round(binary_auc(rows), 9) == 0.52
    assert calls.value == 100


def test_auc_of_every_group_with_ties_and_a_missing_class(spark):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.2, 1), ("b", 0.7, 0), ("c", 0.3, 0)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    assert grouped_auc(df, ["g"]) == {("a",): 0.875, ("b",): 0.0, ("c",): None}
