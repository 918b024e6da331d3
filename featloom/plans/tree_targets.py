"""Tree models for a numeric target and for its classes.

Both models see the same inputs, nulls included.  The value model predicts the
logarithm of a payment feature, the class model the bin that the feature falls into,
with a probability for every bin.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.operators.models import SEED, training_table, tree_inputs
from featloom.plans.payments import FEATURES, FIXED_BIN_EDGES, bin_of, payments

TARGET = "f2"
INPUTS = [c for c in FEATURES if c != TARGET]
CLASSES = len(FIXED_BIN_EDGES)


def target_rows(df: DataFrame) -> DataFrame:
    """Payments with features, value (log of 1 + the target, at least 0) and bin."""
    value = F.log1p(F.greatest(F.col(TARGET), F.lit(0.0)))
    return tree_inputs(df, INPUTS).select(
        "event_id", "label", "features", F.when(F.col(TARGET).isNotNull(), value).alias("value"), bin_of(F.col(TARGET)).alias("bin"))


def fit_value_and_class(rows: DataFrame) -> tuple:
    """(value model, class model) fitted to rows (features, value, bin).  Rows without
    a value are left out; rows without a bin train the value model only."""
    rows = training_table(rows.where("value is not null"))
    values = GBTRegressor(labelCol="value", maxDepth=5, maxIter=30, stepSize=0.15, subsamplingRate=0.8, seed=SEED)
    classes = RandomForestClassifier(labelCol="bin", numTrees=60, maxDepth=9, featureSubsetStrategy="onethird", seed=SEED)
    return values.fit(rows), classes.fit(rows.where("bin is not null"))


def predict_value_and_class(models: tuple, rows: DataFrame) -> DataFrame:
    """rows with value, class and probs.  A class unseen in training has probability 0;
    of equally likely classes the smallest is taken."""
    values, classes = models
    scored = values.setPredictionCol("_value").transform(rows)
    scored = classes.setPredictionCol("_class").transform(scored)
    known = vector_to_array("probability")
    probs = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda k: F.coalesce(F.get(known, k), F.lit(0.0)))
    scored = scored.select(*[c for c in rows.columns if c != "value"], F.col("_value").alias("value"), probs.alias("probs"))
    return scored.withColumn("class", (F.array_position("probs", F.array_max("probs")) - 1).cast("int"))


def tree_value_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted value and class of every unlabelled payment, learned from the labelled ones."""
    rows = target_rows(payments(spark, data_dir))
    models = fit_value_and_class(rows.where("label in (0, 1)"))
    return predict_value_and_class(models, rows.where("label = -1")).select("event_id", "value", "class", "probs")
