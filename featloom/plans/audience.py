"""Ad audience scores from keyed sparse sample lines.

A classifier is fitted once on the labelled lines and kept in a store; later runs
load it and only score.  Samples stay sparse from the text line to the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.operators.metrics import binary_auc
from featloom.operators.models import classifier, p_one, training_table
from featloom.session import output_dir
from featloom.sources.fitted import FittedStore
from featloom.sources.libsvm import check_lines, fault_counts, sparse_vector

# Feature ids run from 0 to WIDTH - 1.
WIDTH = 1_000_000
HOLDOUT_SHARE = 0.3


def audience_samples(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """lines with the parsed columns of `line`: label, qid, aid, features and fault."""
    return check_lines(lines, "line", width=width, first_id=0, keys=("qid", "aid"))


def fit_audience_model(samples: DataFrame, width: int = WIDTH) -> PipelineModel:
    """An L2 logistic model on (label, features)."""
    table = training_table(samples.select("label", sparse_vector(F.col("features"), width).alias("features")))
    return Pipeline(stages=[classifier("logistic", maxIter=30, regParam=0.02)]).fit(table)


def score_audience(model: PipelineModel, samples: DataFrame, width: int = WIDTH) -> DataFrame:
    """samples with score = P(label 1); a score depends on the sample's own features only."""
    vectors = samples.withColumn("_v", sparse_vector(F.col("features"), width)).withColumnRenamed("features", "_pairs")
    scored = model.transform(vectors.withColumnRenamed("_v", "features"))
    return scored.select(*[F.col("_pairs").alias(c) if c == "features" else c for c in samples.columns], p_one().alias("score"))


def holdout_auc(samples: DataFrame, width: int = WIDTH) -> float | None:
    """AUC on the samples of 30% of the users, scored by a model fitted on the others."""
    held = unit_hash(F.col("qid")) < HOLDOUT_SHARE
    rest = samples.where(~held)
    if rest.select("label").distinct().count() < 2:
        return None
    return binary_auc(score_audience(fit_audience_model(rest, width), samples.where(held), width))


def audience_scores(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Score every valid test line of `sample_lines` with the stored audience model.

    A store without a model gets one, fitted on all valid training lines with label 0
    or 1, and its holdout AUC.  Counts of invalid lines and the scores, with four
    decimals, are written beside it.
    """
    store = FittedStore(spark, store_path or output_dir(spark, "audience"))
    parsed = training_table(audience_samples(spark.read.parquet(f"{data_dir}/sample_lines.parquet")))
    store.save_table("invalid-lines", fault_counts(parsed.select("line", "fault")))
    valid = parsed.where("fault is null")
    labelled = valid.where("split = 'train' and label in (0, 1)").select("qid", "label", "features")
    if not store.versions("model"):
        store.save_table("holdout-auc", spark.createDataFrame([(holdout_auc(labelled),)], "auc double"))
    model = store.model("model", lambda: fit_audience_model(labelled))
    scores = score_audience(model, valid.where("split = 'test'")).select(
        "line_no", F.col("qid").alias("uid"), "aid", "score")
    scores.select("uid", "aid", F.format_string("%.4f", "score").alias("score")).write.csv(
        output_dir(spark, "audience-scores"), header=True)
    return scores
