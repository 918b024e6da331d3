"""Evaluation of scores against labels as distributed aggregates.

ROC points come from distinct scores with their positive and negative counts;
running counts in descending score order use the bucketed prefix sums of
``ordering`` so no single task sees every score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.operators.ordering import prefix_sums
from featloom.session import cut_lineage


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def roc_points(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score (descending) plus the origin: score, tpr, fpr, auc.

    A point is taken after all rows with its score are counted, so tied scores
    form one step.  auc is the trapezoid area under the points, in every row.
    """
    spark = df.sparkSession
    # Stored, since several passes follow and the scores may come from a model.
    counts = cut_lineage(df.select(F.col(score).cast("double").alias("score"),
                                   F.col(label).cast("int").alias("_y"))
                         .groupBy("score")
                         .agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                              F.count_if(F.col("_y") != 1).alias("_neg")))
    totals = counts.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).collect()[0]
    p, n = float(totals["p"] or 0), float(totals["n"] or 0)
    cum = prefix_sums(counts, ["score"], ["_pos", "_neg"], descending=True)
    pl, nl = F.lit(p if p else None).cast("double"), F.lit(n if n else None).cast("double")
    pts = (cum.withColumn("tpr", F.col("_pos_cum") / pl)
              .withColumn("fpr", F.col("_neg_cum") / nl)
              .withColumn("_tp0", (F.col("_pos_cum") - F.col("_pos")) / pl)
              .withColumn("_fp0", (F.col("_neg_cum") - F.col("_neg")) / nl)
              .withColumn("_area", (F.col("fpr") - F.col("_fp0")) * (F.col("tpr") + F.col("_tp0")) / 2))
    auc = pts.agg(F.sum("_area")).collect()[0][0] if p and n else None
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "score double, tpr double, fpr double")
    return (pts.select("score", "tpr", "fpr").unionByName(origin)
            .withColumn("auc", F.lit(auc).cast("double")))


def tpr_at_fpr_levels(points: DataFrame, levels=(0.001, 0.005, 0.1),
                      weights=(0.4, 0.3, 0.3)) -> DataFrame:
    """TPR at the first ROC point (descending score) whose FPR is strictly above
    each level, and their weighted sum."""
    aggs = [F.max_by(F.col("tpr"), F.when(F.col("fpr") > lv, F.col("score"))).alias(f"tpr_{i + 1}")
            for i, lv in enumerate(levels)]
    row = points.where(F.col("score").isNotNull()).agg(*aggs)
    metric = None
    for i, w in enumerate(weights):
        term = F.lit(w) * F.col(f"tpr_{i + 1}")
        metric = term if metric is None else metric + term
    return row.withColumn("metric", metric)


def binary_auc(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """Area under the ROC curve as a number."""
    row = roc_points(df, score, label).select("auc").first()
    return None if row is None else row[0]


def grouped_auc(df: DataFrame, group_cols: Sequence[str], score: str = "score",
                label: str = "label") -> dict[tuple, float | None]:
    """Area under the ROC curve of every group (None where a class is missing), all
    groups in the same passes; tied scores form one step."""
    # Stored, since several passes follow and the scores may come from a model.
    counts = cut_lineage(df.groupBy(*group_cols, F.col(score).cast("double").alias("score"))
                         .agg(F.count_if(F.col(label) == 1).alias("_pos"),
                              F.count_if(F.col(label) != 1).alias("_neg")))
    cum = prefix_sums(counts, ["score"], ["_pos"], group_cols, descending=True)
    # Twice the pairs in right order, as whole numbers: equal rankings get equal areas.
    area = F.sum((F.col("_neg") * (2 * F.col("_pos_cum") - F.col("_pos"))).cast("decimal(38,0)"))
    rows = cum.groupBy(*group_cols).agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n"), area.alias("area")).collect()
    return {tuple(r[c] for c in group_cols): int(r["area"]) / (2 * r["p"] * r["n"]) if r["p"] and r["n"] else None
            for r in rows}


def log_loss(p: Column, y: Column, eps: float = 1e-15) -> Column:
    """Per-row log loss of probability p for label y, p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))


def classification_summary(scored: DataFrame, threshold: float = 0.5, score: str = "score",
                           label: str = "label") -> DataFrame:
    """Accuracy, precision, recall and F1 at a threshold, and log loss, in one aggregate."""
    y = F.col(label).cast("double")
    pred = F.col(score) >= threshold
    m = scored.agg(F.avg((pred.cast("int") == F.col(label)).cast("double")).alias("accuracy"),
                   F.count_if(pred & (F.col(label) == 1)).alias("tp"),
                   F.count_if(pred).alias("pp"), F.count_if(F.col(label) == 1).alias("ap"),
                   F.avg(log_loss(F.col(score), y)).alias("logloss"))
    precision = F.try_divide(F.col("tp").cast("double"), F.col("pp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("ap"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return m.select("accuracy", precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1"), "logloss")
