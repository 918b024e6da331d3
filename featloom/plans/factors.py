"""Latent factors and tensors built from purchase and page-view activity."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featloom.operators.history import DEFAULT_CUTOFF, history_purchases
from featloom.session import configure
from featloom.sources.tables import read_table

# Latent factors per borrower.
FACTORS = 5
# Days of the app-use tensor.
TENSOR_DAYS = 30


def svd_factors(spark: SparkSession, data_dir: str, k: int = FACTORS, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Five latent factors per borrower from the borrower x category purchase
    count matrix (principal components of the count vectors; the covariance is
    a distributed aggregate and only the small category x category matrix is
    decomposed)."""
    configure(spark)
    rows = history_purchases(read_table(spark, data_dir, "purchases"), cutoff, require_price=False)
    width = int(rows.agg(F.max("cate_id")).first()[0] or 0)
    counts = rows.groupBy("uid", "cate_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    per = counts.groupBy("uid").agg(F.map_from_entries(F.collect_list(F.struct("cate_id", "n"))).alias("_m"))
    vec = per.select("uid", array_to_vector(F.transform(F.sequence(F.lit(1), F.lit(width)),
                                                        lambda i: F.coalesce(F.element_at("_m", i), F.lit(0.0))))
                     .alias("counts"))
    model = PCA(k=k, inputCol="counts", outputCol="_f").fit(vec)
    out = model.transform(vec).select("uid", vector_to_array("_f").alias("_a"))
    return out.select("uid", *[F.col("_a")[i].alias(f"factor_{i + 1}") for i in range(k)])


def app_usage_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone user: a day x app tensor of seconds in each app, oldest day
    first, for neural sequence models.  Apps take their places in the order of
    their codes, and every app that occurs has one."""
    configure(spark)
    use = spark.read.parquet(f"{data_dir}/app_usage.parquet").distinct() \
        .where(F.col("days_ago").between(0, TENSOR_DAYS - 1) & F.col("app").isNotNull())
    # One row per app code.
    apps = use.select("app").distinct().withColumn("place", F.row_number().over(Window.orderBy("app")) - 1)
    width = apps.count()
    cells = use.join(apps, "app").groupBy("user_id", (TENSOR_DAYS - F.col("days_ago")).alias("day"), "place").agg(
        F.coalesce(F.sum(F.nanvl("seconds", F.lit(0.0))), F.lit(0.0)).cast("float").alias("seconds"))
    none = F.lit(0.0).cast("float")
    days = cells.groupBy("user_id", "day").agg(F.map_from_entries(F.collect_list(F.struct("place", "seconds"))).alias("m"))
    days = days.select("user_id", "day", F.transform(
        F.sequence(F.lit(0), F.lit(max(width, 1) - 1)), lambda a: F.coalesce(F.element_at("m", a), none)).alias("row"))
    users = days.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "row"))).alias("m"))
    return users.select("user_id", F.transform(
        F.sequence(F.lit(1), F.lit(TENSOR_DAYS)),
        lambda d: F.coalesce(F.element_at("m", d), F.array_repeat(none, width))).alias("tensor"))
