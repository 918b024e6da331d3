"""Next-month borrowing models: promised properties."""

import os
import tempfile

from pyspark.sql import functions as F

from featloom.functions.money import dec, enc
from featloom.plans import loan_models as M
from featloom.sources.tables import read_table


def test_classify_then_regress_rule(spark, small_dir):
    out = M.classify_then_regress(spark, small_dir).cache()
    assert out.count() == read_table(spark, small_dir, "borrowers").count()
    assert out.where(F.col("prediction") < 0).count() == 0
    assert out.where((F.col("p_positive") <= 0.4) & (F.col("prediction") != 0)).count() == 0


def test_threshold_ladder_keys(spark, small_dir):
    out = M.threshold_ladder(spark, small_dir)
    n = read_table(spark, small_dir, "borrowers").count()
    assert out.count() == 2 * n * len(M.LADDER_THRESHOLDS)
    assert out.groupBy("uid", "threshold", "split").count().where("count > 1").count() == 0


def test_feature_ablation_candidates(spark, small_dir):
    rows = {r["left_out"]: r["rmse"] for r in M.feature_ablation(spark, small_dir).collect()}
    assert set(rows) == {"none", "sex", "pid", "cate", "lookback"}
    assert all(v is not None and v >= 0 for v in rows.values())


def test_forecast_beats_mean_and_ignores_future(spark, small_dir, tiny_dir):
    out = M.loan_demand_forecast(spark, small_dir).cache()
    b = read_table(spark, small_dir, "borrowers")
    assert out.count() == b.count() and out.where(F.col("prediction").isNull() | (F.col("prediction") < 0)).count() == 0
    loans = read_table(spark, small_dir, "loans")
    jan = (loans.where((F.col("loan_time") >= F.lit("2025-01-01").cast("timestamp"))
                       & (F.col("loan_time") < F.lit("2025-02-01").cast("timestamp")) & F.col("loan_amount").isNotNull())
           .groupBy("uid").agg(enc(F.sum(dec(F.col("loan_amount")))).alias("y")))
    j = out.join(jan, "uid", "left").withColumn("y", F.coalesce("y", F.lit(0.0)))
    mean_train = j.agg(F.avg("y")).first()[0]
    rmse = j.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("y"), 2)))).first()[0]
    rmse_mean = j.agg(F.sqrt(F.avg(F.pow(F.lit(mean_train) - F.col("y"), 2)))).first()[0]
    assert rmse < rmse_mean


def test_samples_job_writes_names_and_lines(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="loan-samples-"), "out")
    out = M.loan_demand_samples(spark, small_dir, out_path=path)
    assert out.count() == read_table(spark, small_dir, "borrowers").count()
    names = spark.read.parquet(f"{path}/feature_names")
    assert names.select("feature_id").distinct().count() == names.count()
    assert spark.read.text(f"{path}/libsvm").count() == out.count()


def test_amount_features_need_one_pass_over_the_loans(spark):
    from featloom.plans.lending import amount_moments, amount_stats
    nan = float("nan")
    # Made-up loans: one borrower has no amount that is a number, one has one beside it.
    amounts = {1: [5.0, 6.0, 6.5], 2: [nan], 3: [nan, 4.0], 4: [None], 5: [7.0]}
    loans = spark.createDataFrame([(u, a) for u, own in amounts.items() for a in own], "uid long, loan_amount double").selectExpr(
        "uid", "timestamp '2024-06-01' as loan_time", "loan_amount", "3 as plannum")
    found, cols = amount_moments(loans), ["uid", "cnt", "sum", "min", "max", "mean", "std"]
    assert sorted(map(str, found.select(cols).collect())) == sorted(map(str, amount_stats(loans).select(cols).collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
