"""Payment feature preparation and evaluation, checked against reference SQL."""

import pytest

from featloom.operators.metrics import roc_points, tpr_at_fpr_levels
from featloom.plans import payments as P
from featloom.plans import payments_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (P.fill_missing, S.FILL_MISSING_SQL, ["event_id"]),
    (P.sigma_filter, S.SIGMA_FILTER_SQL, ["event_id"]),
    (P.smoothed_ratios, S.SMOOTHED_RATIOS_SQL, ["event_id"]),
    (P.pairwise_ratio_product, S.PAIRWISE_RATIO_PRODUCT_SQL, ["event_id", "a", "b"]),
    (P.fixed_bins, S.FIXED_BINS_SQL, ["event_id"]),
    (P.interaction_features, S.INTERACTION_FEATURES_SQL, ["event_id"]),
    (P.scale_features, S.SCALE_FEATURES_SQL, ["event_id"]),
    (P.column_roles, S.COLUMN_ROLES_SQL, ["column_name"]),
    (P.describe_features, S.DESCRIBE_FEATURES_SQL, ["column_name"]),
    (P.row_group_stats, S.ROW_GROUP_STATS_SQL, ["event_id", "grp"]),
    (P.quantile_bin_rates, S.QUANTILE_BIN_RATES_SQL, ["bin"]),
    (P.class_weights, S.CLASS_WEIGHTS_SQL, ["event_id"]),
    (P.holdout_split, S.HOLDOUT_SPLIT_SQL, ["event_id"]),
    (P.assign_folds, S.ASSIGN_FOLDS_SQL, ["event_id"]),
    (P.match_distribution, S.MATCH_DISTRIBUTION_SQL, ["event_id"]),
    (P.select_k_best, S.SELECT_K_BEST_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, key):
    assert_same(job(spark, small_dir), duck(small_dir).sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir).sql(sql).df(), key)


def test_golden_roc(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], "score double, label int")
    pts = roc_points(df)
    assert abs(pts.first()["auc"] - 0.75) < 1e-12
    m = tpr_at_fpr_levels(pts).first()
    assert abs(m["metric"] - 0.5) < 1e-12


def test_golden_vote(spark):
    df = spark.createDataFrame([("e1", 0.9, 0.6, 0.4, 0.3), ("e2", None, None, None, None)],
                               "event_id string, a double, b double, c double, d double")
    rows = P.agreeing_vote(df, "event_id", ["a", "b", "c", "d"]).collect()
    assert len(rows) == 1 and rows[0]["vote_class"] == 1 and abs(rows[0]["score"] - 0.75) < 1e-12


def test_blends(spark):
    df = spark.createDataFrame([("e1", 1.0, 2.0, 4.0), ("e2", -1.0, 2.0, 4.0)], "k string, a double, b double, c double")
    got = {r["k"]: r for r in P.weighted_blend(df, "k", ["a", "b", "c"]).collect()}
    assert abs(got["e1"]["blend"] - (0.7 + 0.4 + 0.4)) < 1e-12 and got["e2"]["harmonic"] is None
    assert abs(got["e1"]["harmonic"] - 3 / (1 + 0.5 + 0.25)) < 1e-12
    g = P.gated_blend(spark.createDataFrame([("e", 1.0, 3.0, 0.0, 0.0)], "k string, x double, y double, g1 double, g2 double"),
                      "k", ["x", "y"], ["g1", "g2"]).first()
    assert abs(g["score"] - 2.0) < 1e-12


def test_classification_summary_golden(spark):
    from featloom.operators.metrics import classification_summary
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.3, 1), (0.1, 0)], "score double, label int")
    r = classification_summary(df).first()
    assert r["accuracy"] == 0.5 and r["precision"] == 0.5 and r["recall"] == 0.5 and r["f1"] == 0.5


def test_prune_columns_finds_copies(spark, small_dir):
    out = {r["column_name"]: r for r in P.prune_columns(spark, small_dir).collect()}
    assert len(out) == 24
    assert all(0 <= r["null_rate"] <= 1 for r in out.values())


def test_prediction_dependence_bounds(spark, small_dir):
    df = P.payments(spark, small_dir)
    rows = P.prediction_dependence(df, ["f1", "f4", "f7", "f10"]).collect()
    assert len(rows) == 6
    assert all(r["nmi"] is None or -1e-9 <= r["nmi"] <= 1 + 1e-9 for r in rows)


def test_weekday_without_labels_is_left_out(spark, tiny_dir, tmp_path):
    from featloom.plans.payments import _weekday_of_day, match_distribution, payments
    from pyspark.sql import functions as F
    rows = payments(spark, tiny_dir).where((F.col("label") == -1) | (_weekday_of_day(F.col("event_day")) != 3))
    rows.write.parquet(f"{tmp_path}/payments.parquet")
    found = {r.stratum for r in match_distribution(spark, str(tmp_path)).select("stratum").distinct().collect()}
    assert found and 3 not in found
