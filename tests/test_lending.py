"""Lending features at the cutoff, each checked against its reference SQL."""

import pytest
from pyspark.sql import functions as F

from featloom.plans import lending
from featloom.plans import lending_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (lending.loan_amount_stats, S.LOAN_AMOUNT_STATS_SQL, ["uid"]),
    (lending.term_conditional_stats, S.TERM_CONDITIONAL_STATS_SQL, ["uid"]),
    (lending.previous_period_stats, S.PREVIOUS_PERIOD_STATS_SQL, ["uid"]),
    (lending.tenure_stats, S.TENURE_STATS_SQL, ["uid"]),
    (lending.lookback_sums, S.LOOKBACK_SUMS_SQL, ["uid"]),
    (lending.active_exposure, S.ACTIVE_EXPOSURE_SQL, ["uid"]),
    (lending.amount_due_ahead, S.AMOUNT_DUE_AHEAD_SQL, ["uid"]),
    (lending.instalment_status, S.INSTALMENT_STATUS_SQL, ["uid"]),
    (lending.balance_and_pressure, S.BALANCE_AND_PRESSURE_SQL, ["uid"]),
    (lending.limit_utilisation, S.LIMIT_UTILISATION_SQL, ["uid"]),
    (lending.chain_running_sum, S.CHAIN_RUNNING_SUM_SQL, None),
    (lending.chain_headroom, S.CHAIN_HEADROOM_SQL, ["uid"]),
    (lending.average_rank, S.AVERAGE_RANK_SQL, ["uid"]),
    (lending.recency_stats, S.RECENCY_STATS_SQL, ["uid"]),
    (lending.state_path, S.STATE_PATH_SQL, ["uid"]),
    (lending.purchase_threshold_counts, S.PURCHASE_THRESHOLD_COUNTS_SQL, ["uid"]),
    (lending.purchase_category_stats, S.PURCHASE_CATEGORY_STATS_SQL, ["uid", "cate_id"]),
    (lending.page_param_counts, S.PAGE_PARAM_COUNTS_SQL, None),
    (lending.category_page_cross, S.CATEGORY_PAGE_CROSS_SQL, ["uid", "cate_id", "pid"]),
    (lending.lagged_cohort_mean, S.LAGGED_COHORT_MEAN_SQL, ["attribute", "value", "serve_month"]),
    (lending.category_target_mean, S.CATEGORY_TARGET_MEAN_SQL, ["cate_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, key):
    assert_same(job(spark, small_dir), duck(small_dir).sql(sql).df(), key)


@pytest.mark.parametrize("job,sql,key", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir).sql(sql).df(), key)


def test_golden_moments(spark):
    # 1, 2, 2, 7, 20 decoded amounts for one borrower, all before the cutoff.
    import math
    vals = [1, 2, 2, 7, 20]
    rows = [(1, f"2024-06-0{i + 1} 00:00:00", math.log(v + 1, 5), 1) for i, v in enumerate(vals)]
    loans = (spark.createDataFrame(rows, "uid long, t string, loan_amount double, plannum int")
             .select("uid", F.to_timestamp("t").alias("loan_time"), "loan_amount", "plannum"))
    r = lending.amount_stats(loans).collect()[0]
    assert abs(r["std"] - 7.956130) < 1e-5
    assert abs(r["mad"] - 5.68) < 1e-9
    assert abs(r["kurt"] - 3.171462) < 1e-5
    assert abs(5 ** r["median"] - 1 - 2) < 1e-9


def test_golden_chain(spark):
    rows = [(1, "2016-08-01 10:00:00", 100.0), (1, "2016-09-02 09:00:00", 50.0),
            (1, "2016-10-03 09:00:00", 30.0)]
    import math
    loans = (spark.createDataFrame(rows, "uid long, t string, a double")
             .select("uid", F.to_timestamp("t").alias("loan_time"),
                     F.log(5.0, F.col("a") + 1).alias("loan_amount"), F.lit(1).alias("plannum")))
    from featloom.operators.chains import chain_running_totals
    got = [round(r["chain_total"], 6) for r in
           chain_running_totals(loans).orderBy("loan_time").collect()]
    assert got == [100.0, 150.0, 30.0]


def test_cutoff_isolation(spark, tiny_dir):
    """Rows at or after the cutoff change no history feature."""
    from featloom.sources.tables import read_table
    loans = read_table(spark, tiny_dir, "loans")
    later = loans.where(F.col("loan_time") >= F.lit("2025-01-01").cast("timestamp"))
    bumped = loans.unionByName(later.withColumn("loan_amount", F.col("loan_amount") + 1))
    a = lending.amount_stats(loans).orderBy("uid").collect()
    b = lending.amount_stats(bumped).orderBy("uid").collect()
    assert a == b


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_chain_segments_do_not_change_results(spark, request, which):
    from featloom.operators.chains import chain_running_totals
    from featloom.sources.tables import read_table
    loans = read_table(spark, request.getfixturevalue(which), "loans").where(F.col("loan_amount").isNotNull())
    cols = ["uid", "loan_time", "loan_amount", "plannum", "chain_no"]
    a = chain_running_totals(loans, segment_days=1).select(*cols, F.round("chain_total", 4).alias("t"))
    b = chain_running_totals(loans, segment_days=3650).select(*cols, F.round("chain_total", 4).alias("t"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_odd_chains_match_sql(spark, odd_dir):
    assert_same(lending.chain_running_sum(spark, odd_dir), duck(odd_dir).sql(S.CHAIN_RUNNING_SUM_SQL).df(), None)


def test_recency_weights_with_a_cutoff_inside_a_month(spark):
    """Loans of the cutoff's own month have no weight."""
    loans = spark.sql("""SELECT 1L AS uid, timestamp(day) AS loan_time, log(5, 101) AS loan_amount, 1 AS plannum
                         FROM VALUES ('2025-01-03'), ('2024-12-05'), ('2024-10-05'), ('2024-06-01') AS t(day)""")
    found = lending.recency_weighted(loans, "2025-01-15").first().weighted_sum
    assert abs(5 ** found - 1 - 100 * (4 + 1)) < 1e-6
