"""Lending history features at a cutoff.

Every job reads the raw tables from ``data_dir`` and computes per-borrower
features from loans (and purchases / page views) strictly before the cutoff.
Money is decoded (5^x - 1) before arithmetic and re-encoded (log5(y + 1)) on
output where the feature is a money amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.money import enc
from featloom.functions.dates import MICROS_PER_DAY, epoch_micros, month_index
from featloom.functions.moments import corrected_kurtosis, corrected_skewness
from featloom.operators.chains import chain_running_totals
from featloom.operators.history import (DEFAULT_CUTOFF, date_lit, history_loans,
                                        history_purchases, history_views, ts_lit)
from featloom.operators.ordering import average_rank as _average_rank
from featloom.operators.stats import group_moments, group_quantile, mean_abs_dev
from featloom.session import configure
from featloom.sources.tables import read_table

# Loan terms in months that get their own columns.
LOAN_TERMS = [1, 3, 6, 12]
# Look-back windows in days for recent borrowing.
LOOKBACK_DAYS = [7, 21, 45, 57]
# Look-ahead horizons in days for instalments falling due.
LOOKAHEAD_DAYS = [7, 21, 45, 57]
# Days-after-close slack for loans still counted as running.
EXPOSURE_SLACK_DAYS = [2, 15, 21, 30, 45]
# Multiples of the base unit price for expensive-purchase counts; base price 65.
PRICE_MULTIPLES = [2, 10, 100, 1000]
BASE_PRICE = 65.0
# Exact money type for order-free sums that are compared for equality.
MONEY_DECIMAL = "decimal(30,6)"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _spine(borrowers: DataFrame) -> DataFrame:
    return borrowers.select("uid").distinct()


# ---------------------------------------------------------------- amounts

def amount_moments(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Count, sum, extremes, mean and deviation of decoded history amounts per uid,
    from one pass over the loans."""
    m = group_moments(history_loans(loans, cutoff), ["uid"], "A", with_mad=False, with_median=False)
    return m.select("uid", "cnt", *[enc(F.col(c)).alias(c) for c in ("sum", "min", "max", "mean")], "std")


def amount_stats(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Basic and shape statistics of decoded history amounts per uid."""
    hist = history_loans(loans, cutoff)
    m = group_moments(hist, ["uid"], "A")
    money = lambda c: enc(c)
    return m.select(
        "uid", "cnt",
        money(F.col("sum")).alias("sum"), money(F.col("min")).alias("min"),
        money(F.col("max")).alias("max"), money(F.col("mean")).alias("mean"),
        money(F.col("median")).alias("median"), F.col("std"),
        money(F.col("mean") + 0.5 * F.col("std")).alias("mean_std_05"),
        money(F.col("mean") + 1.0 * F.col("std")).alias("mean_std_1"),
        money(F.col("mean") + 2.0 * F.col("std")).alias("mean_std_2"),
        "mad", "skew", "kurt")


def loan_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: count, sum, extremes, mean, median, std, mean + k*std,
    mean absolute deviation, skewness and kurtosis of history loan amounts."""
    (loans,) = _tables(spark, data_dir, "loans")
    return amount_stats(loans)


def term_stats(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    aggs = [F.count_if(F.col("n") == t).alias(f"cnt_{t}") for t in LOAN_TERMS]
    aggs += [F.sum(F.when(F.col("n") == t, F.col("A"))).alias(f"_amt_{t}") for t in LOAN_TERMS]
    out = hist.groupBy("uid").agg(*aggs)
    return out.select("uid", *[f"cnt_{t}" for t in LOAN_TERMS],
                      *[enc(F.coalesce(F.col(f"_amt_{t}"), F.lit(0.0))).alias(f"amt_{t}")
                        for t in LOAN_TERMS])


def term_conditional_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: number and encoded amount of history loans per term."""
    (loans,) = _tables(spark, data_dir, "loans")
    return term_stats(loans)


def previous_month_stats(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = (history_loans(loans, cutoff)
            .withColumn("k", F.lit(0) + (F.year(ts_lit(cutoff)) * 12 + F.month(ts_lit(cutoff)))
                        - (F.year("loan_time") * 12 + F.month("loan_time")))
            .where(F.col("k").isin(1, 2)))
    a1 = F.when(F.col("k") == 1, F.col("A"))
    l1 = F.when(F.col("k") == 1, F.col("loan_amount"))
    base = hist.groupBy("uid").agg(
        F.sum(a1).alias("_s1"), F.avg(a1).alias("_m1"), F.count(a1).alias("prev_cnt"),
        F.stddev_samp(a1).alias("_sd"), F.skewness(a1).alias("_g1"), F.kurtosis(a1).alias("_g2"),
        F.min(l1).alias("prev_log_min"), F.max(l1).alias("prev_log_max"),
        F.sum(F.when(F.col("k") == 2, F.col("A"))).alias("_s2"))
    med = group_quantile(hist.where(F.col("k") == 1), ["uid"], "loan_amount", 0.5, "prev_log_median")
    mad = mean_abs_dev(hist.where(F.col("k") == 1), ["uid"], "A", "prev_mad")
    n = F.col("prev_cnt")
    none = n == 0
    return (base.join(mad, "uid", "left").join(med, "uid", "left").select(
        "uid",
        enc(F.col("_s1")).alias("prev_sum"), enc(F.col("_m1")).alias("prev_mean"),
        "prev_mad",
        F.when(none, None).otherwise(corrected_skewness(n, F.col("_g1"), F.col("_sd"))).alias("prev_skew"),
        F.when(none, None).otherwise(corrected_kurtosis(n, F.col("_g2"), F.col("_sd"))).alias("prev_kurt"),
        "prev_cnt", "prev_log_min", "prev_log_max", "prev_log_median",
        enc(F.coalesce(F.col("_s2"), F.lit(0.0))).alias("prev2_sum")))


def previous_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: statistics of last month's loans and the sum of the month before."""
    (loans,) = _tables(spark, data_dir, "loans")
    return previous_month_stats(loans)


def tenure(borrowers: DataFrame, loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff).select("uid", "loan_time")
    accounts = borrowers.select("uid", "active_date").dropDuplicates(["uid"])
    d = hist.join(accounts, "uid").withColumn(
        "d", F.datediff(F.to_date("loan_time"), F.col("active_date")))
    stats = d.groupBy("uid").agg(
        F.min("d").alias("tenure_min"), F.max("d").alias("tenure_max"),
        F.avg("d").alias("tenure_mean")).join(group_quantile(d, ["uid"], "d", 0.5, "tenure_median"), "uid")
    mad = mean_abs_dev(d, ["uid"], F.col("d").cast("double"), "tenure_mad")
    return (accounts
            .withColumn("account_age", F.datediff(date_lit(cutoff), F.col("active_date")))
            .join(stats, "uid", "left").join(mad, "uid", "left")
            .select("uid", "account_age", "tenure_min", "tenure_max", "tenure_mean",
                    "tenure_median", "tenure_mad"))


def tenure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: days from activation to each loan, summarised; account age."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return tenure(borrowers, loans)


# ---------------------------------------------------------------- point in time

def lookback(borrowers: DataFrame, loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    widest = max(LOOKBACK_DAYS)
    lo = F.timestamp_add("DAY", F.lit(-(widest + 1)), ts_lit(cutoff))
    recent = history_loans(loans, cutoff).where(F.col("loan_time") > lo)
    sums = recent.groupBy("uid").agg(*[
        F.sum(F.when(F.col("age") <= b, F.col("A"))).alias(f"_s{b}") for b in LOOKBACK_DAYS])
    return _spine(borrowers).join(sums, "uid", "left").select("uid", *[
        enc(F.coalesce(F.col(f"_s{b}"), F.lit(0.0))).alias(f"sum_{b}") for b in LOOKBACK_DAYS])


def lookback_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: encoded money borrowed within 7, 21, 45 and 57 days of the cutoff."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return lookback(borrowers, loans)


def exposure(borrowers: DataFrame, loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff).withColumn(
        "_close", F.timestamp_add("DAY", F.col("n") * 30, F.col("loan_time")))
    daily = F.col("A") / F.col("n") / 30.0
    aggs = []
    for tag, shift in (("p0", 0), ("p30", 30)):
        p = F.timestamp_add("DAY", F.lit(shift), ts_lit(cutoff))
        gap = F.floor((epoch_micros(p) - epoch_micros(F.col("_close"))) / F.lit(MICROS_PER_DAY))
        for b in EXPOSURE_SLACK_DAYS:
            aggs.append(F.sum(F.when((F.col("loan_time") <= p) & (gap <= b), daily))
                        .alias(f"exp_{tag}_{b}"))
    sums = hist.groupBy("uid").agg(*aggs)
    return _spine(borrowers).join(sums, "uid", "left")


def active_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: daily repayment load of loans running near the cutoff and 30 days on."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return exposure(borrowers, loans)


def due_ahead(borrowers: DataFrame, loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    paid = F.floor(F.col("age") / 30)
    live = (F.col("age") / 30.0) < F.col("n")
    aggs = []
    for h in LOOKAHEAD_DAYS:
        due = F.floor((F.col("age") + h) / 30) - paid
        amount = F.least(F.col("n") - paid, due) * F.col("A") / F.col("n")
        aggs.append(F.sum(F.when((due >= 1) & live, amount)).alias(f"_d{h}"))
    sums = hist.groupBy("uid").agg(*aggs)
    return _spine(borrowers).join(sums, "uid", "left").select("uid", *[
        enc(F.coalesce(F.col(f"_d{h}"), F.lit(0.0))).alias(f"due_{h}") for h in LOOKAHEAD_DAYS])


def amount_due_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: encoded instalments falling due within 7-57 days after the cutoff."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return due_ahead(borrowers, loans)


def instalments(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    left, a_ = F.col("left"), F.col("A")
    aggs, cols = [], ["uid"]
    for a in (0, 1):
        aggs += [F.count_if(left >= a).alias(f"open_cnt_{a}"),
                 F.count_if(left <= a).alias(f"cleared_cnt_{a}"),
                 F.sum(F.when(left <= a, a_)).alias(f"_ca{a}"),
                 F.count_if(left == a).alias(f"clearing_cnt_{a}"),
                 F.sum(F.when(left == a, a_)).alias(f"_ga{a}")]
        cols += [f"open_cnt_{a}", f"cleared_cnt_{a}",
                 enc(F.coalesce(F.col(f"_ca{a}"), F.lit(0.0))).alias(f"cleared_amt_{a}"),
                 f"clearing_cnt_{a}",
                 enc(F.coalesce(F.col(f"_ga{a}"), F.lit(0.0))).alias(f"clearing_amt_{a}")]
    return hist.groupBy("uid").agg(*aggs).select(*cols)


def instalment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loans open, cleared and clearing in the cutoff month and the next."""
    (loans,) = _tables(spark, data_dir, "loans")
    return instalments(loans)


def pressure(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    left = F.col("left")
    per = F.col("A") / F.col("n")
    aggs = []
    for a in range(4):
        aggs.append(F.sum(F.when(left >= a, per)).alias(f"_p{a}"))
        aggs.append(F.sum(F.when(left >= a, per * F.greatest(left - a + 1, F.lit(0)))).alias(f"_b{a}"))
    aggs += [F.sum(F.when(left >= 0, left)).alias("_tl"), F.count_if(left >= 0).alias("_open")]
    z = F.lit(0.0)
    return hist.groupBy("uid").agg(*aggs).select(
        "uid",
        *[enc(F.coalesce(F.col(f"_p{a}"), z)).alias(f"pressure_{a}") for a in range(4)],
        *[enc(F.coalesce(F.col(f"_b{a}"), z)).alias(f"balance_{a}") for a in range(4)],
        F.coalesce(F.col("_tl"), F.lit(0)).cast("bigint").alias("terms_left_0"),
        (F.coalesce(F.col("_p0"), z) / (F.col("_open") + 0.0001)).alias("pressure_per_loan_0"))


def balance_and_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: monthly repayment pressure and outstanding balance, 0-3 months on."""
    (loans,) = _tables(spark, data_dir, "loans")
    return pressure(loans)


def utilisation(borrowers: DataFrame, loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    from featloom.functions.money import dec
    hist = history_loans(loans, cutoff)
    per = hist.groupBy("uid").agg(
        F.sum(F.when(F.col("left") >= 1, F.col("A"))).alias("_in_use"),
        F.max("A").alias("_max_a"))
    acc = borrowers.select("uid", dec(F.col("credit_limit")).alias("_limit")).dropDuplicates(["uid"])
    lim = F.col("_limit")
    valid = lim.isNotNull() & (lim != 0)
    in_use = F.coalesce(F.col("_in_use"), F.lit(0.0))
    return acc.join(per, "uid", "left").select(
        "uid", enc(in_use).alias("in_use_amt"),
        F.when(valid, in_use / lim).alias("in_use_rate"),
        F.when(valid, enc(F.greatest(lim - in_use, F.lit(0.0)))).alias("free_amt"),
        F.when(valid, F.col("_max_a") / lim).alias("max_loan_rate"))


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: credit in use, its rate of the limit, free credit, largest loan / limit."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return utilisation(borrowers, loans)


# ---------------------------------------------------------------- chains, ranks

def chain_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each borrower's back-to-back loans, restarting at a break."""
    (loans,) = _tables(spark, data_dir, "loans")
    rows = loans.where(F.col("loan_amount").isNotNull())
    return chain_running_totals(rows).select(
        "uid", "loan_time", "loan_amount", "plannum", "chain_no", "chain_total")


def headroom(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    peaks = (chain_running_totals(hist.select("uid", "loan_time", "loan_amount", "plannum"))
             .groupBy("uid").agg(F.max("chain_total").alias("_peak")))
    left = F.col("left")
    bal = hist.groupBy("uid").agg(F.sum(F.when(
        left >= 0, F.col("A") / F.col("n") * F.greatest(left + 1, F.lit(0)))).alias("_bal"))
    return peaks.join(bal, "uid").select(
        "uid", enc(F.col("_peak")).alias("peak_chain"),
        enc(F.greatest(F.col("_peak") - F.coalesce(F.col("_bal"), F.lit(0.0)), F.lit(0.0))).alias("headroom"))


def chain_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: peak chained total before the cutoff and its excess over the balance."""
    (loans,) = _tables(spark, data_dir, "loans")
    return headroom(loans)


def total_rank(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Totals are also summed as exact decimals of micro-units, so equal totals
    compare equal whatever order the rows are added in."""
    totals = history_loans(loans, cutoff).groupBy("uid").agg(
        F.sum("A").alias("_total"),
        F.sum(F.col("A").cast(MONEY_DECIMAL)).alias("_exact"))
    ranked = _average_rank(totals, "_exact")
    return ranked.select("uid", enc(F.col("_total")).alias("total_enc"), "rank")


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global ascending rank of borrowers' total history borrowing, ties averaged."""
    (loans,) = _tables(spark, data_dir, "loans")
    return total_rank(loans)


def recency(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    m = group_moments(hist, ["uid"], F.col("age").cast("double"), prefix="age_")
    return m.select("uid", F.col("age_min").cast("bigint").alias("age_min"),
                    F.col("age_max").cast("bigint").alias("age_max"),
                    "age_mean", "age_median", "age_mad", "age_skew")


def recency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: statistics of loan ages in days before the cutoff."""
    (loans,) = _tables(spark, data_dir, "loans")
    return recency(loans)


def term_path(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff)
    seq = hist.groupBy("uid").agg(
        F.sort_array(F.collect_list(F.struct("loan_time", "loan_amount", "plannum"))).alias("_s"),
        F.count(F.lit(1)).alias("n"))
    return seq.select("uid", F.array_join(F.transform(
        "_s", lambda s: s["plannum"].cast("string")), ":").alias("path"), "n")


def state_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loan terms in time order joined into one token."""
    (loans,) = _tables(spark, data_dir, "loans")
    return term_path(loans)


# ---------------------------------------------------------------- purchases, views

def price_threshold_counts(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    rows = history_purchases(purchases, cutoff)
    return rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("cnt_all"),
        *[F.count_if(F.col("unit_price") > BASE_PRICE * m).alias(f"cnt_gt_{m}")
          for m in PRICE_MULTIPLES])


def purchase_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: purchases whose unit price exceeds 2-1000 times the base price."""
    (purchases,) = _tables(spark, data_dir, "purchases")
    return price_threshold_counts(purchases)


def category_stats(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    rows = history_purchases(purchases, cutoff).withColumn(
        "_spend", F.col("unit_price") * F.col("qty"))
    return rows.groupBy("uid", "cate_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        enc(F.sum("_spend")).alias("spend"),
        enc(F.sum("discount_amt")).alias("discount"),
        F.stddev_samp("_spend").alias("spend_std"))


def purchase_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower and category: purchase count, encoded spend and discount, spend std."""
    (purchases,) = _tables(spark, data_dir, "purchases")
    return category_stats(purchases)


def page_counts(page_views: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    cells = history_views(page_views, cutoff).groupBy("uid", "pid", "param").agg(
        F.count(F.lit(1)).alias("views"))
    per_page = cells.groupBy("uid", "pid").agg(F.sum("views").alias("views")).select(
        "uid", "pid", F.lit(None).cast("int").alias("param"), "views")
    return per_page.unionByName(cells.where(F.col("param").isNotNull()))


def page_param_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: non-zero view counts per page and per (page, parameter)."""
    (views,) = _tables(spark, data_dir, "page_views")
    return page_counts(views)


def category_page_pairs(purchases: DataFrame, page_views: DataFrame,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    cats = history_purchases(purchases, cutoff, require_price=False).select("uid", "cate_id").distinct()
    pages = history_views(page_views, cutoff).select("uid", "pid").distinct()
    return cats.join(pages, "uid").select("uid", "cate_id", "pid")


def category_page_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: each (bought category, viewed page) pair before the cutoff."""
    purchases, views = _tables(spark, data_dir, "purchases", "page_views")
    return category_page_pairs(purchases, views)


def cohort_means(borrowers: DataFrame, loans: DataFrame) -> DataFrame:
    rows = loans.where(F.col("loan_amount").isNotNull()).join(
        borrowers.select("uid", "age", "sex").dropDuplicates(["uid"]), "uid")
    attrs = F.explode(F.array(
        F.struct(F.lit("age").alias("attribute"), F.col("age").cast("string").alias("value")),
        F.struct(F.lit("sex").alias("attribute"), F.col("sex").cast("string").alias("value"))))
    long = (rows.select(attrs.alias("a"), "loan_amount",
                        F.add_months(F.trunc(F.to_date("loan_time"), "month"), 1).alias("serve_month"))
            .select("a.attribute", "a.value", "serve_month", "loan_amount")
            .where(F.col("value").isNotNull()))
    return long.groupBy("attribute", "value", "serve_month").agg(
        F.avg("loan_amount").alias("mean_log"), F.count(F.lit(1)).alias("loans"))


def lagged_cohort_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored loan amount per (age or sex value, month), served the month after."""
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    return cohort_means(borrowers, loans)


def category_buyer_totals(purchases: DataFrame, loans: DataFrame,
                          cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    totals = history_loans(loans, cutoff).groupBy("uid").agg(F.sum("A").alias("_total"))
    buyers = history_purchases(purchases, cutoff, require_price=False).select("cate_id", "uid").distinct()
    return (buyers.join(totals, "uid", "left")
            .groupBy("cate_id").agg(F.count(F.lit(1)).alias("buyers"),
                                    enc(F.avg(F.coalesce(F.col("_total"), F.lit(0.0)))).alias("mean_total")))


def category_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: encoded mean history loan total of its distinct buyers."""
    purchases, loans = _tables(spark, data_dir, "purchases", "loans")
    return category_buyer_totals(purchases, loans)


# Weights of the last three months before the cutoff month, most recent first.
RECENCY_WEIGHTS = [4.0, 2.0, 1.0]


def recency_weighted(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    hist = history_loans(loans, cutoff).withColumn(
        "_k", month_index(ts_lit(cutoff)) - month_index(F.col("loan_time")))
    weights = F.array(*[F.lit(w) for w in RECENCY_WEIGHTS])
    w = F.coalesce(F.get(weights, F.col("_k").cast("int") - 1), F.lit(0.0))
    return hist.groupBy("uid").agg(enc(F.sum(F.col("A") * w)).alias("weighted_sum"))


def recency_weighted_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: encoded history borrowing weighted 4, 2, 1 over the three
    months before the cutoff month and 0 earlier."""
    (loans,) = _tables(spark, data_dir, "loans")
    return recency_weighted(loans)


# Normal draw (mean, standard deviation) for jittered labels, in money.
JITTER_MEAN = 200.0
JITTER_STD = 800.0


def label_jitter(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, threshold: float = 0.0) -> DataFrame:
    """Next-month labels per borrower; labels at or below the threshold become
    enc(max(0, N(200, 800))) drawn by Box-Muller from two seeded hashes of the uid."""
    from featloom.functions.hashing import unit_hash
    from featloom.operators.history import label_loans
    borrowers, loans = _tables(spark, data_dir, "borrowers", "loans")
    money = label_loans(loans, cutoff).groupBy("uid").agg(F.sum("A").alias("_m"))
    label = enc(F.coalesce(F.col("_m"), F.lit(0.0)))
    u1 = F.lit(1.0) - unit_hash(F.col("uid"), seed=21)
    u2 = unit_hash(F.col("uid"), seed=22)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
    draw = enc(F.greatest(F.lit(JITTER_MEAN) + F.lit(JITTER_STD) * z, F.lit(0.0)))
    return (_spine(borrowers).join(money, "uid", "left")
            .select("uid", label.alias("label"), F.when(label <= threshold, draw).otherwise(label).alias("jittered")))
