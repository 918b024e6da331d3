"""Statistics of groups as sparse features of the borrowers in them.

A statistic is fitted per attribute value or category and looked up for each
borrower: into one fixed slot, into a slot of its own for each value, or, where a
borrower belongs to many groups, as the few largest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.operators.history import DEFAULT_CUTOFF
from featloom.plans.lending import category_buyer_totals, cohort_means, history_purchases
from featloom.session import configure
from featloom.sources.tables import read_table

ATTRIBUTES = ["age", "sex"]
TOP_N = 3


def _feature(slot: Column, value: Column) -> Column:
    return F.struct(slot.cast("int").alias("id"), value.cast("double").alias("value"))


def top_n_stats(members: DataFrame, stats: DataFrame, key: str, group: str, stat: str, n: int = TOP_N) -> DataFrame:
    """(key, features): the n largest statistics of the groups that a key belongs to,
    in ids 1 to n.

    members is (key, group), stats (group, stat).  Repeated members count once, equal
    statistics of different groups take a slot each.  Keys whose groups have no
    statistic get no features.  Each task cuts its rows to n a key before they are
    shuffled, so a key with very many groups moves only a few.
    """
    joined = members.select(key, group).distinct().join(stats.select(group, F.col(stat).alias("_s")), group, "left")
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc_nulls_last("_s")))
    top = joined.withColumn("_k", place).where(F.col("_k") <= n)
    features = F.sort_array(F.collect_list(F.when(F.col("_s").isNotNull(), _feature(F.col("_k"), F.col("_s")))))
    return top.groupBy(key).agg(features.alias("features"))


def encode_top_n_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower, the three largest mean loan totals of the categories they bought."""
    configure(spark)
    purchases, loans = (read_table(spark, data_dir, t) for t in ("purchases", "loans"))
    members = history_purchases(purchases, DEFAULT_CUTOFF, require_price=False)
    return top_n_stats(members, category_buyer_totals(purchases, loans), "uid", "cate_id", "mean_total")


def _borrower_means(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """One row per borrower with a map from month to mean for each attribute, and the
    table (attribute, value, slot) that numbers the attribute values."""
    configure(spark)
    borrowers, loans = (read_table(spark, data_dir, t) for t in ("borrowers", "loans"))
    people = borrowers.groupBy("uid").agg(F.min(F.struct(*ATTRIBUTES)).alias("a")).select("uid", "a.*")
    means = cohort_means(borrowers, loans)
    by_value = means.groupBy("attribute", "value").agg(F.map_from_entries(
        F.collect_list(F.struct("serve_month", "mean_log"))).alias("means"))  # one entry a month
    for name in ATTRIBUTES:
        own = by_value.where(F.col("attribute") == name).select(F.col("value").cast("int").alias(name), F.col("means").alias(f"{name}_means"))
        people = people.join(own, name, "left")
    return people, means


def encode_stat(spark: SparkSession, data_dir: str, month: str = "2025-01-01") -> DataFrame:
    """Per borrower, the mean loan of their age in slot 1 and of their sex in slot 2, as
    served in one month; 0 where there is none."""
    people, _ = _borrower_means(spark, data_dir)
    at = F.lit(month).cast("date")
    return people.select("uid", F.array(*[
        _feature(F.lit(k), F.coalesce(F.get(F.map_values(F.map_filter(f"{a}_means", lambda m, _: m == at)), F.lit(0)), F.lit(0.0)))
        for k, a in enumerate(ATTRIBUTES, 1)]).alias("features"))


def encode_stat_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower and month, the mean loans of their age and sex in slots of their own.

    Slots number the ages, then the sexes, in ascending order and are the same in
    every month; only the values change."""
    people, means = _borrower_means(spark, data_dir)
    months = [r.serve_month for r in means.select("serve_month").distinct().orderBy("serve_month").collect()]
    before = F.lit(0)
    for name in ATTRIBUTES:
        values = people.where(F.col(name).isNotNull()).select(name).distinct()
        slots = values.select(name, (F.row_number().over(Window.orderBy(name))).alias(f"{name}_slot"))  # ages and codes are few
        people = people.join(slots, name, "left").withColumn(f"{name}_slot", F.col(f"{name}_slot") + before)
        before = before + values.count()
    rows = people.select("*", F.explode(F.array(*map(F.lit, months)).cast("array<date>")).alias("serve_month"))
    found = [F.when(F.col(f"{a}_means")[F.col("serve_month")].isNotNull(),
                    _feature(F.col(f"{a}_slot"), F.col(f"{a}_means")[F.col("serve_month")])) for a in ATTRIBUTES]
    return rows.select("uid", "serve_month", F.array_compact(F.array(*found)).alias("features"))
