"""Grouped descriptive statistics.

All statistics that merge (count, sums, extremes, central moments) are
computed in one aggregate with map-side partial aggregation; exact medians
rank only the value buckets that hold the middle ranks (``group_quantile``).
Mean absolute deviation needs the group mean first, so it is a second
aggregate over the rows joined to their group's mean; adaptive execution splits
a hot key on that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.functions.moments import corrected_kurtosis, corrected_skewness


def moment_columns(x: Column, prefix: str = "") -> list[Column]:
    """Aggregate expressions: count, sum, min, max, mean, sample std, raw
    population skewness and kurtosis (corrected later).  The median comes
    from ``group_quantile``."""
    p = prefix
    return [
        F.count(x).alias(f"{p}cnt"),
        F.sum(x).alias(f"{p}sum"),
        F.min(x).alias(f"{p}min"),
        F.max(x).alias(f"{p}max"),
        F.avg(x).alias(f"{p}mean"),
        F.stddev_samp(x).alias(f"{p}std_raw"),
        F.skewness(x).alias(f"{p}g1"),
        F.kurtosis(x).alias(f"{p}g2"),
    ]


def finish_moments(df: DataFrame, prefix: str = "") -> DataFrame:
    """Replace raw moment columns by the corrected ones: std (0 for one row),
    skew and kurt (0 for short or constant groups)."""
    p = prefix
    n, std = F.col(f"{p}cnt"), F.col(f"{p}std_raw")
    return (df
            .withColumn(f"{p}skew", corrected_skewness(n, F.col(f"{p}g1"), std))
            .withColumn(f"{p}kurt", corrected_kurtosis(n, F.col(f"{p}g2"), std))
            .withColumn(f"{p}std", F.coalesce(std, F.lit(0.0)))
            .drop(f"{p}std_raw", f"{p}g1", f"{p}g2"))


def mean_abs_dev(df: DataFrame, keys: Sequence[str], x: Column | str,
                 name: str = "mad") -> DataFrame:
    """Per group, mean |x - mean(x)| (not the median deviation)."""
    x = F.col(x) if isinstance(x, str) else x
    rows = df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull())
    means = rows.groupBy(*keys).agg(F.avg("_x").alias("_m"))
    return (rows.join(means, list(keys))
            .groupBy(*keys)
            .agg(F.avg(F.abs(F.col("_x") - F.col("_m"))).alias(name)))


def group_moments(df: DataFrame, keys: Sequence[str], x: Column | str,
                  prefix: str = "", with_mad: bool = True, with_median: bool = True) -> DataFrame:
    """cnt, sum, min, max, mean, std, skew, kurt (and median, mad) of x per group.
    Groups without a number are left out."""
    x = F.col(x) if isinstance(x, str) else x
    rows = df.select(*keys, x.alias("_x")).where(F.col("_x").isNotNull())
    out = finish_moments(rows.groupBy(*keys).agg(*moment_columns(F.col("_x"), prefix)), prefix)
    if with_median:
        out = out.join(group_quantile(rows, keys, "_x", 0.5, f"{prefix}median"), list(keys))
    else:
        out = out.where(~F.isnan(f"{prefix}min"))  # NaN is above all numbers
    if with_mad:
        out = out.join(mean_abs_dev(rows, keys, "_x", f"{prefix}mad"), list(keys))
    return out


# Value buckets used to split each group's rows when ranking for a quantile.
QUANTILE_BUCKETS = 64


def group_quantile(df: DataFrame, keys: Sequence[str], x: Column | str, prob: float = 0.5,
                   name: str = "q", buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Exact linearly interpolated quantile of x per group, without holding a
    group's values in one task.

    Rows are cut into global value buckets (approximate quantile boundaries);
    counts per (group, bucket) give each bucket's rank range; only the (at most
    two) buckets holding ranks floor((n-1)p) and ceil((n-1)p) are ranked, in
    windows partitioned by (group, bucket)."""
    from featloom.operators.ordering import bin_by_edges
    from pyspark.sql import Window
    x = F.col(x) if isinstance(x, str) else x
    vals = df.select(*keys, x.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    probs = [i / buckets for i in range(1, buckets)]
    row = vals.agg(F.percentile_approx("_v", probs, 10000).alias("b")).first()
    edges = sorted({b for b in (row["b"] or []) if b is not None})
    vals = vals.withColumn("_b", bin_by_edges(F.col("_v"), edges))
    counts = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_key = Window.partitionBy(*keys)
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(
        per_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_c").over(per_key)))
    h = (F.col("_n") - 1) * F.lit(prob)
    counts = (counts.withColumn("_lo", F.floor(h)).withColumn("_hi", F.ceil(h))
              .withColumn("_frac", h - F.floor(h)))
    hit = lambda r: (F.col("_before") <= r) & (r < F.col("_before") + F.col("_c"))
    need = counts.where(hit(F.col("_lo")) | hit(F.col("_hi"))).select(*keys, "_b", "_before", "_lo", "_hi", "_frac")
    ranked = vals.join(need, [*keys, "_b"]).withColumn(
        "_r", F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("_v")) - 1)
    picked = ranked.where((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_hi")))
    out = picked.groupBy(*keys).agg(F.min_by("_v", "_r").alias("_vlo"), F.max_by("_v", "_r").alias("_vhi"),
                                    F.first("_frac").alias("_f"))
    return out.select(*keys, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_f")).alias(name))
