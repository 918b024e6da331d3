"""Global order without a one-partition window.

A window ordered over a whole table runs in a single task.  Instead, rows are
cut into value-range buckets (boundaries from an approximate quantile pass,
a bounded number of literals), each bucket is totalled, the small table of
bucket totals gives running offsets, and the exact running position is
finished by a window inside each bucket.  Equal order values always land in
the same bucket, so ties are handled inside one window.

Built on this:
  prefix_sums      running sums of weight columns in a global (per-group) order
  average_rank     1-based rank with ties sharing the mean position
  exact_quantiles  linearly interpolated percentiles, exact, bounded memory
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_count(spark, n_buckets: int | None) -> int:
    if n_buckets:
        return max(1, int(n_buckets))
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        parts = 200
    return max(16, min(parts, 1024))


def _search(v: Column, bound, lo: int, hi: int) -> Column:
    """Number of boundaries (indexes lo..hi-1, ascending) strictly below v,
    as a balanced comparison tree so it stays a compiled expression."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(v > bound(mid), _search(v, bound, mid + 1, hi)).otherwise(
        _search(v, bound, lo, mid))


def range_bucket(df: DataFrame, order_col: str, group_cols: Sequence[str] = (),
                 n_buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: a value-range bucket of ``order_col`` (numeric) per group.

    Boundaries come from ``percentile_approx``; with groups they are one small
    array per group (the group count must be small) joined by broadcast.
    """
    k = _bucket_count(df.sparkSession, n_buckets)
    probs = [i / k for i in range(1, k)]
    v = F.col(order_col).cast("double")
    if not probs:
        return df.withColumn("_bucket", F.lit(0))
    if not group_cols:
        row = df.agg(F.percentile_approx(v, probs, 10000).alias("b")).collect()[0]
        bounds = sorted(x for x in (row["b"] or []) if x is not None)
        if not bounds:
            return df.withColumn("_bucket", F.lit(0))
        return df.withColumn("_bucket", _search(v, lambda i: F.lit(float(bounds[i])), 0, len(bounds)))
    bounds = (df.groupBy(*group_cols)
              .agg(F.array_sort(F.percentile_approx(v, probs, 10000)).alias("_bounds")))
    joined = df.join(F.broadcast(bounds), list(group_cols), "left")
    m = len(probs)
    expr = _search(v, lambda i: F.element_at(F.col("_bounds"), i + 1), 0, m)
    return joined.withColumn("_bucket", F.coalesce(expr, F.lit(0))).drop("_bounds")


def prefix_sums(df: DataFrame, order_cols: Sequence[str], sum_cols: Sequence[str],
                group_cols: Sequence[str] = (), descending: bool = False,
                inclusive: bool = True, n_buckets: int | None = None,
                suffix: str = "_cum") -> DataFrame:
    """Running sums of ``sum_cols`` in the order of ``order_cols`` within each
    group.  Rows must be unique in (group, order) for a well-defined result.
    The first order column must be numeric (it drives the buckets)."""
    first = order_cols[0]
    key = F.col(first).cast("double")
    work = df.withColumn("_okey", -key if descending else key)
    work = range_bucket(work, "_okey", group_cols, n_buckets)
    tail = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols[1:]]
    order = [F.col("_okey").asc()] + tail
    totals = (work.groupBy(*group_cols, "_bucket")
              .agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols]))
    wt = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(wt), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    frame_end = Window.currentRow if inclusive else -1
    wb = Window.partitionBy(*group_cols, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    inner = work.select("*", *[F.coalesce(F.sum(c).over(wb), F.lit(0)).alias(f"_i_{c}")
                               for c in sum_cols])
    out = inner.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_o_{c}") + F.col(f"_i_{c}"))
    drop = ["_okey", "_bucket"] + [f"_o_{c}" for c in sum_cols] + [f"_i_{c}" for c in sum_cols]
    return out.drop(*drop)


def row_positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                  descending: bool = False, name: str = "pos",
                  n_buckets: int | None = None) -> DataFrame:
    """1-based row_number in a global (per-group) order, without one-task windows."""
    out = prefix_sums(df.withColumn("_one", F.lit(1)), order_cols, ["_one"], group_cols,
                      descending=descending, inclusive=True, n_buckets=n_buckets)
    return out.withColumnRenamed("_one_cum", name).drop("_one")


def average_rank(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                 name: str = "rank", n_buckets: int | None = None) -> DataFrame:
    """Ascending rank of ``value_col``; equal values share the mean of their
    positions (1, 2, 2, 7, 20 -> 1, 2.5, 2.5, 4, 5).  Nulls get no rank."""
    vals = (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n")))
    cum = prefix_sums(vals, [value_col], ["_n"], group_cols, inclusive=False,
                      n_buckets=n_buckets)
    ranks = cum.select(*group_cols, value_col,
                       (F.col("_n_cum") + (F.col("_n") + 1) / 2.0).cast("double").alias(name))
    return df.join(ranks, [*group_cols, value_col], "left")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (),
                    n_buckets: int | None = None) -> dict:
    """Exact percentiles with linear interpolation (as numpy's default and
    SQL ``percentile``/``quantile_cont``).

    Returns {group tuple: [value per prob]} (None for an empty group).  Works on
    distinct values with counts and global positions, so no task holds all
    values of a group; only the few rows at the target positions reach the
    driver (at most 2 per prob and group).  The group count must be small.
    """
    v = F.col(value_col).cast("double")
    vals = (df.select(*group_cols, v.alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_n")))
    cum = prefix_sums(vals, ["_v"], ["_n"], group_cols, inclusive=False, n_buckets=n_buckets)
    totals = {tuple(r[c] for c in group_cols): r["_total"]
              for r in vals.groupBy(*group_cols).agg(F.sum("_n").alias("_total")).collect()}
    plan = {}
    conds = []
    for g, total in totals.items():
        if not total:
            plan[g] = [None] * len(probs)
            continue
        pos = []
        for p in probs:
            h = (total - 1) * float(p)
            lo, hi = int(h // 1), int(-(-h // 1))
            pos.append((lo, hi, h - lo))
        plan[g] = pos
        wanted = sorted({x for lo, hi, _ in pos for x in (lo, hi)})
        hit = None
        for x in wanted:
            c = (F.col("_n_cum") <= F.lit(x)) & (F.col("_n_cum") + F.col("_n") > F.lit(x))
            hit = c if hit is None else (hit | c)
        gcond = None
        for name, val in zip(group_cols, g):
            c = F.col(name).eqNullSafe(F.lit(val))
            gcond = c if gcond is None else (gcond & c)
        conds.append(hit if gcond is None else (gcond & hit))
    if not conds:
        return {}
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    rows = cum.where(cond).select(*group_cols, "_v", "_n_cum", "_n").collect()
    found: dict = {}
    for r in rows:
        found.setdefault(tuple(r[c] for c in group_cols), []).append((r["_n_cum"], r["_n"], r["_v"]))

    def value_at(g, x):
        for start, n, val in found.get(g, []):
            if start <= x < start + n:
                return val
        return None

    out = {}
    for g, pos in plan.items():
        vals_g = []
        for item in pos:
            if item is None:
                vals_g.append(None)
                continue
            lo, hi, frac = item
            a, b = value_at(g, lo), value_at(g, hi)
            vals_g.append(None if a is None or b is None else a + (b - a) * frac)
        out[g] = vals_g
    return out


def decile_edges(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> dict:
    """Distinct, ascending 10%..90% interpolated percentiles per group."""
    q = exact_quantiles(df, value_col, [i / 10 for i in range(1, 10)], group_cols)
    return {g: sorted({x for x in vals if x is not None}) for g, vals in q.items()}


def bin_by_edges(x: Column, edges: Sequence[float]) -> Column:
    """Number of edges strictly below x (a compiled comparison tree of literals)."""
    edges = sorted(edges)
    return _search(x.cast("double"), lambda i: F.lit(float(edges[i])), 0, len(edges))
