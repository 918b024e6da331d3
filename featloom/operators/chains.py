"""Chained loans: a running total that restarts when a loan begins after the
previous loan's term (previous start + n calendar months + 1 day).

Skew-safe: each borrower's time line is cut into segments and work is
partitioned by (uid, segment), so one borrower with a large share of the loans
is spread over many tasks.  Everything is a prefix operation:

* the previous loan comes from lag() inside a segment, or from the last loan
  of the nearest earlier non-empty segment at the segment's first row;
* chain_no is the running count of chain starts;
* chain_total is the running sum S of amounts minus S just before the
  chain's first loan (the latest start value, carried forward).

Per-segment totals and last values are small tables whose running values per
borrower give each segment its offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featloom.functions.money import dec

ORDER = ["loan_time", "loan_amount", "plannum"]
MICROS_PER_DAY = 86_400_000_000


def chain_running_totals(loans: DataFrame, segment_days: int = 30) -> DataFrame:
    """One row per loan: chain_no (1-based per uid) and chain_total (money,
    running sum within the chain).  Order: loan_time, loan_amount, plannum."""
    seg_len = segment_days * MICROS_PER_DAY
    work = (loans.withColumn("_A", dec(F.col("loan_amount")))
            .withColumn("_seg", F.floor(F.unix_micros("loan_time") / F.lit(seg_len)))
            .repartition("uid", "_seg"))
    inside = Window.partitionBy("uid", "_seg").orderBy(*ORDER)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy("uid").orderBy("_seg")
    before = across.rowsBetween(Window.unboundedPreceding, -1)

    # previous loan: inside the segment, else the last loan of an earlier segment
    last = work.groupBy("uid", "_seg").agg(F.max(F.struct(*ORDER)).alias("_last"))
    last = last.select("uid", "_seg", F.lag("_last").over(across).alias("_edge"))
    prev = F.coalesce(F.lag(F.struct(*ORDER)).over(inside), F.col("_edge"))
    flagged = work.join(last, ["uid", "_seg"]).withColumn("_prev", prev).drop("_edge")
    chain_end = F.timestamp_add("DAY", F.lit(1), F.timestamp_add(
        "MONTH", F.col("_prev.plannum"), F.col("_prev.loan_time")))
    flagged = flagged.withColumn("_brk", (F.col("_prev").isNull() | (F.col("loan_time") >= chain_end)).cast("int"))

    # running count of starts and running sum of amounts, with segment offsets
    flagged = (flagged.withColumn("_in_brk", F.sum("_brk").over(upto))
               .withColumn("_in_sum", F.sum("_A").over(upto)))
    totals = flagged.groupBy("uid", "_seg").agg(F.sum("_brk").alias("_t_brk"), F.sum("_A").alias("_t_sum"))
    offsets = totals.select("uid", "_seg",
                            F.coalesce(F.sum("_t_brk").over(before), F.lit(0)).alias("_o_brk"),
                            F.coalesce(F.sum("_t_sum").over(before), F.lit(0.0)).alias("_o_sum"))
    summed = (flagged.join(offsets, ["uid", "_seg"])
              .withColumn("chain_no", (F.col("_o_brk") + F.col("_in_brk")).cast("int"))
              .withColumn("_S", F.col("_o_sum") + F.col("_in_sum")))

    # S just before the current chain's first loan, carried forward
    summed = summed.withColumn("_cs", F.when(F.col("_brk") == 1, F.col("_S") - F.col("_A")))
    summed = summed.withColumn("_in_cs", F.last("_cs", ignorenulls=True).over(upto))
    seg_cs = summed.groupBy("uid", "_seg").agg(F.max_by("_cs", F.when(F.col("_cs").isNotNull(), F.struct(*ORDER)))
                                               .alias("_seg_cs"))
    carried = seg_cs.select("uid", "_seg", F.last("_seg_cs", ignorenulls=True).over(before).alias("_o_cs"))
    out = summed.join(carried, ["uid", "_seg"]).withColumn(
        "chain_total", F.col("_S") - F.coalesce(F.col("_in_cs"), F.col("_o_cs")))
    keep = [c for c in loans.columns] + ["chain_no", "chain_total"]
    return out.select(*keep)
