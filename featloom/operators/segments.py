"""Per-key running counts and time windows that survive one very hot key.

A window partitioned by a key alone sends all of a key's rows to one task; a
key holding a third of the table would then serialise the job.  These helpers
cut each key's time line into segments and partition by (key, segment):

* running counts (``prior_counts``): counts within a segment come from a window
  on (key, segment); counts of earlier segments come from a small table of
  per-segment totals whose running sum is taken per key.
* bounded look-back windows (``trailing_counts``): each segment also receives
  copies of the rows that fall within the window length before it, so every
  row sees its whole window inside its own segment; the copies are dropped after.
* neighbours (``neighbour_times``): previous and next rows come from lag/lead
  within a segment, and from the adjacent non-empty segment at its edges.

Results are exact; the segment length only moves work between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp"))


def prior_counts(df: DataFrame, keys: Sequence[str], ts: str, sub_keys: Sequence[Sequence[str]],
                 segment_seconds: int = 86_400, prefix: str = "prior") -> DataFrame:
    """Add, per row, the number of rows of its key with a strictly earlier ``ts``:
    column ``{prefix}`` for ``keys`` and ``{prefix}_{i}`` for each extra key list
    in ``sub_keys`` (for example the same key and the same page)."""
    seg_len = segment_seconds * MICROS_PER_SECOND
    work = df.withColumn("_seg", F.floor(_micros(ts) / F.lit(seg_len)))
    groups = [list(keys)] + [list(keys) + list(s) for s in sub_keys]
    names = [prefix] + [f"{prefix}_{i}" for i in range(1, len(groups))]
    work = work.repartition(*keys, "_seg")
    for g, name in zip(groups, names):
        upto = Window.partitionBy(*g, "_seg").orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)
        peers = Window.partitionBy(*g, "_seg", ts)
        work = work.withColumn(f"_in_{name}", F.count(F.lit(1)).over(upto) - F.count(F.lit(1)).over(peers))
    for g, name in zip(groups, names):
        totals = work.groupBy(*g, "_seg").agg(F.count(F.lit(1)).alias("_t"))
        before = Window.partitionBy(*g).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*g, "_seg", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias(f"_off_{name}"))
        work = work.join(offsets, [*g, "_seg"])
        work = work.withColumn(name, F.col(f"_off_{name}") + F.col(f"_in_{name}")).drop(
            f"_off_{name}", f"_in_{name}")
    return work.drop("_seg")


def trailing_counts(df: DataFrame, keys: Sequence[str], ts: str, windows: dict[str, int],
                    sub_keys: Sequence[str] = (), segment_seconds: int = 28 * 86_400) -> DataFrame:
    """For each row and each window (name -> seconds): ``cnt_{name}`` = other rows
    of the key with ts in [t - w, t], and ``match_{name}`` = those that also share
    ``sub_keys``.  Both ends are closed and the row itself is excluded."""
    widest = max(windows.values()) * MICROS_PER_SECOND
    seg_len = segment_seconds * MICROS_PER_SECOND
    t = _micros(ts)
    base = df.withColumn("_rid", F.monotonically_increasing_id()).withColumn("_t", t)
    own = base.withColumn("_seg", F.floor(F.col("_t") / F.lit(seg_len))).withColumn("_ctx", F.lit(False))
    # a row is context for the next segment(s) it can still see into
    reach = F.floor((F.col("_t") + F.lit(widest)) / F.lit(seg_len))
    ctx = (base.withColumn("_s0", F.floor(F.col("_t") / F.lit(seg_len)))
           .withColumn("_seg", F.explode(F.sequence(F.col("_s0") + 1, F.greatest(reach, F.col("_s0") + 1))))
           .where(F.col("_seg") <= reach).drop("_s0").withColumn("_ctx", F.lit(True)))
    both = own.unionByName(ctx).repartition(*keys, "_seg")
    out = both
    groups = {"cnt": [*keys, "_seg"]} | ({"match": [*keys, *sub_keys, "_seg"]} if sub_keys else {})
    for kind, group in groups.items():
        # Two running counts cost one step a row; a sliding frame is counted anew for every row.
        upto = lambda end: F.count(F.lit(1)).over(
            Window.partitionBy(*group).orderBy("_t").rangeBetween(Window.unboundedPreceding, end))
        out = out.select("*", *[(upto(0) - upto(-secs * MICROS_PER_SECOND - 1) - 1).alias(f"{kind}_{name}")
                                for name, secs in windows.items()])
    return out.where(~F.col("_ctx")).drop("_rid", "_t", "_seg", "_ctx")


def neighbour_times(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    segment_seconds: int = 86_400, seconds_col: str | None = None) -> DataFrame:
    """Add ``_prev`` and ``_next``: the order tuple (as a struct) of the previous
    and next row of the same key, null at the ends of the key's history.  The
    first order column is the time in epoch seconds (``seconds_col``)."""
    first = order[0]
    sec = F.col(seconds_col or first)
    work = df.withColumn("_seg", F.floor(sec / F.lit(segment_seconds))).withColumn(
        "_o", F.struct(*[F.col(c) for c in order]))
    w = Window.partitionBy(*keys, "_seg").orderBy(*order)
    work = work.withColumn("_p", F.lag("_o").over(w)).withColumn("_n", F.lead("_o").over(w))
    edges = work.groupBy(*keys, "_seg").agg(F.min("_o").alias("_lo"), F.max("_o").alias("_hi"))
    ws = Window.partitionBy(*keys).orderBy("_seg")
    edges = edges.select(*keys, "_seg", F.lag("_hi").over(ws).alias("_ph"), F.lead("_lo").over(ws).alias("_nl"))
    out = work.join(edges, [*keys, "_seg"])
    return (out.withColumn("_prev", F.coalesce("_p", "_ph")).withColumn("_next", F.coalesce("_n", "_nl"))
            .drop("_seg", "_o", "_p", "_n", "_ph", "_nl"))
