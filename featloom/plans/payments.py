"""Payment-risk feature preparation, binning and evaluation.

Payments carry an id, a label (1 fraud, 0 normal, -1 unlabelled), a day as
yyyymmdd and anonymised features f1..f24.  Column-wise statistics are one
aggregate pass; row-wise work stays in column expressions (no shuffle); global
order (ranks, quantiles, ROC) uses the bucketed prefix sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.operators.ordering import bin_by_edges, decile_edges, exact_quantiles, row_positions
from featloom.session import configure
from featloom.sources.tables import read_table

FEATURES = [f"f{i}" for i in range(1, 25)]
# Column groups for row-wise statistics.
FEATURE_GROUPS = {"g1": FEATURES[0:6], "g2": FEATURES[6:12], "g3": FEATURES[12:18],
                  "g4": FEATURES[18:24]}
# Right-closed class edges for fixed bins.
FIXED_BIN_EDGES = [3, 6, 10, 40]
# Ratio pairs (numerator, denominator, smoothing added to the denominator).
SMOOTHED_RATIOS = [("f2", "f1", 1.0), ("f6", "f5", 0.001), ("f10", "f9", 0.0001)]
# Columns whose maximum above this value marks them as dates or ids.
DATE_LIKE_THRESHOLD = 1_000_000


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "payments")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("label").isin(0, 1))


def clean(c: Column) -> Column:
    """NaN read as missing."""
    return F.when(F.isnan(c), None).otherwise(c)


# ---------------------------------------------------------------- cleaning

def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment, features with null, NaN and +inf replaced by 0 (-inf kept)."""
    df = payments(spark, data_dir)
    fill = lambda c: F.when(c.isNull() | F.isnan(c) | (c == F.lit(math.inf)), F.lit(0.0)).otherwise(c)
    return df.select("event_id", "label", "event_day", *[fill(F.col(f)).alias(f) for f in FEATURES])


def sigma_filter(spark: SparkSession, data_dir: str, k: float = 10.0) -> DataFrame:
    """Payments whose f1 lies within k sample standard deviations of the mean."""
    df = payments(spark, data_dir)
    x = clean(F.col("f1"))
    stats = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    if stats["m"] is None or stats["s"] is None:
        return df.where(F.lit(False)).select("event_id", "f1")
    return (df.where(x.isNotNull() & (F.abs(x - F.lit(stats["m"])) <= F.lit(k * stats["s"])))
            .select("event_id", "f1"))


def smoothed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios a / (b + eps) for fixed pairs; null on missing input or zero denominator."""
    df = payments(spark, data_dir)
    cols = [F.try_divide(F.col(a), F.col(b) + F.lit(eps)).alias(f"r_{a[1:]}_{b[1:]}")
            for a, b, eps in SMOOTHED_RATIOS]
    return df.select("event_id", *cols)


def pairwise_ratio_product(spark: SparkSession, data_dir: str,
                           group: tuple[int, ...] = (1, 2, 3, 4, 5, 6)) -> DataFrame:
    """One row per payment and ordered pair a < b of the group: fa / fb and fa * fb."""
    df = payments(spark, data_dir)
    pairs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                      F.try_divide(F.col(f"f{a}"), F.col(f"f{b}")).alias("ratio"),
                      (F.col(f"f{a}") * F.col(f"f{b}")).alias("product"))
             for i, a in enumerate(group) for b in group[i + 1:]]
    return df.select("event_id", F.inline(F.array(*pairs)))


def bin_of(x: Column) -> Column:
    """Index of the right-closed bin of x; null above the last edge."""
    b = F.when(x <= FIXED_BIN_EDGES[0], F.lit(0))
    for i, edge in enumerate(FIXED_BIN_EDGES[1:], 1):
        b = b.when(x <= edge, F.lit(i))
    return b


def fixed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed bins of f2 into class indexes; null above the last edge."""
    return payments(spark, data_dir).select("event_id", bin_of(F.col("f2")).alias("bin"))


def interaction_features(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """[1, f1..fn, fi * fj for i < j] with nulls as 0."""
    df = payments(spark, data_dir)
    xs = [F.coalesce(F.col(f"f{i}"), F.lit(0.0)) for i in range(1, n + 1)]
    terms = [F.lit(1.0)] + xs + [xs[i] * xs[j] for i in range(n) for j in range(i + 1, n)]
    return df.select("event_id", F.array(*terms).alias("poly"))


def _unpivot(df: DataFrame, cols=FEATURES) -> DataFrame:
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean(F.col(c)).alias("value")) for c in cols])))


def scale_features(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Max-abs scaling and population z-scores of f1..fn; nulls stay null."""
    df = payments(spark, data_dir)
    cols = [f"f{i}" for i in range(1, n + 1)]
    aggs = []
    for c in cols:
        aggs += [F.max(F.abs(clean(F.col(c)))).alias(f"m_{c}"), F.avg(clean(F.col(c))).alias(f"a_{c}"),
                 F.stddev_pop(clean(F.col(c))).alias(f"s_{c}")]
    st = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(cols, 1):
        m, a, s = st[f"m_{c}"], st[f"a_{c}"], st[f"s_{c}"]
        x = F.col(c)
        out.append((x / F.lit(m) if m else x).alias(f"maxabs_{i}"))
    for i, c in enumerate(cols, 1):
        a, s = st[f"a_{c}"], st[f"s_{c}"]
        x = F.col(c)
        z = F.when(x.isNull(), None).otherwise(
            (x - F.lit(a)) / F.lit(s) if s else F.lit(0.0))
        out.append(z.cast("double").alias(f"z_{i}"))
    return df.select("event_id", *out)


# ---------------------------------------------------------------- column profiles

def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: its largest value and whether that exceeds one million."""
    long = _unpivot(payments(spark, data_dir))
    return (long.groupBy("column_name").agg(F.max("value").alias("max_value"))
            .withColumn("date_like", F.col("max_value") > DATE_LIKE_THRESHOLD))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: count, nulls, mean, sample std, min, exact quartiles, max."""
    long = _unpivot(payments(spark, data_dir))
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("cnt"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    qdf = spark.createDataFrame(
        [(g[0], *v) for g, v in q.items()],
        "column_name string, q25 double, q50 double, q75 double")
    return (stats.join(F.broadcast(qdf), "column_name", "left")
            .select("column_name", "cnt", "nulls", "mean", "std", "min", "q25", "q50", "q75", "max"))


def prune_columns(spark: SparkSession, data_dir: str, max_null_rate: float = 0.5) -> DataFrame:
    """Per feature: null rate, the first earlier feature it copies exactly, and
    whether it is kept.  All pair comparisons run in one aggregate pass."""
    df = payments(spark, data_dir)
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(f"nr_{c}") for c in FEATURES]
    for i, c in enumerate(FEATURES):
        for d in FEATURES[:i]:
            aggs.append(F.count_if(~F.col(c).eqNullSafe(F.col(d))).alias(f"d_{c}_{d}"))
    st = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(FEATURES):
        dup = next((d for d in FEATURES[:i] if st[f"d_{c}_{d}"] == 0), None)
        nr = st[f"nr_{c}"]
        rows.append((c, nr, dup, nr is not None and nr <= max_null_rate and dup is None))
    return spark.createDataFrame(rows, "column_name string, null_rate double, dup_of string, kept boolean")


def select_k_best(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per feature: univariate F statistic against the label, its rank and whether kept."""
    df = labelled(payments(spark, data_dir))
    y = F.col("label").cast("double")
    aggs = []
    for c in FEATURES:
        x = clean(F.col(c))
        yc = F.when(x.isNotNull(), y)
        aggs += [F.corr(x, yc).alias(f"r_{c}"), F.count(x).alias(f"n_{c}"),
                 F.stddev_pop(x).alias(f"sx_{c}"), F.stddev_pop(yc).alias(f"sy_{c}")]
    st = df.agg(*aggs).first()
    rows = []
    for c in FEATURES:
        r, n, sx, sy = st[f"r_{c}"], st[f"n_{c}"], st[f"sx_{c}"], st[f"sy_{c}"]
        if r is None or not sx or not sy or math.isnan(r):
            f = None
        elif r * r >= 1:
            f = math.inf
        else:
            f = r * r / (1 - r * r) * (n - 2)
        rows.append((c, f))
    ranked = sorted(rows, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    out = [(c, f, i + 1, i < k) for i, (c, f) in enumerate(ranked)]
    return spark.createDataFrame(out, "column_name string, f_stat double, rank int, kept boolean")


# ---------------------------------------------------------------- row-wise groups

def row_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment and column group: min, max, sum, median, mean, mean absolute
    deviation and population skew of the non-null values.  Row-local: no shuffle.

    Built in stages (values, then count/sum/mean, then deviations) so each
    array and mean is computed once per row rather than inside every lambda."""
    df = payments(spark, data_dir)
    long = df.select("event_id", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grp"), F.array_sort(F.filter(
            F.array(*[clean(F.col(c)) for c in cols]), lambda x: x.isNotNull())).alias("v"))
        for g, cols in FEATURE_GROUPS.items()])).alias("e")).select("event_id", "e.grp", "e.v")
    long = long.where(F.size("v") > 0)
    base = long.select("event_id", "grp", "v", F.size("v").alias("n"),
                       F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x).alias("vsum"))
    base = base.withColumn("vmean", F.col("vsum") / F.col("n"))
    h = (F.col("n") - 1) / 2.0
    lo, hi = F.floor(h).cast("int"), F.ceil(h).cast("int")
    mom = base.select(
        "event_id", "grp", F.col("n").cast("int").alias("n"), F.array_min("v").alias("vmin"),
        F.array_max("v").alias("vmax"), "vsum",
        (F.get("v", lo) + (F.get("v", hi) - F.get("v", lo)) * (h - lo)).alias("vmedian"), "vmean",
        (F.aggregate("v", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("vmean"))) / F.col("n")).alias("vmad"),
        (F.aggregate("v", F.lit(0.0), lambda acc, x: acc + (x - F.col("vmean")) * (x - F.col("vmean")))
         / F.col("n")).alias("_m2"),
        (F.aggregate("v", F.lit(0.0), lambda acc, x: acc + (x - F.col("vmean")) * (x - F.col("vmean"))
                     * (x - F.col("vmean"))) / F.col("n")).alias("_m3"))
    return mom.select("event_id", "grp", "n", "vmin", "vmax", "vsum", "vmedian", "vmean", "vmad",
                      F.when((F.col("vmin") == F.col("vmax")) | (F.col("_m2") == 0), F.lit(0.0)).otherwise(F.col("_m3") / F.pow("_m2", 1.5)).alias("vskew"))


# ---------------------------------------------------------------- quantile bins

def quantile_bin_rates(spark: SparkSession, data_dir: str, col: str = "f2") -> DataFrame:
    """Deciles of a feature over all payments; per bin the fraud rate and class
    counts from labelled rows."""
    df = payments(spark, data_dir)
    edges = decile_edges(df, col).get((), [])
    x = clean(F.col(col))
    binned = df.select(F.when(x.isNull(), F.lit(-1)).otherwise(bin_by_edges(x, edges)).alias("bin"),
                       "label")
    lab = F.col("label").isin(0, 1)
    per = binned.groupBy("bin").agg(
        F.count_if(lab).alias("rows"), F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
        F.avg(F.when(lab, F.col("label").cast("double"))).alias("rate"))
    tot = per.agg(F.sum("pos").alias("tp"), F.sum("neg").alias("tn")).first()
    return per.select("bin", "rows", "pos", "neg", "rate",
                      (F.col("pos") / F.lit((tot["tp"] or 0) + 1.0)).alias("share_pos"),
                      (F.col("neg") / F.lit((tot["tn"] or 0) + 1.0)).alias("share_neg"))


def prediction_dependence(df: DataFrame, names: list[str]) -> DataFrame:
    """Normalised mutual information I(a; b) / sqrt(H(a) H(b)) between decile bins
    of each pair of score columns (rows where all are present); null when an
    entropy is 0."""
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in names)))
    binned = rows.select(*[bin_by_edges(F.col(c), decile_edges(rows, c).get((), [])).alias(c) for c in names])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    joint = binned.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs])).alias("p")).select("p.*").groupBy("a", "b", "x", "y").count()
    n = F.sum("count").over(_w("a", "b"))
    px = F.sum("count").over(_w("a", "b", "x"))
    py = F.sum("count").over(_w("a", "b", "y"))
    cells = joint.select("a", "b", "x", "y", (F.col("count") / n).alias("pxy"),
                         (px / n).alias("px"), (py / n).alias("py"))
    mi = cells.groupBy("a", "b").agg(
        F.sum(F.col("pxy") * F.log(F.col("pxy") / (F.col("px") * F.col("py")))).alias("mi"))
    hx = cells.select("a", "b", "x", "px").distinct().groupBy("a", "b").agg(
        (-F.sum(F.col("px") * F.log("px"))).alias("hx"))
    hy = cells.select("a", "b", "y", "py").distinct().groupBy("a", "b").agg(
        (-F.sum(F.col("py") * F.log("py"))).alias("hy"))
    out = mi.join(hx, ["a", "b"]).join(hy, ["a", "b"])
    return out.select("a", "b", F.when((F.col("hx") > 0) & (F.col("hy") > 0),
                                       F.col("mi") / F.sqrt(F.col("hx") * F.col("hy"))).alias("nmi"))


def _w(*cols):
    from pyspark.sql import Window
    return Window.partitionBy(*cols)


# ---------------------------------------------------------------- sampling, folds

def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rows weigh negatives / positives; negative rows weigh 1."""
    df = labelled(payments(spark, data_dir))
    c = df.agg(F.count_if(F.col("label") == 0).alias("neg"),
               F.count_if(F.col("label") == 1).alias("pos")).first()
    w = c["neg"] / c["pos"] if c["pos"] else None
    return df.select("event_id", "label",
                     F.when(F.col("label") == 1, F.lit(w)).otherwise(F.lit(1.0)).cast("double").alias("weight"))


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Labelled payments split into train and holdout by a seeded hash of the id."""
    df = labelled(payments(spark, data_dir))
    return df.select("event_id", F.when(unit_hash(F.col("event_id")) < share, "holdout")
                     .otherwise("train").alias("split"))


def fold_ids(df: DataFrame, key: str, k: int = 5, label: str | None = "label") -> DataFrame:
    """Random fold floor(k * u(key)) and, with a label, a stratified fold:
    position within the label ordered by u(key), modulo k."""
    out = df.withColumn("_u", unit_hash(F.col(key))).withColumn(
        "fold", F.floor(F.lit(k) * F.col("_u")).cast("int"))
    if label is None:
        return out.drop("_u")
    pos = row_positions(out, ["_u", key], [label], name="_pos")
    return pos.withColumn("strat_fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_u", "_pos")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Random and label-stratified k-fold ids for labelled payments."""
    df = labelled(payments(spark, data_dir)).select("event_id", "label")
    return fold_ids(df, "event_id", k).select("event_id", "fold", "strat_fold")


def _weekday_of_day(c: Column) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return F.weekday(F.to_date(c.cast("string"), "yyyyMMdd")) + 1


def match_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payments sampled so their weekday mix matches the unlabelled ones.

    Keep probability per stratum is q_s / p_s scaled so the largest is 1; the
    draw is a seeded hash of the id, so the sample is reproducible.  A weekday
    without labelled payments has nothing to sample and is left out."""
    df = payments(spark, data_dir).withColumn("stratum", _weekday_of_day(F.col("event_day")))
    unl = F.col("label") == -1
    lab = F.col("label").isin(0, 1)
    shares = df.groupBy("stratum").agg(F.count_if(unl).alias("u"), F.count_if(lab).alias("l"))
    w = _w()
    ratio = shares.select("stratum", ((F.col("u") / F.sum("u").over(w))
                                      / (F.nullif(F.col("l"), F.lit(0)) / F.sum("l").over(w))).alias("r"))
    probs = ratio.select("stratum", (F.col("r") / F.max("r").over(w)).alias("keep_p"))
    return (df.where(lab).join(F.broadcast(probs), "stratum")
            .where(unit_hash(F.col("event_id")) < F.col("keep_p"))
            .select("event_id", "stratum"))


# ---------------------------------------------------------------- votes, blends

def agreeing_vote(df: DataFrame, key: str, probs: list[str]) -> DataFrame:
    """Soft vote over model probabilities (missing ones skipped): class 1 when
    their mean exceeds 0.5; the score is the mean of the probabilities on the
    chosen side.  Rows with no probability are dropped."""
    s = F.col("_s")
    mean = F.aggregate(s, F.lit(0.0), lambda a, x: a + x) / F.size(s)
    cls = F.when(mean > 0.5, 1).otherwise(0)
    side = F.when(cls == 1, F.filter(s, lambda x: x > 0.5)).otherwise(F.filter(s, lambda x: x <= 0.5))
    score = F.aggregate(side, F.lit(0.0), lambda a, x: a + x) / F.size(side)
    present = F.filter(F.array(*[F.col(c).cast("double") for c in probs]), lambda x: x.isNotNull())
    return (df.select(key, present.alias("_s")).where(F.size("_s") > 0)
            .select(key, cls.alias("vote_class").cast("int"), score.alias("score")))


def weighted_blend(df: DataFrame, key: str, preds: list[str], weights=(0.7, 0.2, 0.1)) -> DataFrame:
    """Fixed-weight blend, plain mean and harmonic mean (null unless all are
    positive) of prediction columns, over rows where all are present."""
    cols = [F.col(c) for c in preds]
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in preds)))
    any_nonpos = F.lit(False)
    for c in cols:
        any_nonpos = any_nonpos | (c <= 0)
    harmonic = F.when(any_nonpos, None).otherwise(
        F.lit(float(len(cols))) / sum((F.lit(1.0) / c for c in cols), F.lit(0.0)))
    blend = sum((F.lit(w) * c for w, c in zip(weights, cols)), F.lit(0.0))
    mean = sum(cols, F.lit(0.0)) / float(len(cols))
    return rows.select(key, blend.alias("blend"), mean.alias("mean"), harmonic.alias("harmonic"))


def gated_blend(df: DataFrame, key: str, experts: list[str], gates: list[str]) -> DataFrame:
    """Per-row softmax over gate logits applied to expert scores (rows where all are present)."""
    rows = df.where(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in experts + gates)))
    top = F.greatest(*[F.col(g) for g in gates])
    ws = [F.exp(F.col(g) - top) for g in gates]
    den = sum(ws, F.lit(0.0))
    score = sum((w * F.col(e) for w, e in zip(ws, experts)), F.lit(0.0)) / den
    return rows.select(key, score.alias("score"))


# ---------------------------------------------------------------- correlations, batches

def feature_correlations(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Pairwise-complete Pearson correlation of f1..fn, one aggregate pass; null
    when either column is constant over the pair's rows."""
    df = payments(spark, data_dir)
    cols = [f"f{i}" for i in range(1, n + 1)]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, clean(F.col(a))), F.when(both, clean(F.col(b)))
        aggs += [F.corr(xa, xb).alias(f"r_{a}_{b}"), F.stddev_pop(xa).alias(f"sa_{a}_{b}"),
                 F.stddev_pop(xb).alias(f"sb_{a}_{b}"), F.count(xa).alias(f"n_{a}_{b}")]
    st = df.agg(*aggs).first()
    rows = []
    for a, b in pairs:
        r = st[f"r_{a}_{b}"]
        ok = st[f"sa_{a}_{b}"] and st[f"sb_{a}_{b}"] and r is not None and not math.isnan(r)
        rows.append((a, b, st[f"n_{a}_{b}"], r if ok else None))
    return spark.createDataFrame(rows, "a string, b string, rows bigint, corr double")


def shuffle_shards(spark: SparkSession, data_dir: str, epochs: int = 2, shards: int = 8,
                   batch: int = 256) -> DataFrame:
    """Shuffled training batches per epoch: each labelled payment goes to a hash
    shard, is ordered within it by a seeded hash of (id, epoch), and batches of
    256 are numbered in that order."""
    from pyspark.sql import Window
    df = labelled(payments(spark, data_dir)).select("event_id")
    rows = df.select("event_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("event_id"), F.lit(shards)).cast("int")).withColumn(
        "_u", unit_hash(F.col("event_id"), F.col("epoch").cast("string"), seed=3))
    w = Window.partitionBy("epoch", "shard").orderBy("_u", "event_id")
    return rows.select("event_id", "epoch", "shard",
                       ((F.row_number().over(w) - 1) / batch).cast("int").alias("batch"))


def clip_scores(scores: DataFrame, floor: float = 0.0, cap: float = 4.0, threshold: float = 0.0,
                replacement: float = 0.001) -> DataFrame:
    """Scores (event_id, s) limited in three ways, each from s itself: raised to
    the floor, lowered to the cap, replaced at or below a threshold.  Missing
    scores give no row."""
    s = F.col("s")
    return scores.where(s.isNotNull() & ~F.isnan(s)).select(
        "event_id", F.greatest(s, F.lit(floor)).alias("floored"), F.least(s, F.lit(cap)).alias("capped"),
        F.when(s > threshold, s).otherwise(F.lit(replacement)).alias("replaced"))
