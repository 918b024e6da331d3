"""Next-month borrowing models.

Samples are built at several cutoffs in one shared id space: the vocabulary
is fitted once on tokens before the scoring cutoff, and every training cutoff
reads only rows strictly before itself for its features and the following
month for its label.  Training rows from several cutoffs are stacked; the
scoring cutoff is never used for training.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.functions.money import enc
from featloom.operators.history import DEFAULT_CUTOFF, history_purchases, history_views, label_loans, ts_lit
from featloom.operators.models import SEED, classifier, p_one, parallel_fits, training_table
from featloom.operators.vocabulary import (align_feature_space, densify, fit_vocabulary, keep_id_ranges,
                                           space_width)
from featloom.plans import lending
from featloom.plans.lending import LOOKBACK_DAYS
from featloom.plans.samples import FAMILIES, MIN_COVER, borrower_tokens, samples_at
from featloom.session import configure, output_dir
from featloom.sources.libsvm import sample_line
from featloom.sources.tables import read_table

# Probability above which a borrower is predicted to borrow at all.
BORROW_THRESHOLD = 0.4
# Money thresholds of the classifier ladder.
LADDER_THRESHOLDS = [0, 2000, 5000, 10000, 15000, 20000, 25000, 30000, 35000, 50000]
# Cutoffs used to train the whole-job forecast.
FORECAST_TRAIN_CUTOFFS = ["2024-10-01", "2024-11-01", "2024-12-01"]


def tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return {n: read_table(spark, data_dir, n) for n in ("borrowers", "loans", "purchases", "page_views")}


def shared_space(t: dict, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, int]:
    vocab = fit_vocabulary(borrower_tokens(t["borrowers"], t["purchases"], t["page_views"], cutoff), MIN_COVER)
    space = training_table(align_feature_space(vocab, FAMILIES))
    return space, space_width(space)


def dense_samples(t: dict, space: DataFrame, width: int, cutoff: str) -> DataFrame:
    """Samples at a cutoff with a dense feature vector and the raw label money."""
    s = samples_at(t["borrowers"], t["loans"], t["purchases"], t["page_views"], space, width, cutoff)
    money = label_loans(t["loans"], cutoff).groupBy("uid").agg(F.sum("A").alias("money"))
    total = width + len(LOOKBACK_DAYS)
    return (s.join(money, "uid", "left").withColumn("money", F.coalesce("money", F.lit(0.0)))
            .withColumn("vec", array_to_vector(densify(F.col("features"), total))))


def classify_then_regress(spark: SparkSession, data_dir: str,
                          train_cutoffs=("2024-11-01", "2024-12-01")) -> DataFrame:
    """Zero unless a classifier gives P(borrow) above 0.4; then a regressor
    trained on borrowers who borrowed."""
    t = tables(spark, data_dir)
    space, width = shared_space(t)
    train = None
    for c in train_cutoffs:
        part = dense_samples(t, space, width, c)
        train = part if train is None else train.unionByName(part)
    train = training_table(train.withColumn("y", (F.col("label") > 0).cast("double")))
    score = dense_samples(t, space, width, DEFAULT_CUTOFF)
    cls = classifier("gbt", label="y", features="vec", maxIter=20, maxDepth=4).fit(train)
    reg = GBTRegressor(labelCol="label", featuresCol="vec", maxIter=20, maxDepth=4, seed=SEED).fit(
        train.where(F.col("label") > 0))
    scored = reg.transform(cls.transform(score).withColumn("p_positive", p_one()).drop(
        "prediction", "probability", "rawPrediction"))
    return scored.select("uid", "p_positive", F.when(F.col("p_positive") > BORROW_THRESHOLD,
                                                     F.greatest(F.col("prediction"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)).alias("prediction"))


def threshold_ladder(spark: SparkSession, data_dir: str, k: int = 4, train_cutoff: str = "2024-12-01") -> DataFrame:
    """Classifiers for next-month money above each threshold; out-of-fold scores
    for training rows and fold-mean scores for the scored cutoff."""
    t = tables(spark, data_dir)
    space, width = shared_space(t)
    train = training_table(dense_samples(t, space, width, train_cutoff).withColumn(
        "fold", F.floor(F.lit(k) * unit_hash(F.col("uid"))).cast("int")))
    score = training_table(dense_samples(t, space, width, DEFAULT_CUTOFF))
    jobs = [(th, f) for th in LADDER_THRESHOLDS for f in range(k)]

    def fit(job):
        th, f = job
        data = train.where(F.col("fold") != f).withColumn("y", (F.col("money") > th).cast("double"))
        return classifier("logistic", label="y", features="vec", regParam=0.1).fit(data)

    parts = []
    for (th, f), model in zip(jobs, parallel_fits(fit, jobs)):
        parts.append(model.transform(train.where(F.col("fold") == f)).select(
            "uid", F.lit(th).alias("threshold"), F.lit("train").alias("split"), p_one().alias("score")))
        parts.append(model.transform(score).select(
            "uid", F.lit(th).alias("threshold"), F.lit("score").alias("split"), p_one().alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("uid", "threshold", "split").agg(F.avg("score").alias("score"))


def feature_ablation(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Holdout RMSE of the next-month model with each feature family left out."""
    t = tables(spark, data_dir)
    space, width = shared_space(t)
    samples = samples_at(t["borrowers"], t["loans"], t["purchases"], t["page_views"], space, width, cutoff)
    samples = training_table(samples.withColumn("_hold", unit_hash(F.col("uid")) < 0.2))
    ranges = {r["family"]: (r["lo"], r["hi"]) for r in space.groupBy("family").agg(
        F.min("feature_id").alias("lo"), F.max("feature_id").alias("hi")).collect()}
    ranges["lookback"] = (width + 1, width + len(LOOKBACK_DAYS))
    total = width + len(LOOKBACK_DAYS)
    candidates = ["none"] + [f for f in FAMILIES + ["lookback"]]

    def rmse(left_out):
        keep = [rg for fam, rg in ranges.items() if fam != left_out]
        data = samples.withColumn("vec", array_to_vector(densify(keep_id_ranges(F.col("features"), keep), total)))
        model = GBTRegressor(labelCol="label", featuresCol="vec", maxIter=20, maxDepth=4, seed=SEED).fit(
            data.where(~F.col("_hold")))
        err = model.transform(data.where("_hold")).agg(
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]
        return (left_out, err)

    return spark.createDataFrame(parallel_fits(rmse, candidates), "left_out string, rmse double")


# ---------------------------------------------------------------- whole jobs

def borrower_features(t: dict, cutoff: str) -> DataFrame:
    """Numeric history features of every borrower at a cutoff (0 when absent)."""
    spine = t["borrowers"].select("uid").distinct()
    b, lo, pu, pv = t["borrowers"], t["loans"], t["purchases"], t["page_views"]
    blocks = [
        lending.lookback(b, lo, cutoff),
        lending.amount_moments(lo, cutoff).select("uid", *[F.col(c).alias(f"amt_{c}") for c in
                                                          ("cnt", "sum", "max", "mean", "std")]),
        lending.term_stats(lo, cutoff),
        lending.pressure(lo, cutoff).select("uid", "pressure_0", "pressure_1", "balance_0", "balance_1"),
        lending.due_ahead(b, lo, cutoff),
        history_views(pv, cutoff).where(F.col("click_time") >= F.timestamp_add("DAY", F.lit(-30), ts_lit(cutoff)))
        .groupBy("uid").agg(F.count(F.lit(1)).alias("views_30d")),
        history_purchases(pu, cutoff).groupBy("uid").agg(F.count(F.lit(1)).alias("purchases"),
                                                         enc(F.sum(F.col("unit_price") * F.col("qty"))).alias("spend")),
    ]
    out = spine
    for blk in blocks:
        out = out.join(blk, "uid", "left")
    cols = [c for c in out.columns if c != "uid"]
    return out.select("uid", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])


def labelled_features(t: dict, cutoff: str) -> DataFrame:
    label = label_loans(t["loans"], cutoff).groupBy("uid").agg(F.sum("A").alias("_m"))
    return (borrower_features(t, cutoff).join(label, "uid", "left")
            .withColumn("label", enc(F.coalesce(F.col("_m"), F.lit(0.0)))).drop("_m"))


def loan_demand_forecast(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Predict each borrower's next-month borrowing at the cutoff from a model
    trained on earlier cutoffs; report holdout RMSE and write the predictions."""
    from pyspark.ml.feature import VectorAssembler
    t = tables(spark, data_dir)
    train = None
    for c in FORECAST_TRAIN_CUTOFFS:
        part = labelled_features(t, c).withColumn("cutoff", F.lit(c))
        train = part if train is None else train.unionByName(part)
    feats = [c for c in train.columns if c not in ("uid", "label", "cutoff")]
    asm = VectorAssembler(inputCols=feats, outputCol="vec")
    train = training_table(asm.transform(train).withColumn("_hold", unit_hash(F.col("uid"), F.col("cutoff")) < 0.2))
    params = dict(labelCol="label", featuresCol="vec", maxIter=30, maxDepth=4, stepSize=0.1, seed=SEED)
    check, model = parallel_fits(GBTRegressor(**params).fit, [train.where(~F.col("_hold")), train])
    held = check.transform(train.where("_hold"))
    mean_label = train.where(~F.col("_hold")).agg(F.avg("label")).first()[0]
    report = held.agg(F.sqrt(F.avg(F.pow(F.greatest("prediction", F.lit(0.0)) - F.col("label"), 2))).alias("rmse"),
                      F.sqrt(F.avg(F.pow(F.lit(mean_label) - F.col("label"), 2))).alias("rmse_mean"),
                      F.count(F.lit(1)).alias("rows"))
    path = out_path or output_dir(spark, "loan_forecast")
    report.write.mode("overwrite").parquet(f"{path}/holdout_report")
    score = asm.transform(borrower_features(t, DEFAULT_CUTOFF))
    pred = model.transform(score).select("uid", F.greatest(F.coalesce("prediction", F.lit(0.0)), F.lit(0.0))
                                         .alias("prediction"))
    pred.write.mode("overwrite").parquet(f"{path}/predictions")
    return spark.read.parquet(f"{path}/predictions")


def loan_demand_samples(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                        out_path: str | None = None) -> DataFrame:
    """Every feature family at the cutoff encoded as sparse samples in one id
    space: token families first, then one slot per numeric history feature.
    Writes the id-to-name table and the LibSVM lines; returns the samples."""
    t = tables(spark, data_dir)
    tokens = borrower_tokens(t["borrowers"], t["purchases"], t["page_views"], cutoff)
    vocab = fit_vocabulary(tokens, MIN_COVER)
    numeric = labelled_features(t, cutoff)
    stat_cols = [c for c in numeric.columns if c not in ("uid", "label")]
    stat_vocab = spark.createDataFrame([("stat", c, i + 1, None) for i, c in enumerate(stat_cols)],
                                       "family string, token string, local_id int, cover long")
    space = training_table(align_feature_space(vocab.unionByName(stat_vocab), FAMILIES + ["stat"]))
    token_pairs = tokens.select("uid", "family", "token").join(space, ["family", "token"]).select(
        "uid", "feature_id", F.lit(1.0).alias("value")).distinct()
    long = numeric.select("uid", F.inline(F.array(*[F.struct(F.lit(c).alias("token"), F.col(c).alias("value"))
                                                    for c in stat_cols])))
    stat_pairs = long.where(F.col("value") != 0).join(
        space.where(F.col("family") == "stat").select("token", "feature_id"), "token").select(
        "uid", "feature_id", "value")
    pairs = token_pairs.unionByName(stat_pairs)
    per = pairs.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct(
        F.col("feature_id").cast("int").alias("id"), F.col("value").cast("double").alias("value")))).alias("features"))
    samples = numeric.select("uid", "label").join(per, "uid", "left").select(
        "uid", "label", F.coalesce("features", F.array().cast("array<struct<id:int,value:double>>")).alias("features"))
    path = out_path or output_dir(spark, "loan_samples")
    space.write.mode("overwrite").parquet(f"{path}/feature_names")
    samples.select(sample_line(F.col("label"), F.col("features"), qid=F.col("uid")).alias("line")) \
        .write.mode("overwrite").text(f"{path}/libsvm")
    return samples
