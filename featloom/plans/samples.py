"""Sparse samples for next-month borrowing: vocabularies, one shared id space,
encoded per-borrower samples and their LibSVM export.

Token families: 'sex' (borrower attribute, seen at activation), 'pid' (pages
viewed) and 'cate' (categories bought), all strictly before the cutoff.  The
aligned space is followed by four slots for the look-back sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.money import enc
from featloom.operators.history import DEFAULT_CUTOFF, label_loans, ts_lit
from featloom.operators.vocabulary import (align_feature_space, densify, encode_tokens, extend_feature_space,
                                           fit_vocabulary, keep_id_ranges, merge_pairs, pairs_from_columns, space_width)
from featloom.plans.lending import LOOKBACK_DAYS, lookback
from featloom.session import configure, output_dir
from featloom.sources.fitted import FittedStore
from featloom.sources.libsvm import read_lines, sample_line
from featloom.sources.tables import read_table

# Family order of the aligned id space.
FAMILIES = ["sex", "pid", "cate"]
# Minimum number of distinct borrowers for a token to get an id.
MIN_COVER = 1


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


def borrower_tokens(borrowers: DataFrame, purchases: DataFrame, page_views: DataFrame,
                    cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """(family, token, uid, time) of every token seen strictly before the cutoff."""
    p = ts_lit(cutoff)
    sex = borrowers.where(F.col("sex").isNotNull()).select(
        F.lit("sex").alias("family"), F.col("sex").cast("string").alias("token"), "uid",
        F.col("active_date").cast("timestamp").alias("time"))
    pid = page_views.select(F.lit("pid").alias("family"), F.col("pid").cast("string").alias("token"), "uid",
                            F.col("click_time").alias("time"))
    cate = purchases.select(F.lit("cate").alias("family"), F.col("cate_id").cast("string").alias("token"), "uid",
                            F.col("buy_time").cast("timestamp").alias("time"))
    return sex.unionByName(pid).unionByName(cate).where(F.col("time") < p)


def fitted_space(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    borrowers, purchases, views = _read(spark, data_dir, "borrowers", "purchases", "page_views")
    vocab = fit_vocabulary(borrower_tokens(borrowers, purchases, views, cutoff), MIN_COVER)
    return align_feature_space(vocab, FAMILIES)


def fit_vocabulary_job(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per family, ids in first-seen order for tokens seen before the cutoff."""
    borrowers, purchases, views = _read(spark, data_dir, "borrowers", "purchases", "page_views")
    return fit_vocabulary(borrower_tokens(borrowers, purchases, views, cutoff), MIN_COVER)


def align_feature_space_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted families laid end to end from id 1, with the id-to-name table."""
    return fitted_space(spark, data_dir)


def encode_tokens_job(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each borrower's tokens as sparse (feature id, 1.0) pairs of the aligned space."""
    borrowers, purchases, views = _read(spark, data_dir, "borrowers", "purchases", "page_views")
    space = align_feature_space(fit_vocabulary(borrower_tokens(borrowers, purchases, views, cutoff),
                                               MIN_COVER), FAMILIES)
    return encode_tokens(borrower_tokens(borrowers, purchases, views, cutoff), space)


def samples_at(borrowers: DataFrame, loans: DataFrame, purchases: DataFrame, page_views: DataFrame,
               space: DataFrame, width: int, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One sample per borrower at a cutoff: token ids, then the look-back sums at
    ids width+1 .. width+4 (zeros omitted), labelled with next month's borrowing."""
    tokens = encode_tokens(borrower_tokens(borrowers, purchases, page_views, cutoff), space)
    sums = lookback(borrowers, loans, cutoff)
    label = label_loans(loans, cutoff).groupBy("uid").agg(F.sum("A").alias("_next"))
    spine = borrowers.select("uid").distinct()
    j = spine.join(tokens, "uid", "left").join(sums, "uid", "left").join(label, "uid", "left")
    extra = pairs_from_columns([F.col(f"sum_{b}") for b in LOOKBACK_DAYS], width + 1)
    return j.select("uid", enc(F.coalesce(F.col("_next"), F.lit(0.0))).alias("label"),
                    merge_pairs(F.col("features"), extra).alias("features"))


def samples_with_space(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF):
    """(samples, aligned space, width of the token space) at a cutoff."""
    return _samples(spark, data_dir, cutoff)


def _samples(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF):
    borrowers, loans, purchases, views = _read(spark, data_dir, "borrowers", "loans", "purchases", "page_views")
    space = align_feature_space(fit_vocabulary(borrower_tokens(borrowers, purchases, views, cutoff),
                                               MIN_COVER), FAMILIES).cache()
    width = space_width(space)
    return samples_at(borrowers, loans, purchases, views, space, width, cutoff), space, width


def assemble_samples(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One labelled sparse sample per borrower; the id-to-name table is saved."""
    samples, space, width = _samples(spark, data_dir)
    path = out_path or output_dir(spark, "feature_names")
    space.write.mode("overwrite").parquet(path)
    return samples


def libsvm_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Samples written as 'label qid:uid id:value ...' text, one line per borrower."""
    samples, _, _ = _samples(spark, data_dir)
    lines = samples.select("uid", sample_line(F.col("label"), F.col("features"), qid=F.col("uid")).alias("line"))
    path = out_path or output_dir(spark, "libsvm")
    lines.select("line").write.mode("overwrite").text(path)
    return lines


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    """Read LibSVM lines written by ``libsvm_export`` back into samples."""
    return read_lines(spark, path, keyed=True).select("uid", "label", "features")


def select_features(spark: SparkSession, data_dir: str, families=("pid", "cate")) -> DataFrame:
    """Samples reduced to the ids of the listed families, without renumbering."""
    samples, space, _ = _samples(spark, data_dir)
    ranges = [(r["lo"], r["hi"]) for r in space.where(F.col("family").isin(*families))
              .groupBy("family").agg(F.min("feature_id").alias("lo"), F.max("feature_id").alias("hi")).collect()]
    return samples.select("uid", "label", keep_id_ranges(F.col("features"), ranges).alias("features"))


def append_score(samples: DataFrame, scores: DataFrame, score_id: int) -> DataFrame:
    """Append (score_id, score) to each sample when the score is non-zero."""
    j = samples.join(scores, "uid", "left")
    extra = F.when(F.col("score").isNotNull() & (F.col("score") != 0), F.array(F.struct(
        F.lit(score_id).cast("int").alias("id"), F.col("score").cast("double").alias("value"))))
    return j.select("uid", "label", merge_pairs(F.col("features"), extra).alias("features"))


def densify_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples as dense vectors of the full width, 0 where an id is absent."""
    samples, _, width = _samples(spark, data_dir)
    return samples.select("uid", "label", densify(F.col("features"), width + len(LOOKBACK_DAYS)).alias("dense"))


def fitted_state_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The id space kept in a store; fitted to the tables only if the store has none.

    Later runs get the stored ids, whatever the tables hold by then."""
    store = FittedStore(spark, store_path or output_dir(spark, "feature-space"))
    return store.table("feature-space", lambda: fitted_space(spark, data_dir)).select(
        F.col("feature_id").cast("int"), "family", "token", "name")


def refresh_state(spark: SparkSession, data_dir: str, store_path: str) -> DataFrame:
    """Save a new version of the stored id space that also has ids for tokens first
    seen in these tables; ids given before stay."""
    store = FittedStore(spark, store_path)
    if store.versions("feature-space"):
        store.save_table("feature-space", extend_feature_space(
            store.load_table("feature-space"), fit_vocabulary_job(spark, data_dir), FAMILIES))
    return fitted_state_store(spark, data_dir, store_path)


def write_dictionary(space: DataFrame, path: str) -> None:
    """Whitespace-separated 'name feature_id' lines, the pinned id list that keeps
    training and scoring ids equal."""
    space.select(F.concat_ws(" ", "name", F.col("feature_id").cast("string")).alias("value")) \
        .write.mode("overwrite").text(path)


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.trim(F.col("value")), r"\s+")
    rows = spark.read.text(path).where(F.trim(F.col("value")) != "").select(
        F.get(parts, 0).alias("name"), F.get(parts, 1).cast("int").alias("feature_id"))
    return rows.select("feature_id", F.substring_index("name", ":", 1).alias("family"),
                       F.expr("substring(name, length(substring_index(name, ':', 1)) + 2)").alias("token"), "name")


def dictionary_scan(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The fitted id space written as a whitespace dictionary and read back."""
    path = out_path or output_dir(spark, "dictionary")
    write_dictionary(fitted_space(spark, data_dir), path)
    return read_dictionary(spark, path)


def except_features(spark: SparkSession, data_dir: str, removed=("sex",)) -> DataFrame:
    """Samples with the ids of the listed families removed, ids not renumbered."""
    samples, space, width = _samples(spark, data_dir)
    ranges = [(r["lo"], r["hi"]) for r in space.where(~F.col("family").isin(*removed))
              .groupBy("family").agg(F.min("feature_id").alias("lo"), F.max("feature_id").alias("hi")).collect()]
    ranges.append((width + 1, width + len(LOOKBACK_DAYS)))
    return samples.select("uid", "label", keep_id_ranges(F.col("features"), ranges).alias("features"))
