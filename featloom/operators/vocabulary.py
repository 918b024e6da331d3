"""Feature vocabularies and sparse samples.

A vocabulary maps (family, token) to a local id, assigned in first-seen order
within the family.  Families are laid end to end into one id space starting at
1.  Samples are ``array<struct<id:int, value:double>>`` sorted by id; the
vocabulary stays a DataFrame and is joined, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featloom.operators.ordering import row_positions

PAIR = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("value", T.DoubleType())])


def fit_vocabulary(tokens: DataFrame, min_cover: int = 1) -> DataFrame:
    """tokens(family, token, uid, time) -> (family, token, local_id, cover).

    cover is the number of distinct uids with the token; tokens with cover at
    least ``min_cover`` get ids 1, 2, ... per family by earliest time, ties by
    token text; the rest keep a null id."""
    stats = tokens.groupBy("family", "token").agg(
        F.count_distinct("uid").alias("cover"), F.min("time").alias("_first"))
    kept = stats.where(F.col("cover") >= min_cover).withColumn(
        "_t", F.unix_micros(F.col("_first").cast("timestamp")).cast("double"))
    ids = row_positions(kept, ["_t", "token"], ["family"], name="local_id").select(
        "family", "token", F.col("local_id").cast("int").alias("local_id"))
    return stats.join(ids, ["family", "token"], "left").select("family", "token", "local_id", "cover")


def align_feature_space(vocab: DataFrame, families: Sequence[str]) -> DataFrame:
    """Lay families end to end from id 1: (feature_id, family, token, name)."""
    spark = vocab.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(families)], "family string, _ord int")
    counted = vocab.where(F.col("local_id").isNotNull()).groupBy("family").agg(F.count(F.lit(1)).alias("_w"))
    widths = order.join(counted, "family", "left").fillna(0, ["_w"])
    starts = widths.select("family", (F.lit(1) + F.coalesce(F.sum("_w").over(
        Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_start"))
    return (vocab.where(F.col("local_id").isNotNull()).join(F.broadcast(starts), "family")
            .select((F.col("_start") + F.col("local_id") - 1).cast("int").alias("feature_id"),
                    "family", "token", F.concat_ws(":", "family", "token").alias("name")))


def extend_feature_space(aligned: DataFrame, vocab: DataFrame, families: Sequence[str]) -> DataFrame:
    """The aligned space with the unseen tokens of a newer vocabulary behind it.

    Tokens that have an id keep it, also if the newer vocabulary lacks them, so
    samples encoded with either space agree on all old ids."""
    fresh = align_feature_space(vocab.join(aligned, ["family", "token"], "left_anti"), families)
    placed = row_positions(fresh.withColumnRenamed("feature_id", "_sparse"), ["_sparse"], name="_at")
    return aligned.select("feature_id", "family", "token", "name").unionByName(placed.select(
        (F.lit(space_width(aligned)) + F.col("_at")).cast("int").alias("feature_id"), "family", "token", "name"))


def space_width(aligned: DataFrame) -> int:
    """Number of ids in an aligned feature space."""
    return int(aligned.agg(F.coalesce(F.max("feature_id"), F.lit(0))).first()[0])


def encode_tokens(tokens: DataFrame, aligned: DataFrame) -> DataFrame:
    """tokens(uid, family, token) -> (uid, features): distinct ids with value 1.0,
    sorted.  Tokens missing from the space emit nothing."""
    hits = tokens.select("uid", "family", "token").join(
        aligned.select("family", "token", "feature_id"), ["family", "token"])
    per = hits.groupBy("uid").agg(F.array_sort(F.collect_set("feature_id")).alias("_ids"))
    return per.select("uid", F.transform("_ids", lambda i: F.struct(
        i.cast("int").alias("id"), F.lit(1.0).alias("value"))).alias("features"))


def pairs_from_columns(values: Sequence[Column], first_id: int) -> Column:
    """Consecutive ids from ``first_id`` for a list of value columns, zeros omitted."""
    arr = F.array(*[F.struct(F.lit(first_id + i).cast("int").alias("id"), v.cast("double").alias("value"))
                    for i, v in enumerate(values)])
    return F.filter(arr, lambda p: p["value"].isNotNull() & (p["value"] != 0))


def merge_pairs(*parts: Column) -> Column:
    """Concatenate pair arrays and sort by id."""
    return F.array_sort(F.concat(*[F.coalesce(p, F.array().cast(T.ArrayType(PAIR))) for p in parts]))


def keep_id_ranges(features: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Keep pairs whose id lies in one of the inclusive ranges; order is kept."""
    def inside(p):
        cond = F.lit(False)
        for lo, hi in ranges:
            cond = cond | ((p["id"] >= lo) & (p["id"] <= hi))
        return cond
    return F.filter(features, inside)


def densify(features: Column, width: int) -> Column:
    """Dense vector of ``width`` entries; entry i - 1 holds the value of id i.

    ``features`` must be sorted by id with ids in 1..width.  Each pair emits the
    zeros since the previous id followed by its value, so one pass over the
    pairs builds the vector (no per-entry lookup)."""
    ids = F.transform(features, lambda p: p["id"])
    n = F.size(features)
    prev = F.slice(F.concat(F.array(F.lit(0)), ids), 1, n)
    pieces = F.zip_with(features, prev, lambda p, q: F.concat(
        F.array_repeat(F.lit(0.0), p["id"] - q - 1), F.array(p["value"].cast("double"))))
    last = F.coalesce(F.try_element_at(ids, F.lit(-1)), F.lit(0))
    return F.concat(F.flatten(pieces), F.array_repeat(F.lit(0.0), F.lit(width) - last))
