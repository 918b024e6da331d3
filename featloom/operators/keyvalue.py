"""Encoders for 'key:value' strings.

A string holds space-separated tokens 'key:v1[:v2...]'; the token '-1' means no
pair.  Fitting collects the distinct keys and numbers them 1..K by ascending
key (numeric when keys are numbers).  Encoding gives a fixed-width vector:
slot 0 is unused, key i fills ``arity`` consecutive slots starting at
arity * (i - 1) + 1; repeated keys add up and keys unseen in fitting drop.
Everything stays long-form (one row per token) until the final vector, so no
step holds more than one row's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.operators.ordering import row_positions


def tokens(strings: DataFrame, key_col: str, text_col: str, arity: int = 1) -> DataFrame:
    """(row key, position, key, values[arity]) for every pair of every string."""
    toks = strings.select(key_col, F.posexplode(F.split(F.trim(F.col(text_col)), r"\s+")).alias("_pos", "_tok"))
    toks = toks.where((F.col("_tok") != "") & (F.col("_tok") != "-1"))
    parts = F.split(F.col("_tok"), ":")
    return toks.select(key_col, "_pos", F.get(parts, 0).alias("key"),
                       *[F.get(parts, i + 1).cast("double").alias(f"v{i + 1}") for i in range(arity)])


def fit_keys(strings: DataFrame, key_col: str, text_col: str, numeric: bool = True) -> DataFrame:
    """Distinct keys of the fitted strings numbered 1..K in ascending order: (key, slot)."""
    keys = tokens(strings, key_col, text_col).select("key").distinct()
    order = F.col("key").cast("double") if numeric else F.col("key")
    if numeric:
        ranked = row_positions(keys.withColumn("_k", order), ["_k", "key"], name="slot")
    else:
        from pyspark.sql import Window
        ranked = keys.withColumn("slot", F.row_number().over(Window.orderBy("key")))
    return ranked.select("key", F.col("slot").cast("int").alias("slot"))


def encode(strings: DataFrame, keys: DataFrame, key_col: str, text_col: str, arity: int = 1) -> DataFrame:
    """(row key, vector) of width arity * K + 1 for every row with a string."""
    width = arity * int(keys.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0]) + 1
    toks = tokens(strings, key_col, text_col, arity).join(keys, "key")
    cells = toks.select(key_col, F.explode(F.array(*[
        F.struct((F.lit(arity) * (F.col("slot") - 1) + F.lit(i + 1)).alias("idx"), F.col(f"v{i + 1}").alias("val"))
        for i in range(arity)])).alias("c")).select(key_col, "c.idx", "c.val")
    summed = cells.groupBy(key_col, "idx").agg(F.sum("val").alias("val"))
    per_row = summed.groupBy(key_col).agg(F.map_from_entries(F.collect_list(F.struct("idx", "val"))).alias("_m"))
    rows = strings.select(key_col).distinct().join(per_row, key_col, "left")
    vec = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                      lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0.0)))
    return rows.select(key_col, F.when(F.col("_m").isNull(), F.array_repeat(F.lit(0.0), width))
                       .otherwise(vec).alias("vector"))


def slot_names(keys: DataFrame, arity: int = 1) -> DataFrame:
    """(slot index, name): '0' for slot 0, then 'key_v1'.. per key."""
    spark = keys.sparkSession
    zero = spark.createDataFrame([(0, "0")], "idx int, name string")
    named = keys.select(F.explode(F.array(*[
        F.struct((F.lit(arity) * (F.col("slot") - 1) + F.lit(i + 1)).cast("int").alias("idx"),
                 F.concat(F.col("key"), F.lit(f"_v{i + 1}")).alias("name")) for i in range(arity)])).alias("n"))
    return zero.unionByName(named.select("n.idx", "n.name"))
