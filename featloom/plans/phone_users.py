"""Interactions between the profile fields of phone users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.session import configure

# Profile fields in the order of their slots in the vector table.
FIELDS = ["age_level", "sex", "degree", "brand", "model", "city", "use_days"]


def field_vector_id(field: str):
    """The vector of value x of the k-th of n fields has the id n * x + k - 1."""
    return F.col(field).cast("long") * len(FIELDS) + FIELDS.index(field)


def pairwise_interactions(rows: DataFrame, vectors: DataFrame, key: str, vec_ids: str = "vec_ids") -> DataFrame:
    """(key, fields, cross) for each row of rows (key, vec_ids).

    vec_ids lists the few vectors of a row; vectors is (vec_id, embedding) with unique
    ids.  fields counts those found; cross is the sum of the dot products of all their
    pairs, as half of the square of the sum less the sum of the squares in every
    dimension.  Null ids and missing or null vectors give nothing.  Null or NaN
    elements count as 0, as do those that a shorter vector lacks.  Rows may repeat.
    """
    own = rows.groupBy(key, vec_ids).agg(F.count("*").alias("_rows"))
    clean = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(x.isNull() | F.isnan(x), 0.0).otherwise(x))
    found = own.select(key, vec_ids, "_rows", F.explode_outer(vec_ids).alias("vec_id")).join(
        vectors.select("vec_id", clean.alias("_v")), "vec_id", "left")
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)
    total = F.aggregate("_vs", F.array().cast("array<double>"), lambda s, v: F.zip_with(
        s, v, lambda a, b: F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0))))
    squares = F.aggregate("_vs", F.lit(0.0), lambda s, v: s + square(v))
    return found.groupBy(key, vec_ids, "_rows").agg(F.collect_list("_v").alias("_vs")).select(
        key, F.size("_vs").alias("fields"), F.when(F.size("_vs") < 2, 0.0).otherwise((square(total) - squares) / 2).alias("cross"),
        F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))).alias("_row")).drop("_row")


def embedding_cross_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phone user, how the vectors of their profile fields interact."""
    configure(spark)
    users = spark.read.parquet(f"{data_dir}/phone_users.parquet")
    rows = users.select("user_id", F.array(*map(field_vector_id, FIELDS)).alias("vec_ids"))
    return pairwise_interactions(rows, spark.read.parquet(f"{data_dir}/embeddings.parquet"), "user_id")


EMBEDDING_CROSS_TERM_SQL = f"""
WITH f AS (SELECT user_id, unnest([{', '.join(f'7 * {c}::BIGINT + {k}' for k, c in enumerate(FIELDS))}]) AS vec_id FROM phone_users),
v AS (SELECT user_id, vec_id, embedding FROM f JOIN embeddings USING (vec_id) WHERE embedding IS NOT NULL),
x AS (SELECT user_id, unnest(range(1, len(embedding) + 1)) AS d, unnest(embedding)::DOUBLE AS x FROM v),
c AS (SELECT user_id, d, sum(if(isnan(x), 0, x)) AS s, sum(if(isnan(x), 0, x * x)) AS q FROM x GROUP BY ALL),
t AS (SELECT user_id, sum(s * s - q) / 2 AS total FROM c GROUP BY ALL),
n AS (SELECT user_id, count(*)::INTEGER AS fields FROM v GROUP BY ALL)
SELECT user_id, coalesce(fields, 0) AS fields, if(coalesce(fields, 0) < 2, 0, total) AS "cross"
FROM phone_users LEFT JOIN n USING (user_id) LEFT JOIN t USING (user_id)
"""
