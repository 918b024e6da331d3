"""Sparse samples from a wide table of categories and numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.operators.ordering import row_positions
from featloom.session import configure, output_dir
from featloom.sources.fitted import FittedStore
from featloom.sources.tables import read_table

CATEGORIES = ["item_id", "item_brand_id", "item_city_id", "user_id", "user_gender_id", "user_occupation_id",
              "context_page_id", "shop_id"]
NUMBERS = ["item_price_level", "item_sales_level", "item_collected_level", "item_pv_level", "user_age_level",
           "user_star_level", "shop_review_num_level", "shop_star_level", "shop_review_positive_rate",
           "shop_score_service", "shop_score_delivery", "shop_score_description"]
# Written in the table where a value is missing.
MISSING = -1


def column_ids(train: DataFrame, categories=CATEGORIES, numbers=NUMBERS) -> DataFrame:
    """(feature_id, column, value): ids from 1 without gaps for each value of each
    category in the training rows, in ascending order, then one for each number."""
    cells = train.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("_c"), F.lit(c).alias("column"), F.col(c).cast("long").alias("value"))
        for k, c in enumerate(categories)])).alias("x")).select("x.*")
    levels = row_positions(cells.where(F.col("value") != MISSING).distinct(), ["_c", "value"], name="feature_id").select(
        F.col("feature_id").cast("int").alias("feature_id"), "column", "value")
    width = levels.count()
    return levels.union(train.sparkSession.createDataFrame(
        [(width + k, c, None) for k, c in enumerate(numbers, 1)], "feature_id int, column string, value long"))


def encode_mixed(rows: DataFrame, ids: DataFrame, categories=CATEGORIES, numbers=NUMBERS) -> DataFrame:
    """rows with `features`: 1 for each category value that has an id, and each number,
    zeros included.  Missing, null and unseen values give nothing."""
    fixed = {r.column: r.feature_id for r in ids.where("value is null").collect()}
    found = rows
    for k, c in enumerate(categories):
        own = ids.where((F.col("column") == c) & F.col("value").isNotNull()).select(
            F.col("value").alias(f"_v{k}"), F.col("feature_id").alias(f"_id{k}"))
        found = found.join(own, F.col(c) == F.col(f"_v{k}"), "left")
    pair = lambda i, v: F.struct(i.cast("int").alias("id"), v.cast("double").alias("value"))
    cells = [F.when(F.col(f"_id{k}").isNotNull(), pair(F.col(f"_id{k}"), F.lit(1.0))) for k in range(len(categories))]
    cells += [F.when(F.col(c) != MISSING, pair(F.lit(fixed[c]), F.col(c))) for c in numbers]
    return found.select(*rows.columns, F.array_compact(F.array(*cells)).alias("features"))


def mixed_table_samples(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Ad impressions as sparse samples; ids come from the stored map, which is fitted to
    the labelled impressions if the store has none.  The samples are written beside it."""
    configure(spark)
    ads = read_table(spark, data_dir, "ad_impressions")
    store = FittedStore(spark, store_path or output_dir(spark, "mixed-samples"))
    ids = store.table("column-ids", lambda: column_ids(ads.where(F.col("is_trade").isin(0, 1))))
    samples = encode_mixed(ads.select("instance_id", F.col("is_trade").alias("label"), *CATEGORIES, *NUMBERS), ids)
    version = store.save_table("samples", samples.select("instance_id", "label", "features"))
    return store.load_table("samples", version)


_LEVELS = " UNION ALL ".join(
    f"SELECT DISTINCT {k} AS c, {c}::BIGINT AS v FROM ad_impressions WHERE is_trade IN (0, 1) AND {c} <> -1" for k, c in enumerate(CATEGORIES))
_CELLS = " UNION ALL ".join(
    [f"SELECT instance_id, id, 1.0::DOUBLE AS value FROM ad_impressions JOIN ids ON c = {k} AND v = {c}" for k, c in enumerate(CATEGORIES)]
    + [f"SELECT instance_id, (SELECT count(*) FROM ids) + {k}, {c}::DOUBLE FROM ad_impressions WHERE {c} <> -1" for k, c in enumerate(NUMBERS, 1)])
MIXED_TABLE_SAMPLES_SQL = f"""
WITH levels AS ({_LEVELS}), ids AS (SELECT c, v, row_number() OVER (ORDER BY c, v) AS id FROM levels),
cells AS ({_CELLS}),
f AS (SELECT instance_id, list({{'id': id::INTEGER, 'value': value}} ORDER BY id) AS features FROM cells GROUP BY ALL)
SELECT instance_id, is_trade AS label, coalesce(features, []) AS features FROM ad_impressions LEFT JOIN f USING (instance_id)
"""
