"""Explicit schemas of the raw input tables and a reader that applies them.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Columns are
always addressed by name; reading with a fixed schema keeps a drifted file from
silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_F = T.StructField


def _payment_schema() -> T.StructType:
    fields = [_F("event_id", T.StringType()), _F("label", T.IntegerType()),
              _F("event_day", T.IntegerType())]
    fields += [_F(f"f{i}", T.DoubleType()) for i in range(1, 25)]
    return T.StructType(fields)


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "borrowers": T.StructType([
        _F("uid", T.LongType()), _F("age", T.IntegerType()), _F("sex", T.IntegerType()),
        _F("active_date", T.DateType()), _F("credit_limit", T.DoubleType())]),
    "loans": T.StructType([
        _F("uid", T.LongType()), _F("loan_time", T.TimestampType()),
        _F("loan_amount", T.DoubleType()), _F("plannum", T.IntegerType())]),
    "purchases": T.StructType([
        _F("uid", T.LongType()), _F("buy_time", T.DateType()), _F("price", T.DoubleType()),
        _F("qty", T.IntegerType()), _F("cate_id", T.IntegerType()),
        _F("discount", T.DoubleType())]),
    "page_views": T.StructType([
        _F("uid", T.LongType()), _F("click_time", T.TimestampType()),
        _F("pid", T.IntegerType()), _F("param", T.IntegerType())]),
    "inverter_readings": T.StructType([
        _F("term_num", T.IntegerType()), _F("dist_num", T.IntegerType()),
        _F("block_num", T.IntegerType()), _F("power_num", T.IntegerType()),
        _F("read_time", T.TimestampType()), _F("power", T.DoubleType())]),
    "holidays": T.StructType([
        _F("start_day", T.DateType()), _F("span", T.IntegerType()),
        _F("tag", T.StringType()), _F("kind", T.StringType())]),
    "plate_counts": T.StructType([
        _F("day_seq", T.IntegerType()), _F("day_of_week", T.IntegerType()),
        _F("brand", T.IntegerType()), _F("cnt", T.LongType())]),
    "payments": _payment_schema(),
    "ad_impressions": T.StructType([
        _F("instance_id", T.LongType()), _F("item_id", T.LongType()),
        _F("item_category_list", T.StringType()), _F("item_property_list", T.StringType()),
        _F("item_brand_id", T.LongType()), _F("item_city_id", T.LongType()),
        _F("item_price_level", T.IntegerType()), _F("item_sales_level", T.IntegerType()),
        _F("item_collected_level", T.IntegerType()), _F("item_pv_level", T.IntegerType()),
        _F("user_id", T.LongType()), _F("user_gender_id", T.IntegerType()),
        _F("user_age_level", T.IntegerType()), _F("user_occupation_id", T.IntegerType()),
        _F("user_star_level", T.IntegerType()), _F("context_id", T.LongType()),
        _F("context_timestamp", T.LongType()), _F("context_page_id", T.IntegerType()),
        _F("predict_category_property", T.StringType()), _F("shop_id", T.LongType()),
        _F("shop_review_num_level", T.IntegerType()),
        _F("shop_review_positive_rate", T.DoubleType()),
        _F("shop_star_level", T.IntegerType()), _F("shop_score_service", T.DoubleType()),
        _F("shop_score_delivery", T.DoubleType()),
        _F("shop_score_description", T.DoubleType()), _F("is_trade", T.IntegerType())]),
    "note_texts": T.StructType([_F("doc_id", T.LongType()), _F("text", T.StringType())]),
    "note_spans": T.StructType([
        _F("doc_id", T.LongType()), _F("ann_id", T.StringType()),
        _F("entity_type", T.StringType()), _F("start_pos", T.IntegerType()),
        _F("end_pos", T.IntegerType()), _F("span", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
