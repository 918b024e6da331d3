"""Round trips through the text and record formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.session import configure, output_dir
from featloom.sources import records
from featloom.sources.delimited import read_delimited, write_delimited
from featloom.sources.tables import TABLE_SCHEMAS, read_table

# Shards written for example records.
RECORD_SHARDS = 10


def delimited_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Registration counts written as tab-separated text without a header and read
    back with the explicit schema."""
    configure(spark)
    counts = read_table(spark, data_dir, "plate_counts")
    path = out_path or output_dir(spark, "plate_counts_tsv")
    write_delimited(counts, path)
    return read_delimited(spark, path, TABLE_SCHEMAS["plate_counts"])


def example_record_io(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      shards: int = RECORD_SHARDS) -> DataFrame:
    """Payments written as sharded, checksummed example records and read back."""
    configure(spark)
    records.register(spark)
    pay = read_table(spark, data_dir, "payments")
    path = out_path or output_dir(spark, "payment_records")
    pay.repartition(shards, "event_id").write.format("examplerecord").mode("overwrite").save(path)
    schema = TABLE_SCHEMAS["payments"]
    return spark.read.format("examplerecord").schema(schema).load(path)


DELIMITED_ROUNDTRIP_SQL = "SELECT day_seq, day_of_week, brand, cnt FROM plate_counts"


# Value given to an empty numeric field when reading delimited records.
NUMERIC_DEFAULT = 0.0


def defaulted_record_scan(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Payments written as comma-separated files in nested folders (missing
    values as empty fields), then found by a file-name glob with recursive
    lookup, read by the fixed schema, with every empty numeric field taking its
    column default."""
    configure(spark)
    pay = read_table(spark, data_dir, "payments")
    path = out_path or output_dir(spark, "payment_records_csv")
    pay.write.mode("overwrite").partitionBy("label").option("header", False).csv(path)
    schema = TABLE_SCHEMAS["payments"]
    fields = [f for f in schema.fields if f.name != "label"]
    from pyspark.sql import types as T
    raw = (spark.read.schema(T.StructType(fields)).option("header", False)
           .option("recursiveFileLookup", True).option("pathGlobFilter", "part-*.csv").csv(path))
    label = F.regexp_extract(F.input_file_name(), r"label=(-?\d+)", 1).cast("int")
    filled = [F.coalesce(F.col(f.name), F.lit(NUMERIC_DEFAULT)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
              else F.col(f.name) for f in fields]
    return raw.select(*filled, label.alias("label")).select(*[f.name for f in schema.fields])


DEFAULTED_RECORD_SCAN_SQL = ("SELECT event_id, label, event_day, "
                             + ", ".join(f"coalesce(f{i}, 0.0) AS f{i}" for i in range(1, 25)) + " FROM payments")
