"""Delimited text: written without a header and read back with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t",
                   header: bool = False, encoding: str = "UTF-8") -> DataFrame:
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("encoding", encoding).option("mode", "FAILFAST").csv(path))
