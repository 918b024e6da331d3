"""Streaming jobs over tables arriving as Parquet files.

Sources are file streams over the data folder (a table's files are those named
``<table>*.parquet`` and those in folders of such names), so new files are picked up
as they land.  Results are written per micro-batch
with foreachBatch (update mode: only keys that changed) and tagged with the
batch id; the current result is the latest version of every key.  No
watermark is set: late rows must still count, so state keeps every key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featloom.session import configure, output_dir
from featloom.sources.tables import TABLE_SCHEMAS

# Most batches that the files already present are dealt over.
MAX_BATCHES = 8


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table as a stream.  Unless files_per_batch is given, the files that are there
    now are dealt over at most MAX_BATCHES batches, so many small files stay cheap."""
    configure(spark)
    schema, path = TABLE_SCHEMAS[name], f"{data_dir.rstrip('/')}/{name}*.parquet"
    if files_per_batch is None:
        files_per_batch = max(1, math.ceil(len(spark.read.schema(schema).parquet(path).inputFiles()) / MAX_BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_versioned(result: DataFrame, path: str, mode: str = "update") -> None:
    """Run the stream until the available input is processed, appending each
    batch's changed rows with their batch id."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(f"{path}/versions")

    q = (result.writeStream.outputMode(mode).foreachBatch(sink)
         .option("checkpointLocation", f"{path}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def latest(spark: SparkSession, path: str, keys: list[str], one_row: bool = False) -> DataFrame:
    """Rows of the latest batch that touched each key.  With one_row, a batch holds at
    most one row of a key, so one grouping finds them without a join."""
    rows = spark.read.parquet(f"{path}/versions")
    if one_row:
        values = [F.max_by(c, "_batch").alias(c) for c in rows.columns if c not in (*keys, "_batch")]
        return rows.dropna(subset=keys).groupBy(*keys).agg(*values)
    last = rows.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return rows.join(last, [*keys, "_batch"]).drop("_batch")


def page_view_daily_counts_stream(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Running views and distinct pages per user and UTC day over the page-view stream."""
    views = table_stream(spark, data_dir, "page_views")
    counts = views.groupBy("uid", F.to_date("click_time").alias("day")).agg(
        F.count(F.lit(1)).alias("views"), F.size(F.collect_set("pid")).cast("bigint").alias("pages"))
    path = out_path or output_dir(spark, "page_view_daily_counts")
    run_versioned(counts, path)
    return latest(spark, path, ["uid", "day"], one_row=True).select("uid", "day", "views", "pages")


_LOAN_OUT = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("loan_time", T.TimestampType()),
    T.StructField("loan_amount", T.DoubleType()), T.StructField("plannum", T.IntegerType()),
    T.StructField("chain_no", T.IntegerType()), T.StructField("chain_total", T.DoubleType())])
_LOAN_ARROW = pa.schema([("uid", pa.int64()), ("loan_time", pa.timestamp("us", "UTC")), ("loan_amount", pa.float64()),
                         ("plannum", pa.int32()), ("chain_no", pa.int32()), ("chain_total", pa.float64())])


def _add_months(t: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Times (datetime64[us]) moved by calendar months, at most to the last day of the month."""
    first = t.astype("datetime64[M]")
    day = t.astype("datetime64[D]") - first.astype("datetime64[D]")
    to = first + months.astype("timedelta64[M]")
    last = (to + 1).astype("datetime64[D]") - to.astype("datetime64[D]") - 1
    return to.astype("datetime64[D]") + np.minimum(day, last) + (t - t.astype("datetime64[D]"))


def chain_frame(uid, t_us, amount, term) -> pd.DataFrame:
    """Chains of borrowers' loans (uid: one for all loans, or one for each): a loan starts
    a new chain when it begins at or after the previous loan's time + its term in calendar
    months + 1 day."""
    df = pd.DataFrame({"uid": uid, "t": np.asarray(t_us, dtype="int64"), "loan_amount": np.asarray(amount, dtype="float64"),
                       "plannum": np.asarray(term, dtype="int32")})
    df = df.sort_values(["uid", "t", "loan_amount", "plannum"], ignore_index=True)
    t = df["t"].to_numpy().astype("datetime64[us]")
    ends = _add_months(t, df["plannum"].to_numpy()) + np.timedelta64(1, "D")
    new = df["uid"].ne(df["uid"].shift()).to_numpy()
    new[1:] |= t[1:] >= ends[:-1]
    df["chain_no"] = pd.Series(new).groupby(df["uid"]).cumsum().astype("int32")
    df["chain_total"] = (5.0 ** df["loan_amount"] - 1.0).groupby(new.cumsum()).cumsum()
    df["loan_time"] = pd.to_datetime(df["t"], unit="us", utc=True)
    return df[["uid", "loan_time", "loan_amount", "plannum", "chain_no", "chain_total"]]


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of rows (uid, t, a, n), each with the lists of one borrower's loans."""
    for batch in batches:
        if batch.num_rows:
            uid, *lists = batch.columns
            chains = chain_frame(np.repeat(uid.to_numpy(zero_copy_only=False), lists[0].value_lengths()),
                                 *[x.flatten().to_numpy(zero_copy_only=False) for x in lists])
            yield pa.RecordBatch.from_pandas(chains, _LOAN_ARROW, preserve_index=False)


def loan_chain_stream(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Running chained loan totals per borrower, kept as loans arrive in any order.

    The stream's state is each borrower's loans so far; the chains of those who
    got new loans are laid out anew, many borrowers at a time."""
    loans = table_stream(spark, data_dir, "loans").where(F.col("loan_amount").isNotNull())
    held = loans.groupBy("uid").agg(F.collect_list(F.struct(
        F.unix_micros("loan_time").alias("t"), F.col("loan_amount").alias("a"), F.col("plannum").alias("n"))).alias("l"))
    chains = held.select("uid", "l.t", "l.a", "l.n").mapInArrow(_chains, _LOAN_OUT)
    path = out_path or output_dir(spark, "loan_chains")
    run_versioned(chains, path)
    return latest(spark, path, ["uid"]).select("uid", "loan_time", "loan_amount", "plannum", "chain_no",
                                              "chain_total")


PAGE_VIEW_DAILY_COUNTS_STREAM_SQL = """
SELECT uid, CAST(click_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views, count(DISTINCT pid) AS pages
FROM page_views GROUP BY ALL
"""
