"""Per-brand registration forecasts on the rebuilt calendar.

Design columns come from the classified calendar (weekday, day type and
holiday name flags); the history of one brand and the days to predict form one
``applyInPandas`` group, so each fit sees one brand's days only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featloom.operators import forecast as fc
from featloom.plans.calendar import (HORIZON_DAYS, brand_day_counts, classify, future_days, holidays,
                                     iso_weekday, plate_counts, reconcile, repaired_calendar)
from featloom.session import output_dir

# Days at the start of each brand's history left out of the fit.
SKIP_DAYS = 480
# First backtest cutoff (day index) and the step between cutoffs, in days.
BACKTEST_START = 600
BACKTEST_STEP = 90
DAY_TYPES = ["holiday", "workday", "weekend", "normal"]


def _flag_columns(names: list[str]) -> list[str]:
    return [f"_wd{d}" for d in range(1, 8)] + [f"_dt_{t}" for t in DAY_TYPES] + [f"_h_{n}" for n in names]


def with_flags(days: DataFrame, names: list[str]) -> DataFrame:
    """Weekday, day-type and holiday-name indicator columns for classified days."""
    wd = iso_weekday(F.col("day"))
    cols = [(wd == d).cast("double").alias(f"_wd{d}") for d in range(1, 8)]
    cols += [(F.col("day_type") == t).cast("double").alias(f"_dt_{t}") for t in DAY_TYPES]
    cols += [(F.coalesce(F.col("holiday_name"), F.lit("")) == n).cast("double").alias(f"_h_{n}") for n in names]
    return days.select("*", *cols)


def series_frames(spark: SparkSession, data_dir: str):
    """(history rows, future rows, flag column names): history is every brand
    on every repaired day with its count; future is the horizon per brand."""
    counts = plate_counts(spark, data_dir)
    hol = holidays(spark, data_dir)
    cal = repaired_calendar(counts)
    names = sorted(r[0] for r in classify(cal, hol).where(F.col("holiday_name").isNotNull())
                   .select("holiday_name").distinct().collect())
    dense = brand_day_counts(counts, cal)
    cal_c = with_flags(classify(cal.select("day", "day_index"), hol), names)
    hist = dense.join(F.broadcast(cal_c.drop("day")), "day_index")
    last_index = cal.agg(F.max("day_index")).first()[0]
    first_day = cal.agg(F.min("day"), F.min("day_index")).first()
    fut = with_flags(future_days(cal, hol), names).withColumn(
        "day_index", F.datediff("day", F.lit(first_day[0])) + F.lit(first_day[1]))
    # each brand gets the horizon's day indexes from a generator, then joins the
    # (horizon-sized) future calendar on day_index
    horizon = F.sequence(F.lit(last_index + 1), F.lit(last_index + HORIZON_DAYS))
    grid = counts.select("brand").distinct().select("brand", F.explode(horizon).alias("day_index"))
    fut = grid.join(F.broadcast(fut.drop("day_of_week", "day_type", "holiday_name")), "day_index")
    return hist, fut, _flag_columns(names), last_index


_OUT = T.StructType([T.StructField("brand", T.IntegerType()), T.StructField("day", T.DateType()),
                     T.StructField("forecast", T.DoubleType())])


def _fit_forecast(flags: list[str], skip: int):
    def per_brand(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_index")
        hist = pdf[pdf["_future"] == 0]
        first = hist["day_index"].min() if len(hist) else 0
        hist = hist[hist["day_index"] >= first + skip]
        fut = pdf[pdf["_future"] == 1]
        pred = fc.seasonal_predict(hist["day_index"].to_numpy(float), fc.frame(hist, flags),
                                   hist["cnt"].to_numpy(float), fut["day_index"].to_numpy(float),
                                   fc.frame(fut, flags))
        return pd.DataFrame({"brand": fut["brand"].astype("int32").to_numpy(), "day": fut["day"].to_numpy(),
                             "forecast": pred})
    return per_brand


def forecast_brands(hist: DataFrame, fut: DataFrame, flags: list[str], skip: int = SKIP_DAYS) -> DataFrame:
    cols = ["brand", "day", "day_index", "cnt", "_future"] + flags
    rows = (hist.withColumn("_future", F.lit(0)).select(*cols)
            .unionByName(fut.withColumn("cnt", F.lit(None).cast("bigint")).withColumn("_future", F.lit(1)).select(*cols)))
    return rows.groupBy("brand").applyInPandas(_fit_forecast(flags, skip), _OUT)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: trend, weekly, yearly and monthly seasons and holiday effects,
    forecast for the 90 days after the last repaired day."""
    hist, fut, flags, _ = series_frames(spark, data_dir)
    return forecast_brands(hist, fut, flags)


_BT = T.StructType([T.StructField("brand", T.IntegerType()), T.StructField("cutoff", T.DateType()),
                    T.StructField("mse", T.DoubleType())])


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Squared error of the seasonal forecast at cutoffs every 90 days from day
    index 600; each fit uses only days before its cutoff."""
    hist, _, flags, last_index = series_frames(spark, data_dir)
    cuts = list(range(BACKTEST_START, last_index - horizon + 2, BACKTEST_STEP))

    def per_brand(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day_index")
        first = pdf["day_index"].min()
        out = []
        for c in cuts:
            h = pdf[(pdf["day_index"] < c) & (pdf["day_index"] >= first + SKIP_DAYS)]
            f = pdf[(pdf["day_index"] >= c) & (pdf["day_index"] < c + horizon)]
            if len(f) < horizon:
                continue
            p = fc.seasonal_predict(h["day_index"].to_numpy(float), fc.frame(h, flags), h["cnt"].to_numpy(float),
                                    f["day_index"].to_numpy(float), fc.frame(f, flags))
            day = f[f["day_index"] == c]["day"].iloc[0]
            out.append((int(pdf["brand"].iloc[0]), day, float(np.mean((p - f["cnt"].to_numpy(float)) ** 2))))
        return pd.DataFrame(out, columns=["brand", "cutoff", "mse"])

    cols = ["brand", "day", "day_index", "cnt"] + flags
    return hist.select(*cols).groupBy("brand").applyInPandas(per_brand, _BT)


def plate_count_forecast(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: repaired calendar, holiday covariates, a forecast per brand for
    the horizon, reconciled to a forecast of the daily total, floored at 0 and
    written with one folder per brand."""
    hist, fut, flags, _ = series_frames(spark, data_dir)
    per_brand = forecast_brands(hist, fut, flags)
    total_hist = hist.groupBy("day", "day_index", *flags).agg(F.sum("cnt").alias("cnt")).withColumn("brand", F.lit(-1))
    total_fut = fut.select("day", "day_index", *flags).distinct().withColumn("brand", F.lit(-1))
    totals = forecast_brands(total_hist, total_fut, flags).select("day", F.col("forecast").alias("total"))
    adjusted = reconcile(per_brand.withColumnRenamed("forecast", "prediction"), totals)
    out = adjusted.select("brand", "day", F.greatest(F.coalesce("adjusted", F.lit(0.0)), F.lit(0.0)).alias("cnt_forecast"))
    path = out_path or output_dir(spark, "plate_forecast")
    out.repartition("brand").write.mode("overwrite").partitionBy("brand").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("brand").cast("int"), "day", "cnt_forecast")
