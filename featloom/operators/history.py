"""Point-in-time views of event tables.

A cutoff P splits time: features read only rows strictly before P, labels read
the window after it.  Filters are written on the raw time columns so they reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.functions.dates import day_age, month_index
from featloom.functions.money import dec

DEFAULT_CUTOFF = "2025-01-01"


def ts_lit(value: str) -> Column:
    return F.lit(value).cast("timestamp")


def date_lit(value: str) -> Column:
    return F.lit(value).cast("date")


def history_loans(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Loans with an amount, taken before the cutoff; adds decoded amount A,
    term n, age in whole days and months-left ``left`` at the cutoff month."""
    p = ts_lit(cutoff)
    return (loans
            .where(F.col("loan_amount").isNotNull() & (F.col("loan_time") < p))
            .withColumn("A", dec(F.col("loan_amount")))
            .withColumn("n", F.col("plannum"))
            .withColumn("age", day_age(p, F.col("loan_time")))
            .withColumn("left", F.col("plannum") - (month_index(p) - month_index(F.col("loan_time")))))


def label_loans(loans: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Loans with an amount in the calendar month starting at the cutoff."""
    p = ts_lit(cutoff)
    end = F.timestamp_add("MONTH", F.lit(1), p)
    return (loans
            .where(F.col("loan_amount").isNotNull() & (F.col("loan_time") >= p)
                   & (F.col("loan_time") < end))
            .withColumn("A", dec(F.col("loan_amount"))))


def history_purchases(purchases: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                      require_price: bool = True) -> DataFrame:
    rows = purchases.where(F.col("buy_time") < date_lit(cutoff))
    if require_price:
        rows = rows.where(F.col("price").isNotNull())
    return (rows
            .withColumn("unit_price", dec(F.col("price")))
            .withColumn("discount_amt", F.coalesce(dec(F.col("discount")), F.lit(0.0))))


def history_views(page_views: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return page_views.where(F.col("click_time") < ts_lit(cutoff))
