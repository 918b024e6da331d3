"""Time arithmetic in whole days and calendar months, all in UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def day_age(cutoff: Column, ts: Column) -> Column:
    """floor((cutoff - ts) / 24 h): whole days elapsed, from a microsecond difference."""
    return F.floor((epoch_micros(cutoff) - epoch_micros(ts)) / F.lit(MICROS_PER_DAY))


def month_index(ts: Column) -> Column:
    """12 * year + month, so month differences cross years correctly."""
    return F.year(ts) * 12 + F.month(ts)
