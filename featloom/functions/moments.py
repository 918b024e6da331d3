"""Bias-corrected shape statistics from Spark's population moments.

Spark's skewness and kurtosis are the population forms g1 and g2 (excess).
The sample-corrected forms are
  G1 = g1 * sqrt(n (n - 1)) / (n - 2)
  G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))
Both are 0 for too few rows or a constant group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def corrected_skewness(n: Column, g1: Column, std: Column) -> Column:
    n = n.cast("double")
    value = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when((n < 3) | g1.isNull() | (std == 0), F.lit(0.0)).otherwise(value)


def corrected_kurtosis(n: Column, g2: Column, std: Column) -> Column:
    n = n.cast("double")
    value = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when((n < 4) | g2.isNull() | (std == 0), F.lit(0.0)).otherwise(value)
