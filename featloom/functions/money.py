"""Money arrives encoded as log5(amount + 1); these convert both ways."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base of the logarithmic money encoding.
MONEY_LOG_BASE = 5.0


def dec(c: Column) -> Column:
    """Decode an encoded amount: 5^x - 1."""
    return F.pow(F.lit(MONEY_LOG_BASE), c) - F.lit(1.0)


def enc(c: Column) -> Column:
    """Encode an amount: log5(x + 1)."""
    return F.log(MONEY_LOG_BASE, c + F.lit(1.0))
