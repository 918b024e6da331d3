"""Seeded, order-free uniform draws.

u(key) = first 8 hex digits of md5('<seed>:<key>') read as an integer, over 2^32.
The same value comes out of any engine that has md5, so sampling, folds and
splits do not depend on row order, partitioning or retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 7


def unit_hash(*keys: Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform [0, 1) value from the key columns (joined by ':')."""
    parts = [F.lit(f"{seed}")] + [k.cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
