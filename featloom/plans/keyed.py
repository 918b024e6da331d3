"""Loading keyed sparse samples: 'label qid:UID aid:AID id:value ...'.

Lines are validated (strictly ascending ids, ids below the width), sampled by
a seeded hash of (uid, aid) and capped per uid to the first lines by
ascending aid.  The cap is a per-key top-k, which Spark evaluates with a
group limit before the shuffle, so a hot uid never moves more than its kept
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.sources.libsvm import parse_lines

# Ids at or above this width are dropped when reading.
DEFAULT_WIDTH = 49
# Share of lines kept by sampling, and lines kept per uid after it.
DEFAULT_FRACTION = 0.5
DEFAULT_CAP = 20


def load_keyed_samples(lines: DataFrame, width: int = DEFAULT_WIDTH, fraction: float = DEFAULT_FRACTION,
                       cap: int = DEFAULT_CAP) -> DataFrame:
    """lines(value) -> (label, uid, aid, features) after validation, sampling and capping."""
    parsed = parse_lines(lines, width=width, keyed=True)
    sampled = parsed.where(unit_hash(F.concat_ws(":", F.col("uid").cast("string"),
                                                 F.col("aid").cast("string"))) < fraction)
    ranked = sampled.withColumn("_r", F.row_number().over(Window.partitionBy("uid").orderBy("aid")))
    return ranked.where(F.col("_r") <= cap).select("label", "uid", "aid", "features")
