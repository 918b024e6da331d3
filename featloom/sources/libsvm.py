"""LibSVM text: 'label [qid:KEY] [aid:KEY] id:value ...', one sample per line.

Writing formats numbers with up to 6 decimals and strips trailing zeros.
Reading validates every line: ids must be strictly ascending (an unsorted or
repeated id fails the job with the offending line), ids at or past the width
are dropped, and blank lines are skipped.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def format_number(x: Column) -> Column:
    """Up to 6 decimals, trailing zeros and a trailing point removed (1.0 -> 1)."""
    text = F.format_string("%.6f", x)
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def sample_line(label: Column, features: Column, qid: Column | None = None,
                aid: Column | None = None) -> Column:
    head = [format_number(label)]
    if qid is not None:
        head.append(F.concat(F.lit("qid:"), qid.cast("string")))
    if aid is not None:
        head.append(F.concat(F.lit("aid:"), aid.cast("string")))
    body = F.transform(features, lambda p: F.concat(p["id"].cast("string"), F.lit(":"), format_number(p["value"])))
    return F.array_join(F.concat(F.array(*head), body), " ")


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def parse_lines(lines: DataFrame, width: int | None = None, keyed: bool = False) -> DataFrame:
    """Parse a ``value`` column of sample lines into label, [uid, aid,] features."""
    text = F.trim(F.col("value"))
    rows = lines.where(text != "").select(F.split(text, r"\s+").alias("_t"), F.col("value").alias("_line"))
    label = F.get(F.col("_t"), 0).cast("double")
    rest = F.slice(F.col("_t"), 2, F.size("_t"))
    keys = F.filter(rest, lambda t: t.startswith("qid:") | t.startswith("aid:"))
    pairs_txt = F.filter(rest, lambda t: ~(t.startswith("qid:") | t.startswith("aid:")))
    pairs = F.transform(pairs_txt, lambda t: F.struct(
        F.split(t, ":").getItem(0).cast("int").alias("id"), F.split(t, ":").getItem(1).cast("double").alias("value")))
    out = rows.select(label.alias("label"), keys.alias("_keys"), pairs.alias("_pairs"), "_line")
    out = out.withColumn("_ids", F.transform("_pairs", lambda p: p["id"]))
    n = F.size("_ids")
    steps = F.zip_with(F.slice("_ids", 1, F.greatest(n - 1, F.lit(1))), F.slice("_ids", 2, F.greatest(n - 1, F.lit(1))),
                       lambda a, b: a < b)
    ascending = (n < 2) | F.forall(steps, lambda ok: ok)
    checked = out.withColumn("_ok", F.when(ascending, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("feature ids not strictly ascending: "), F.col("_line")))))
    feats = F.col("_pairs")
    if width is not None:
        feats = F.filter(feats, lambda p: p["id"] < width)
    cols = [F.col("label")]
    if keyed:
        key = lambda name: F.element_at(F.filter("_keys", lambda t: t.startswith(f"{name}:")), 1)
        cols += [F.substring_index(key("qid"), ":", -1).cast("bigint").alias("uid"),
                 F.substring_index(key("aid"), ":", -1).cast("bigint").alias("aid")]
    return checked.where(F.col("_ok")).select(*cols, feats.alias("features"))


PAIRS = "array<struct<id:int,value:double>>"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def check_lines(lines: DataFrame, text: str = "value", width: int | None = None, first_id: int = 1,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Parse sample lines without failing on bad ones.

    Adds label, one column per key, features and fault to lines; blank lines are
    left out.  A line needs a numeric label, then `key:number` for each key in turn,
    then id:value pairs with whole ids from first_id, strictly ascending, and numeric
    values.  fault names the part that is wrong first ('label', a key, 'pair' or
    'order') and is null for a valid line.  Ids at or above the width are dropped
    from valid lines.  Zeros stay.
    """
    rows = lines.withColumn("_t", F.array_remove(F.split(F.col(text), r"\s+"), "")).where("size(_t) > 0")
    head = 1 + len(keys)
    pairs = F.slice("_t", head + 1, F.greatest(F.size("_t") - head, F.lit(0)))
    pair = rf"^[0-9]{{1,38}}:{NUMBER}$"
    ids = F.transform(F.filter(pairs, lambda t: t.rlike(pair)), lambda t: F.substring_index(t, ":", 1).cast("decimal(38,0)"))
    fault = F.when(~F.get("_t", F.lit(0)).rlike(f"^{NUMBER}$"), "label")
    for k, key in enumerate(keys, 1):
        fault = fault.when(~F.coalesce(F.get("_t", F.lit(k)), F.lit("")).rlike(f"^{key}:-?[0-9]{{1,18}}$"), key)
    low = F.lit(first_id - 1).cast("decimal(38,0)")
    # Each id against the one before it, the first against the least id allowed.
    rising = F.zip_with("_ids", F.slice(F.concat(F.array(low), F.col("_ids")), 1, F.size("_ids")), lambda a, b: a > b)
    rows = rows.withColumn("_ids", ids).withColumn(
        "fault", fault.when(F.size("_ids") < F.size(pairs), "pair").when(F.exists(rising, lambda ok: ~ok), "order"))
    within = pairs if width is None else F.filter(pairs, lambda t: F.substring_index(t, ":", 1).cast("decimal(38,0)") < width)
    features = F.transform(within, lambda t: F.struct(
        F.substring_index(t, ":", 1).cast("int").alias("id"), F.substring_index(t, ":", -1).cast("double").alias("value")))
    valid = F.col("fault").isNull()
    number = [F.when(valid, F.substring_index(F.get("_t", F.lit(k)), ":", -1).cast("bigint")).alias(key) for k, key in enumerate(keys, 1)]
    return rows.select(*lines.columns, F.when(valid, F.get("_t", F.lit(0)).cast("double")).alias("label"), *number,
                       F.when(valid, features).alias("features"), "fault")


def fault_counts(checked: DataFrame) -> DataFrame:
    """(fault, lines, example): what is wrong with the invalid lines of check_lines."""
    text = checked.columns[0]
    return checked.where("fault is not null").groupBy("fault").agg(F.count("*").alias("lines"), F.min(text).alias("example"))


def scan_samples(spark: SparkSession, path: str, width: int, report_path: str) -> DataFrame:
    """(label, features) of each valid line of the text files at path; the counts of
    invalid ones are written to report_path."""
    checked = check_lines(spark.read.text(path), width=width + 1)
    fault_counts(checked).write.mode("overwrite").json(report_path)
    return checked.where("fault is null").select("label", "features")


def sparse_vector(features: Column, size: int) -> Column:
    """An MLlib vector of the given size from (id, value) pairs sorted by id, ids from 0;
    null gives the zero vector."""
    features = F.coalesce(features, F.array().cast(PAIRS))
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), features["id"].alias("indices"),
                     features["value"].alias("values"))
    # Only the JSON reader turns plain columns into vectors without a Python function.
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]


def read_lines(spark: SparkSession, path: str, width: int | None = None, keyed: bool = False) -> DataFrame:
    return parse_lines(spark.read.text(path), width, keyed)
