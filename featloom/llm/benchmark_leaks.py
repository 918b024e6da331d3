"""Benchmark passages inside training texts.

Benchmark items are cut into windows of ten words in a normal form.  A window of a
training text that equals one of them also holds five words that start at every
sixth position, so one pass looks only these up in a broadcast hash set of all
short runs of the benchmark.  The windows around a hit are then verified word by
word in a join.  Texts that hold a window can be removed, or only the copied words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.storage import set_aside, stored
from featloom.session import configure

WINDOW_WORDS = 10
# Codes of short runs broadcast at once; larger benchmarks take several passes.
BROADCAST_CODES = 4_000_000
# Everything in ASCII that is neither letter nor digit parts words.
BREAKS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    parts = F.split(F.translate(text, CAPITALS, CAPITALS.lower()), f"[{BREAKS}]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, width) of the items that have words; width is that of their windows."""
    words = benchmark.select("item_id", plain_words(F.col("text").cast("string")).alias("words")).where("size(words) > 0")
    return words.select("*", F.least(F.size("words"), F.lit(WINDOW_WORDS)).alias("width"))


def _runs(first: Column, last: Column, step: Column) -> Column:
    return F.when(last >= first, F.sequence(first, last, step)).otherwise(F.array().cast("array<int>"))


def _parts(width: int) -> Column:
    """A run of `run` words at every `step`-th position meets each window once."""
    run = (width + 1) // 2
    return F.struct(F.lit(width).alias("width"), F.lit(run).alias("run"), F.lit(width - run + 1).alias("step"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_sha256, n_words, hit_words, item_ids), one row for each row
    of docs.

    hit_words are the positions, from 1, of the words inside any occurrence of a
    window of the benchmark (item_id, text); item_ids the items whose windows
    occur.  An item of fewer than ten words is one window, one without words has
    none; items without an id count as hits but are not listed.  Texts that are
    null or without words are never hit, nor is anything if the benchmark is
    empty.  Rows may repeat, and doc_id may be null: each row gets its result.
    """
    configure(docs.sparkSession)
    items = stored(item_words(benchmark), "benchmark-words")
    one, none = F.lit(1), F.lit(0)
    windows = items.select("item_id", "words", "width", F.explode(_runs(one, F.size("words") - F.col("width") + 1, one)).alias("at"))
    windows = windows.groupBy(F.array_join(F.slice("words", F.col("at"), F.col("width")), " ").alias("window")).agg(
        F.collect_set("item_id").alias("items"))
    run = F.floor((F.col("width") + 1) / 2).cast("int")
    runs = items.select("words", run.alias("run"), F.explode(_runs(one, F.size("words") - run + 1, one)).alias("at"))
    codes = stored(runs.select(F.xxhash64(F.slice("words", F.col("at"), F.col("run"))).alias("code")).distinct(), "benchmark-runs")
    passes = -(-codes.count() // BROADCAST_CODES)
    widths = [_parts(r.width) for r in items.select("width").distinct().orderBy("width").collect()]  # ten at most

    words = docs.select("doc_id", F.sha2(F.col("text").cast("string"), 256).alias("text_sha256"),
                        plain_words(F.col("text").cast("string")).alias("words"))
    words = words.select("*", F.size("words").alias("n_words"))
    # The text's own row has position 0.  It looks for its digest, which no window equals.
    own = F.struct(none.alias("width"), none.alias("run"), one.alias("step"))
    found = None
    for k in range(max(passes, 1)):
        places = words.select("*", F.explode(F.array(*([own] if k == 0 else []), *widths)).alias("p")).select(
            "*", F.explode(F.when(F.col("p.width") == 0, F.array(none)).otherwise(
                _runs(one, F.col("n_words") - F.col("p.run") + 1, F.col("p.step")))).alias("at"))
        places = places.withColumn("own_code", F.when(F.col("at") > 0, F.xxhash64(F.slice("words", F.col("at"), F.col("p.run")))))
        some = codes.where(F.pmod("code", F.lit(max(passes, 1))) == k)
        met = places.join(F.broadcast(some), F.col("own_code") == F.col("code"), "left").where("at = 0 or code is not null")
        starts = _runs(F.greatest(F.col("at") - F.col("p.step") + 1, one),
                       F.least("at", F.col("n_words") - F.col("p.width") + 1), one)
        near = met.select("doc_id", "text_sha256", "n_words", "words", "p",
                          F.explode(F.when(F.col("at") == 0, F.array(none)).otherwise(starts)).alias("first"))
        near = near.select("doc_id", "text_sha256", "n_words", "first", F.col("p.width").alias("width"), F.when(
            F.col("first") == 0, F.concat(F.lit(" "), F.coalesce("text_sha256", F.lit("")))).otherwise(
            F.array_join(F.slice("words", F.greatest("first", one), F.col("p.width")), " ")).alias("window"))
        found = near if found is None else found.union(near)
    found = found.join(windows, "window", "left").where("first = 0 or items is not null")
    per_text = found.groupBy("doc_id", "text_sha256", "n_words").agg(
        F.count_if(F.col("first") == 0).alias("copies"),
        F.collect_set(F.when(F.col("first") > 0, F.struct("first", "width"))).alias("hits"),
        F.collect_set("items").alias("items"))
    hit_words = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["first"] + h["width"] - 1))))
    return per_text.select("doc_id", "text_sha256", "n_words", hit_words.alias("hit_words"),
                           F.array_distinct(F.flatten("items")).alias("item_ids"),
                           F.explode(F.sequence(one, F.col("copies").cast("int"))).alias("_row")).drop("_row")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the rows whose text holds a benchmark window, all columns as
    they were.  Null texts stay."""
    plain, restore = set_aside(docs, "text")
    leaked = find_leaks(docs, benchmark).where("size(hit_words) > 0").select("text_sha256").distinct()
    digest = F.sha2(plain["text"].cast("string"), 256)
    return restore(plain.join(leaked, digest == leaked["text_sha256"], "left_anti"))


def cut_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs with the words that occur in benchmark windows cut out of their texts,
    each with the signs before it; all else stays as it was."""
    plain, restore = set_aside(docs, "text")
    leaked = find_leaks(docs, benchmark).where("size(hit_words) > 0").dropDuplicates(["text_sha256"]).select(
        "text_sha256", "n_words", "hit_words")
    text = F.col("text").cast("string")
    pieces = F.regexp_extract_all(text, F.lit(f"[{BREAKS}]*[^{BREAKS}]+"), F.lit(0))
    left = F.array_except(F.sequence(F.lit(1), F.col("n_words")), F.col("hit_words"))
    rest = F.regexp_extract(text, f"[{BREAKS}]*$", 0)
    cut = F.concat(F.array_join(F.transform(left, lambda k: F.element_at("_pieces", k)), ""), rest)
    joined = plain.join(leaked, F.sha2(text, 256) == leaked["text_sha256"], "left")
    joined = joined.withColumn("_pieces", F.when(F.col("hit_words").isNotNull(), pieces))
    return restore(joined.withColumn("text", F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(cut)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the `documents` stands in `benchmark`, and in which items."""
    leaks = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return leaks.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
