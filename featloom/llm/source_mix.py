"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words.  Its documents, in a seeded order,
are dealt into shards of about 65,000 words and cut into blocks of 64 words.
Blocks are allotted to shards by the highest quotients, that is by rounding each
shard's claim over one common divisor, found by counting over all shards.  A
shard then takes all its blocks as often as the quota allows and a run of
further blocks from a seeded place, so documents are taken whole except at the
ends of a run.  Shards are small, so a source that holds a third of all
documents is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featloom.llm.storage import set_aside, stored
from featloom.session import configure

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_WORDS = 65_536
PROBES = 32


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """sources (source, source_size) with the target words of each.

    Sources by code point, null last, weigh `weights` in turn and divide `share`
    times all words.  A target stops at `repeats` times its source; what is over
    goes to the others by weight.  The table has one row per source.
    """
    everything = Window.partitionBy()
    ranked = sources.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight.cast("double")).withColumn("_cap", F.col("source_size") * repeats)
    # In the order in which sources reach their cap, the level at which the rest share what is left.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0))
    heavy = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", left / heavy).withColumn("_place", F.row_number().over(order))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_place", "_level"))
    level = F.coalesce(F.min(fits).over(everything)["_level"], F.lit(float("inf")))
    return levels.withColumn("_final", level).select(
        "source", "source_size", F.least(F.col("_final") * F.col("_weight"), F.col("_cap")).alias("target"))


def common_divisor(claims: DataFrame, seats: int) -> float:
    """The divisor at which the rounded claims (claim, limit) sum to `seats`, or
    as near as ties allow.  Each pass counts 32 candidates over all rows."""
    low, high = 0.5, 2.0
    for _ in range(6):
        tries = [low + (high - low) * k / (PROBES - 1) for k in range(PROBES)]
        sums = claims.agg(*[F.sum(F.least(F.round(F.col("claim") / d), F.col("limit"))) for d in tries]).first()
        best = min(range(PROBES), key=lambda k: abs((sums[k] or 0) - seats))
        if (sums[best] or 0) == seats:
            return tries[best]
        low, high = tries[max(best - 1, 0)], tries[min(best + 1, PROBES - 1)]
    return tries[best]


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken), one row per document.

    size counts the words of the text, target is that of the document's source,
    and taken the words that the mix takes, repeats counted, at most `repeats`
    times size.  A null or blank text has no words.  Null is a source of its
    own.  Rows may share a doc_id; the same rows and seed give the same mix.
    """
    configure(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size")), "word-counts")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, repeats), "source-targets")

    same = rows["source"].eqNullSafe(targets["source"])
    shards = F.floor(F.col("source_size") / SHARD_WORDS) + 1
    dealt = rows.join(targets, same).select(
        "doc_id", rows["source"], "size", "source_size", "target",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards).alias("shard"))
    cells = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("words"), F.first("source_size").alias("total"), F.first("target").alias("goal"))
    blocks = F.ceil(F.col("words") / BLOCK_WORDS)
    cells = stored(cells.where("words > 0").select(
        "source", "shard", "words", blocks.alias("blocks"), (blocks * repeats).alias("limit"),
        (F.col("goal") * F.col("words") / F.col("total") / BLOCK_WORDS).alias("claim")), "mix-shards")
    seats = round((cells.agg(F.sum("claim")).first()[0] or 0))
    quota = F.least(F.round(F.col("claim") / common_divisor(cells, seats)), F.col("limit")).cast("long")
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard", F.lit("start")), F.col("blocks"))
    cells = cells.withColumn("quota", quota).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "words",
        F.expr("quota div blocks").alias("_whole"), (first * BLOCK_WORDS).alias("_from"),
        ((first + F.col("quota") % F.col("blocks")) * BLOCK_WORDS).alias("_to"),
        (F.col("blocks") * BLOCK_WORDS).alias("_turn"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(cells, placed["source"].eqNullSafe(cells["_source"]) & (placed["shard"] == cells["_shard"]),
                         "left")
    start = F.col("_end") - F.col("size")

    def inside(low, high):
        return F.greatest(F.lit(0), F.least("_end", high) - F.greatest(start, low))

    # The run of further blocks may pass the shard's end and go on from its start.
    taken = F.col("_whole") * F.col("size") + inside(F.col("_from"), F.col("_to")) + \
        inside(F.lit(0), F.col("_to") - F.col("_turn"))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """docs as often as the mix takes them.  A part of a document becomes a whole
    copy with a chance of its share, drawn from doc_id and seed, so that long
    documents keep their source's proportion too.  Columns are unchanged;
    documents without words are left out, and rows that share a doc_id all
    follow the largest."""
    draw = F.pmod(F.xxhash64(F.lit(settings.get("seed", 0)), "doc_id", F.lit("copies")), F.lit(2**20)) / 2**20
    copies = F.floor(F.col("taken") / F.col("size") + draw).cast("int")
    takes = mix_documents(docs, **settings).where("taken > 0").groupBy("doc_id").agg(F.max(copies).alias("_copies"))
    takes = takes.where("_copies > 0").withColumnRenamed("doc_id", "_taken_id")
    plain, restore = set_aside(docs, "doc_id")
    joined = plain.join(takes, plain["doc_id"].eqNullSafe(takes["_taken_id"]))
    return restore(joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of `documents` by source."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source")
