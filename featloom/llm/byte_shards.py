"""Shards of near-equal bytes by histogram sort.

Rows are ordered by the hash of their text, then of their doc_id, then by a draw
that tells rows apart which share both.  Splitters are
found by counting exact bytes between candidate boundaries over all partitions:
4,096 cells at first, then 4,096 finer ones inside each cell that still holds a
splitter, until every splitter lies within the tolerance.  Only these counts
reach the driver.  Rows then move once.  Copies of a text stay in one shard,
except where a group is so large that it would unbalance the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.storage import set_aside, stored
from featloom.session import configure

CELL_BITS = 12
SLOT_GROUP_ROWS = 50_000
KEYS = ["_k1", "_k2", "_k3"]
LOWEST = -2**63


def _keys(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("*", F.xxhash64(text).alias("_k1"), F.xxhash64(F.col("doc_id"), F.lit(1)).alias("_k2"),
                       F.xxhash64(F.rand(7)).alias("_k3"), (F.octet_length(text) + 1).cast("long").alias("_size"))


def _bounds(rows: DataFrame, key: str, goals: dict[int, float], slack: float) -> tuple[dict, dict]:
    """For each splitter the lowest key whose bytes below come within slack of
    its goal; or, where one key value holds too many bytes, (value, bytes below)."""
    found, held, shift = {}, {}, 64
    active = {0: (0, list(goals))}  # cell: bytes before it, splitters inside
    while active:
        above, shift = shift, max(shift - CELL_BITS, 0)
        parent = F.shiftright(key, above) if above < 64 else F.lit(0).cast("long")
        counts = rows.where(parent.isin(list(active))).groupBy(parent.alias("parent"), F.shiftright(key, shift).alias("cell")) \
            .agg(F.sum("_size").alias("bytes")).collect()
        finer = {}
        for name, (before, splitters) in active.items():
            own = sorted((r.cell, r.bytes) for r in counts if r.parent == name)
            for j in splitters:
                below = before
                for cell, size in own:
                    if below + size > goals[j] or cell == own[-1][0]:
                        break
                    below += size
                under, over = goals[j] - below, below + size - goals[j]
                if min(under, over) <= slack:
                    found[j] = min((cell if under <= over else cell + 1) << shift, 2**63 - 1)
                elif shift:
                    finer.setdefault(cell, (below, []))[1].append(j)
                else:
                    held[j] = (cell, below)
        active = finer
    return found, held


def _splitters(rows: DataFrame, keys: list[str], goals: dict[int, float], slack: float) -> dict[int, tuple]:
    found, held = _bounds(rows, keys[0], goals, slack)
    splitters = {j: (bound,) + (LOWEST,) * (len(keys) - 1) for j, bound in found.items()}
    # A value that holds too many bytes is cut by the next key.
    for value in {value for value, _ in held.values()}:
        inner = {j: goals[j] - below for j, (own, below) in held.items() if own == value}
        rest = _splitters(rows.where(F.col(keys[0]) == value), keys[1:], inner, slack) if keys[1:] else dict.fromkeys(inner, ())
        splitters |= {j: (value, *more) for j, more in rest.items()}
    return splitters


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, ...]]:
    """The lowest keys of shards 1, 2, ...; keyed has KEYS and _size."""
    total = keyed.agg(F.sum("_size")).first()[0]
    if not total:
        return []
    goals = {j: total * j / shards for j in range(1, shards)}
    splitters = _splitters(keyed, KEYS, goals, tolerance * total / shards)
    return [splitters[j] for j in sorted(splitters)]


def _shard(splitters: list[tuple[int, ...]]) -> Column:
    shard = F.lit(0)
    for bounds in splitters:
        above = F.lit(True)
        for key, bound in reversed(list(zip(KEYS, bounds))):
            above = (F.col(key) > bound) | ((F.col(key) == bound) & above)
        shard = shard + above.cast("int")
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """docs with shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    Shards differ from the mean by about tolerance at most, unless single rows
    are larger than that.  A row counts the UTF-8 bytes of its text plus 1; a
    null text has none.  Repeated rows, also those without a doc_id, are spread like
    any others.  Columns of docs named shard or slot are replaced.
    """
    spark = docs.sparkSession
    configure(spark)
    docs, restore = set_aside(docs.drop("shard", "slot"), "doc_id", "text")
    keyed = stored(_keys(docs), "keyed-documents")  # the draws are made once
    narrow = keyed.select(*KEYS, "_size")
    placed = keyed.withColumn("shard", _shard(find_splitters(narrow, shards, tolerance)))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), narrow.count() // SLOT_GROUP_ROWS + 1)
    placed = placed.withColumn("_group", F.pmod(F.xxhash64(*KEYS), F.lit(groups)))
    counts = placed.groupBy("shard", "_group").count()
    offsets = counts.selectExpr(
        "shard", "_group", "sum(count) over (partition by shard order by _group) - count as _before")
    numbered = placed.selectExpr(
        "*", "row_number() over (partition by shard, _group order by _k1, _k2, _k3) - 1 as _place")
    slot = (F.col("_before") + F.col("_place")).alias("slot")
    return restore(numbered.join(offsets, ["shard", "_group"]), "shard", slot)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` in eight shards of near-equal bytes."""
    sharded = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
