"""What each text filter removes, alone and after the others, in every order.

Each text gets one bit for every filter it fails, and all reports are sums over
counts of these bit masks.  Only the filter for repeated texts needs other rows.
For it, whole texts are dealt by prefixes that grow only where many texts begin
alike.  Each task takes its texts in order and inserts them into a compressed trie
whose terminals hold the smallest id of a text; branches to the left of the latest
text are complete, so they are read out and freed.  Copies within a map task are
joined before they are dealt.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featloom.session import configure

FILTERS = "ABCDE"  # short, repetitive, capitals, signs, copy
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COPY = 1 << FILTERS.index("E")
PREFIX_LENGTHS = [4, 16, 64, 256, 1024, 4096, 16384]
SLICE_ROWS = 500


def failures(text: str) -> int:
    """The bits of the filters that a text fails by itself."""
    raw = text.encode()
    words = raw.split()  # bytes are split at space and 0x09-0x0D only
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1 \
        | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2 | (len(raw.translate(None, SIGNS)) < len(raw)) << 3


class SortedTrie:
    """A radix trie over byte strings that come in order.

    Only the branch of the latest text is open.  Every node on it is [end, value]:
    how many bytes of the text lead to it, and the value of a text that ends there.
    """

    def __init__(self, done, join):
        self.done, self.join = done, join
        self.text, self.path = b"", [[0, None]]

    def insert(self, text: bytes, value) -> None:
        same = _shared(self.text, text)
        self._close(same)
        if self.path[-1][0] < same:
            self.path.append([same, None])  # the texts part inside an edge
        if same < len(text):
            self.path.append([len(text), None])
        self.text = text
        node = self.path[-1]
        node[1] = value if node[1] is None else self.join(node[1], value)

    def _close(self, length: int) -> None:
        while self.path and self.path[-1][0] > length:
            end, value = self.path.pop()
            if value is not None:
                self.done(self.text[:end], value)

    def end(self) -> None:
        self._close(-1)


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _least(a: tuple, b: tuple) -> tuple:
    """Values are (smallest id or None, rows)."""
    return min((v[0] for v in (a, b) if v[0] is not None), default=None), a[1] + b[1]


def _prefix_key(texts: DataFrame, text: str):
    """A column with the shortest listed prefix of a text that few other texts share.

    A prefix is heavy if its texts fill more than a quarter of an average partition,
    so there are at most four heavy ones of each length for every partition.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix = lambda length: F.substring(F.col(text), 1, length)
    code = lambda length: F.xxhash64(F.lit(length), prefix(length))
    codes = F.array(*map(code, [0, *PREFIX_LENGTHS]))  # the empty prefix counts all
    totals = texts.select(F.length(text).alias("size"), F.explode(codes).alias("code")).groupBy("code").agg(F.sum("size").alias("size"))
    largest = totals.orderBy(F.desc("size")).limit(4 * parts * len(PREFIX_LENGTHS) + 1).collect()
    heavy = [r.code for r in largest if r.size > largest[0].size / (4 * parts)]
    key = prefix(PREFIX_LENGTHS[-1])
    for length in reversed(PREFIX_LENGTHS[:-1]):
        key = F.when(code(length).isin(heavy), key).otherwise(prefix(length))
    return key


def repeated_texts(docs: DataFrame) -> DataFrame:
    """(text_sha256, first_id) of each text that several rows of docs (doc_id, text)
    share; first_id is the smallest doc_id, null if none has one."""

    def fold(batches):
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                own = {}
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    value = (doc_id, 1)
                    own[text] = _least(own[text], value) if text in own else value
                yield pa.RecordBatch.from_arrays([
                    pa.array(list(own), pa.binary()), pa.array([v[0] for v in own.values()], pa.int64()),
                    pa.array([v[1] for v in own.values()], pa.int64())], ["text", "first_id", "rows"])

    def grow(batches):
        found = []
        trie = SortedTrie(lambda text, value: value[1] > 1 and found.append((hashlib.sha256(text).hexdigest(), value[0])), _least)

        def ready():
            out = pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array(
                [f[1] for f in found], pa.int64())], ["text_sha256", "first_id"])
            found.clear()
            return out

        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                for text, *value in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns)):
                    trie.insert(text, tuple(value))
            yield ready()
        trie.end()
        yield ready()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    key = _prefix_key(texts, "text")
    folded = texts.mapInArrow(fold, "text binary, first_id long, rows long")
    return folded.repartition(key).sortWithinPartitions("text").mapInArrow(grow, "text_sha256 string, first_id long")


def filter_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failures) of every row of docs (doc_id, text, source).

    failures has a bit for each filter that the text fails: fewer than 200 words,
    fewer than half of them distinct, over 2% capitals, any of `#$%&*|`, and the
    same text as a row with a smaller doc_id.  Null texts count as empty, null
    sources as the empty part.  Rows without a doc_id are never copies, nor are rows
    that share doc_id and text.
    """
    configure(docs.sparkSession)

    def check(batches):
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([failures(t) for t in part.column(3).to_pylist()], pa.int32())],
                    ["doc_id", "part", "text_sha256", "own"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.sha2(text, 256).alias("text_sha256"), text)
    own = rows.mapInArrow(check, "doc_id long, part string, text_sha256 string, own int")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return own.join(repeated_texts(docs), "text_sha256", "left").select(
        "doc_id", "part", F.when(copy, F.col("own").bitwiseOR(COPY)).otherwise(F.col("own")).alias("failures"))


def _turns() -> list:
    """For every filter and every set of filters before it: both as bits, and the
    orders in which that happens."""
    orders = {}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for k in order:
            orders.setdefault((before, 1 << k), []).append("".join(FILTERS[j] for j in order))
            before |= 1 << k
    return [F.struct(F.lit(before).alias("before"), F.lit(own).alias("own"), F.lit(names).alias("orders"))
            for (before, own), names in orders.items()]


def overlap_report(rows: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order, per part.

    rows are (part, failures, good, toxic), a document each.  kept counts the
    documents left after the step, removed those that it takes, redundant those that
    fail its filter but were gone before, unique_fails those that fail nothing else;
    good_lost and toxic_lost are the good and the toxic ones among the removed.
    shapley adds up what the filter removes over all orders.
    """
    counts = rows.groupBy("part", "failures").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    places = counts.select("*", F.explode(F.array(*_turns())).alias("at")).select("*", "at.*")
    fails = F.col("failures").bitwiseAND(F.col("own")) != 0
    gone = F.col("failures").bitwiseAND(F.col("before")) != 0
    total = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    sums = places.groupBy("part", "before", "own", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failures") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    own = Window.partitionBy("part", "own")
    return sums.withColumn("shapley", F.sum(F.col("removed") * F.size("orders")).over(own)).select(
        "part", F.explode("orders").alias("filter_order"), (F.bit_count("before") + 1).cast("int").alias("step"),
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the filters overlap on `documents`, per source, with the losses among `labels`."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_failures(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return overlap_report(rows.join(labels, "doc_id", "left"))
