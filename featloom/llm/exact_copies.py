"""Exact copies of whole texts, found with Patricia tries.

White space aside, equal texts are one group.  Each map task first folds its
own copies, so a text that fills a third of the corpus leaves a task only a few
times.  The remaining rows are dealt by length and content hash and arrive
sorted by them.  A task inserts the full byte strings into a compressed radix
trie, whose terminal nodes hold the best document seen; when length or hash
change, the finished subtree is emitted and freed.  Rows that wait for their
subtree are in Spark's sorter, which spills them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from featloom.llm.storage import set_aside
from featloom.llm.words import _IS_SPACE, text_bytes
from featloom.session import configure

SLICE_ROWS = 2000


class PatriciaTrie:
    """Byte strings with a value each; a node is [label, children, value]."""

    def __init__(self):
        self.root = [b"", {}, None]

    def merge(self, text: bytes, value, join) -> None:
        """Store value at text, or join it with the value that is there."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, value]
                return
            label = child[0]
            if not text.startswith(label, at):
                same = _common_prefix(label, text[at:at + len(label)])
                upper = [label[:same], {label[same]: child}, None] if same < len(label) else child
                child[0] = label[same:]
                node[1][text[at]] = child = upper
            node, at = child, at + len(child[0])
        node[2] = value if node[2] is None else join(node[2], value)

    def values(self):
        """(text, value) of every terminal node."""
        stack = [(self.root, b"")]
        while stack:
            node, above = stack.pop()
            text = above + node[0]
            if node[2] is not None:
                yield text, node[2]
            stack.extend((child, text) for child in node[1].values())


def _common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _better(a: tuple, b: tuple) -> tuple:
    """Owners are (-code points, id is null, id, group size): least owner, summed size."""
    first = min(a[:3], b[:3])
    return (*first, a[3] + b[3])


def _bare_texts(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Each text without white space, and the code points of the whole text."""
    data, offsets = text_bytes(texts)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    solid = ~_IS_SPACE[data]
    bounds = np.concatenate(([0], np.cumsum(solid)))[offsets].tolist()
    raw = data[solid].tobytes()
    return [raw[a:b] for a, b in zip(bounds, bounds[1:])], np.diff(points[offsets])


def text_owners(docs: DataFrame) -> DataFrame:
    """(text_sha256, keep_id, group_size), one row per distinct text."""

    def fold(batches):
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts, points = _bare_texts(part.column(1))
                own = {}
                for text, doc_id, size in zip(texts, part.column(0).to_pylist(), points.tolist()):
                    value = (-size, doc_id is None, doc_id or 0, 1)
                    own[text] = _better(own[text], value) if text in own else value
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(t) for t in own], pa.int64()),
                     pa.array([xxhash.xxh3_64_intdigest(t) - 2**63 for t in own], pa.int64()),
                     pa.array(list(own), pa.binary()), *_columns(own.values())], names)

    def _columns(values):
        sizes, absent, ids, counts = zip(*values)
        return (pa.array(sizes, pa.int64()), pa.array(absent, pa.bool_()), pa.array(ids, pa.int64()),
                pa.array(counts, pa.int64()))

    def grow(batches):
        trie, last = PatriciaTrie(), None
        for batch in batches:
            done = []
            columns = [c.to_pylist() for c in batch.columns]
            for length, code, text, *value in zip(*columns):
                if (length, code) != last:
                    done.extend(trie.values())
                    trie, last = PatriciaTrie(), (length, code)
                trie.merge(text, tuple(value), _better)
            yield _owners(done)
        yield _owners(list(trie.values()))

    def _owners(done):
        return pa.RecordBatch.from_arrays(
            [pa.array([hashlib.sha256(text).hexdigest() for text, _ in done], pa.string()),
             pa.array([None if v[1] else v[2] for _, v in done], pa.int64()),
             pa.array([v[3] for _, v in done], pa.int64())], ["text_sha256", "keep_id", "group_size"])

    names = ["length", "code", "bare", "size", "absent", "doc_id", "copies"]
    folded = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        fold, "length long, code long, bare binary, size long, absent boolean, doc_id long, copies long")
    dealt = folded.repartition("length", "code").sortWithinPartitions("length", "code")
    return dealt.mapInArrow(grow, "text_sha256 string, keep_id long, group_size long")


def bare_digests(docs: DataFrame) -> DataFrame:
    """docs with text_sha256 added: the digest of the text without white space."""

    def digest(batches):
        for batch in batches:
            texts, _ = _bare_texts(batch.column(column))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())], schema.names)

    docs = docs.drop("text_sha256")
    column = [c.lower() for c in docs.columns].index("text")
    schema = StructType([*docs.schema.fields, StructField("text_sha256", StringType())])
    return docs.mapInArrow(digest, schema)


def find_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of docs.

    Of equal texts the one with most code points stays, then the smallest
    doc_id; rows without a doc_id stay last.  A null text counts as empty.  Rows
    that repeat the doc_id that stays are all marked kept.
    """
    configure(docs.sparkSession)
    rows = bare_digests(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).drop("text")
    return rows.join(text_owners(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """docs with one row of each group of equal texts, all columns as they were."""
    configure(docs.sparkSession)
    owners = text_owners(docs).select(F.col("text_sha256").alias("owner_sha256"), "keep_id")
    plain, restore = set_aside(docs, "doc_id", "text")
    rows = bare_digests(plain)
    same = (rows["text_sha256"] == owners["owner_sha256"]) & rows["doc_id"].eqNullSafe(owners["keep_id"])
    # Rows that share both text and doc_id are left with one of them.
    return restore(rows.join(owners, same, "left_semi").dropDuplicates(["text_sha256"]))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in `documents`, white space aside."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
