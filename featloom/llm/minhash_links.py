"""Near-duplicate documents by one-permutation MinHash.

Every text becomes the set of its distinct word shingles.  One hash permutation
is cut into 256 bins and the smallest hash of each bin is kept; an empty bin
borrows from the first filled bin in an order of its own (optimal
densification), so short texts also get a full signature.  Bands of bins put
similar texts into shared buckets.  A bucket offers only the edges between its
members and a hub, so a bucket of n texts costs n pairs, never n squared.
Candidate pairs are confirmed on the full shingle sets.

A star may miss a link between two texts that both differ from the hub.  Buckets
that still hold several components are therefore settled exactly: their members
of different components are compared inside the tasks, in blocks, and only links
that join two components come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.components import connected_components
from featloom.llm.storage import stored
from featloom.llm.words import mix, shingle_sets
from featloom.session import configure, cut_lineage

BINS = 256
_BIN_SHIFT = np.uint64(56)
_BORROW_ORDER = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
# Bands of 5 bins, 26 of them: a pair at similarity 0.8 or more misses all with
# a chance below 4e-5, one at 0.85 below 3e-7.
BANDS, BAND_ROWS = 26, 5
SLICE_ROWS = 1000
# Shingles in a block of a bucket's members: 4 MB of hashes.
BLOCK_SHINGLES = 500_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 256 bin minima, 16 bits each, of a sorted array of distinct hashes."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    firsts = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    out, filled = np.zeros(BINS, np.uint16), np.zeros(BINS, bool)
    out[bins[firsts]] = (shingles[firsts] >> np.uint64(20)).astype(np.uint16)
    filled[bins[firsts]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW_ORDER[empty]
        out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return out


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole shingle set."""
    with np.errstate(over="ignore"):
        total = np.sum(mix(shingles + np.uint64(7)), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def shingle_sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) of each row; the last two are
    null for a text without words."""

    def sketch(batches):
        for batch in _slices(batches):
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key long, signature binary")


def _buckets(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """(set_key, bucket) for each band of adjacent bins of each signature."""
    chosen = np.arange(bands * rows).reshape(bands, rows)
    weights = np.random.default_rng(3).integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def spread(batches):
        for batch in _slices(batches):
            slots = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BINS)
            with np.errstate(over="ignore"):
                sums = np.repeat(np.arange(bands, dtype=np.uint64)[None] << np.uint64(40), len(slots), axis=0)
                for k in range(rows):
                    sums += mix(slots[:, chosen[:, k]].astype(np.uint64) + np.uint64(1)) * weights[k]
            keys = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(mix(sums).view(np.int64).ravel())], ["set_key", "bucket"])

    return signatures.select("set_key", "signature").mapInArrow(spread, "set_key long, bucket long")


def _shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of buckets with several members, each with the bucket's hub: the
    member with the smallest key."""
    hubs = buckets.groupBy("bucket").agg(F.count("*").alias("members"), F.min("set_key").alias("hub"))
    return buckets.join(hubs.where("members > 1").select("bucket", F.array("hub").alias("hubs")), "bucket")


def _star_pairs(shared: DataFrame) -> DataFrame:
    pairs = shared.select(F.explode("hubs").alias("hub"), "set_key").where("hub <> set_key")
    return pairs.select(F.least("hub", "set_key").alias("a"), F.greatest("hub", "set_key").alias("b")).distinct()


def _open_members(shared: DataFrame, components: DataFrame) -> DataFrame:
    """(bucket, set_key, component) of the buckets that hold several components.
    Of buckets with the same members one is enough."""
    members = shared.select("set_key", "bucket").join(components, "set_key")
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).alias("print"))
    chosen = buckets.where("low < high").groupBy("members", "print").agg(F.min("bucket").alias("bucket"))
    return members.join(chosen, "bucket", "left_semi").select("bucket", "set_key", "component")


def _dealt(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(bucket, cell, set_key, component, shingles): every two members of
    different components meet in a cell of about two blocks.

    The largest component of a bucket is dealt into blocks of its own, which meet
    only the blocks of the others, so a family that is linked already costs one
    copy of its sets for each block of strangers.
    """
    sized = members.join(sets.select("set_key", (F.octet_length("shingles") / 8).alias("size")), "set_key")
    largest = sized.groupBy("bucket", "component").agg(F.sum("size").alias("size")).groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("size"))
    largest = largest.select(
        "bucket", F.col("top.component").alias("largest"), F.ceil(F.col("top.size") / BLOCK_SHINGLES).alias("inner"),
        F.ceil((F.col("size") - F.col("top.size")) / BLOCK_SHINGLES).alias("outer"))
    own = "pmod(xxhash64(set_key), if(component = largest, inner, outer))"
    cells = """if(component = largest,
        transform(sequence(0, outer - 1), o -> o * inner + own),
        concat(transform(sequence(0, inner - 1), i -> own * inner + i),
               transform(filter(sequence(0, outer - 1), o -> o <> own),
                         o -> outer * inner + least(o, own) * outer + greatest(o, own))))"""
    placed = members.join(largest, "bucket").withColumn("own", F.expr(own)).select(
        "bucket", F.explode(F.expr(cells)).alias("cell"), "set_key", "component")
    return placed.join(sets, "set_key").select("bucket", "cell", "set_key", "component", "shingles")


def joining_links(sets: list[np.ndarray], components: np.ndarray, share: int) -> list[tuple[int, int]]:
    """Pairs of positions that are similar enough and join two components; with
    them, all sets that links connect are connected.

    Each set outside the largest component is compared with all others at once,
    unless links have joined it to that component: what it could still meet
    there are sets that are compared themselves.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, ids = np.unique(np.concatenate(sets), return_inverse=True)
    labels, counts = np.unique(components, return_inverse=True, return_counts=True)[1:]
    largest = np.flatnonzero(labels == counts.argmax())[0]
    links, marked = [], np.zeros(len(names), np.int32)
    for i in np.flatnonzero(labels != labels[largest]):
        if labels[i] == labels[largest]:
            continue
        own = ids[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        both = np.add.reduceat(marked[ids], starts)
        marked[own] = 0
        near = np.flatnonzero((100 * both >= share * (sizes + sizes[i] - both)) & (labels != labels[i]))
        for j in near[np.unique(labels[near], return_index=True)[1]]:
            links.append((i, j))
            labels[labels == labels[j]] = labels[i]
    return links


def _settled(members: DataFrame, texts: DataFrame, width: int, share: int) -> DataFrame:
    """Links (a, b) that join the components of open buckets.  Members are
    compared inside the tasks, so no pair without a link becomes a row."""

    def pack(batches):
        for batch in _slices(batches):
            packed = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["set_key", "shingles"])

    def settle(cell: pa.Table) -> pa.Table:
        keys, components = (cell.column(k).to_numpy() for k in ("set_key", "component"))
        sets = [np.frombuffer(s, np.uint64) for s in cell.column("shingles").to_pylist()]
        found = np.array(joining_links(sets, components, share), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[found[:, 0]], "b": keys[found[:, 1]]})

    wanted = members.select("set_key").distinct()
    sets = stored(texts.join(wanted, "set_key", "left_semi").select("set_key", "text").mapInArrow(
        pack, "set_key long, shingles binary"), "shingle-sets")
    # A fixed number of tasks: the work grows faster than the bytes by which they would be merged.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _dealt(members, sets).repartition(tasks, "bucket", "cell").groupBy("bucket", "cell").applyInArrow(
        settle, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, share: int) -> DataFrame:
    """The pairs (a, b) whose full sets meet 100 * intersection >= share * union."""

    def confirm(batches):
        hub_key, hub = None, None
        for batch in _slices(batches):
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i, other in enumerate(shingle_sets(batch.column(3), width)):
                if a[i] != hub_key:
                    hub_key, hub = a[i], next(shingle_sets(batch.column(2).slice(i, 1), width))
                if 100 * min(len(hub), len(other)) < share * max(len(hub), len(other)):
                    continue
                both = len(np.intersect1d(hub, other, assume_unique=True))
                if 100 * both >= share * (len(hub) + len(other) - both):
                    linked.append(i)
            yield pa.RecordBatch.from_arrays([pa.array([a[i] for i in linked], pa.int64()),
                                              pa.array([b[i] for i in linked], pa.int64())], ["a", "b"])

    left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        confirm, "a long, b long")


def link_near_duplicates(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of docs.

    docs needs doc_id and text; other columns are ignored.  Texts whose shingle
    sets have a Jaccard similarity of share percent or more are linked, and
    component_id is the smallest doc_id that links reach.  A null or blank text
    has an empty set and stays alone.  Rows may repeat and share a doc_id; a
    null doc_id is null in the result and never names a component unless all
    its members are null.
    """
    configure(docs.sparkSession)
    sketches = stored(shingle_sketches(docs, width), "sketches")
    sets = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.first("signature").alias("signature"), F.min("doc_id").alias("doc_id"))
    shared = stored(_shared_buckets(_buckets(sets, BANDS, BAND_ROWS)), "buckets")

    # One text for each set that shares a bucket; only these are compared.
    wanted = stored(sets.join(shared.select("set_key").distinct(), "set_key", "left_semi"), "candidates")
    texts = stored(_texts_of(wanted, docs, width), "candidate-texts")

    links = cut_lineage(_confirmed(_star_pairs(shared), texts, width, share))
    components = connected_components(links)
    named = wanted.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    members = stored(_open_members(shared, named.select("set_key", "component")), "open-buckets")
    found = cut_lineage(_settled(members, texts, width, share))
    components = connected_components(links.union(found))

    rows = sketches.select("doc_id", "n_shingles", "set_key")
    joined = sets.select("set_key", F.col("doc_id").alias("first_id")).join(
        components.withColumnRenamed("node", "set_key"), "set_key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_key"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("set_key", "component_id")
    out = rows.join(named, "set_key", "left")
    alone = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", alone.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the
    smallest doc_id.  Columns are unchanged; rows that share a doc_id stay or go
    together."""
    kept = link_near_duplicates(docs, width, share).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")


def _texts_of(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(set_key, text) with one text of each wanted set.  Rows are found by
    doc_id; their keys are computed again, as rows may share a doc_id."""

    def keyed(batches):
        for batch in _slices(batches):
            keys = [_set_key(s) if len(s) else None for s in shingle_sets(batch.column(0), width)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column(0)], ["set_key", "text"])

    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
    return found.mapInArrow(keyed, "set_key long, text string").join(wanted, "set_key", "left_semi") \
        .dropDuplicates(["set_key"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents` on 3-word shingles at similarity 0.85."""
    return link_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, share=85)
