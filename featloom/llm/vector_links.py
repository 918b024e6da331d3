"""Links between vectors of high cosine similarity by spherical-cap filters.

Filter directions form random product codes: after a random rotation a direction
is one of 128 code words for the first half of the coordinates joined with one
of 128 for the second half, 16,384 directions from 256 inner products.  A vector
passes every filter whose direction it meets at a cosine of 0.42 or more (less in
more than 64 dimensions, so that it passes as many); the
list of these is decoded from the two halves.  Sixteen rotations give about 64
filters a vector in 64 dimensions.  Vectors that share a filter are compared in
full, in double precision.  In 64 dimensions a pair at cosine 0.95 shares 34
filters on average, and none with a chance below 0.0001; closer pairs share more.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.components import connected_components
from featloom.llm.storage import stored
from featloom.session import configure

ROTATIONS, CODE_WORDS, CAP = 16, 128, 0.42
# Shorter vectors are filled up with zeros, which changes no cosine.
LEAST_SIZE = 64
# Members of one filter that a task compares at once; larger filters are dealt
# out as pairs of blocks.
BLOCK_ROWS = 2000
PAIRS_HELD = 1_000_000


@lru_cache(maxsize=8)
def _codes(size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each rotation the rotated code words of either half."""
    draw, half, codes = np.random.default_rng(size), size // 2, []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
        words = []
        for part in (turn[:, :half], turn[:, half:]):
            word = draw.standard_normal((part.shape[1], CODE_WORDS))
            words.append(part @ (word / np.linalg.norm(word, axis=0) * np.sqrt(part.shape[1] / size)))
        codes.append(tuple(words))
    return codes


def passed_filters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter that each row passes."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if unit.shape[1] < LEAST_SIZE:
        unit = np.pad(unit, ((0, 0), (0, LEAST_SIZE - unit.shape[1])))
    # Cosines with random directions shrink with the square root of the size.
    cap = CAP * np.sqrt(LEAST_SIZE / unit.shape[1])
    rows, filters = [], []
    for k, (first, second) in enumerate(_codes(unit.shape[1])):
        a, b = unit @ first, unit @ second
        row, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= cap)
        at, j = np.nonzero(a[row, i][:, None] + b[row] >= cap)
        rows.append(row[at])
        filters.append((k * CODE_WORDS + i[at]) * CODE_WORDS + j)
    return np.concatenate(rows), np.concatenate(filters)


def _filtered(vectors: DataFrame, kind: type, full: bool) -> DataFrame:
    """(dims, filter, node, vector) for each filter passed; vector is left out
    unless full."""

    def spread(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                nodes = part.column(0).to_numpy(zero_copy_only=False)
                raw = part.column(1).to_pylist()
                sizes = np.array([len(x) for x in raw])
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    values = np.frombuffer(b"".join(raw[i] for i in own), kind).reshape(len(own), -1)
                    row, passed = passed_filters(values.astype(np.float64))
                    columns = [pa.array(np.full(len(row), values.shape[1], np.int32)),
                               pa.array(passed.astype(np.int32)), pa.array(nodes[own][row])]
                    if full:
                        columns.append(pa.array([raw[i] for i in own], pa.binary()).take(pa.array(row)))
                    yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["dims", "filter", "node", "vector"]
    return vectors.select("node", "vector").mapInArrow(
        spread, "dims int, filter int, node long" + ", vector binary" * full)


def _linked_pairs(dealt: DataFrame, kind: type, cosine: float) -> DataFrame:
    """Pairs (a, b), a < b, that meet the cosine among rows of equal cell; rows
    arrive sorted by cell.  A pair may come more than once."""

    def compare(batches):
        held, pairs, count = [], [], 0
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            cells = np.stack([table.column(k).to_numpy() for k in range(3)], axis=1)
            cuts = np.flatnonzero(np.any(cells[1:] != cells[:-1], axis=1)) + 1
            done = int(cuts[-1]) if len(cuts) else 0
            for found in _inside(table.slice(0, done), cuts):
                pairs.append(found)
                count += len(found)
                if count > PAIRS_HELD:
                    yield _batch(pairs)
                    pairs, count = [], 0
            held = table.slice(done).to_batches()
        if held:
            rest = pa.Table.from_batches(held).combine_chunks()
            pairs += _inside(rest, np.array([len(rest)]))
        if pairs:
            yield _batch(pairs)

    def _inside(table, cuts):
        if not len(table):
            return
        nodes = table.column(3).to_numpy()
        raw = table.column(4).to_pylist()
        start = 0
        for end in cuts.tolist():
            if end - start > 1:
                values = np.frombuffer(b"".join(raw[start:end]), kind).reshape(end - start, -1).astype(np.float64)
                norms = np.sqrt((values * values).sum(axis=1))
                own = nodes[start:end]
                i, j = np.nonzero(np.triu(values @ values.T / norms / norms[:, None] >= cosine, 1))
                if len(i):
                    yield np.stack([np.minimum(own[i], own[j]), np.maximum(own[i], own[j])], axis=1)
            start = end

    def _batch(pairs):
        pairs = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of vectors (vec_id,
    embedding).

    n_links counts the other rows at the given cosine or more; component_id is
    the smallest vec_id that links reach.  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing.  Only vectors of equal
    length are compared.  Rows without a vec_id count as links of others and
    name no component.
    """
    configure(vectors.sparkSession)
    single = "array<float>" in vectors.select("embedding").dtypes[0][1]
    kind = np.float32 if single else np.float64

    def pack(batches):
        for batch in batches:
            packed = []
            for values in batch.column(1).to_pylist():
                vector = np.array([np.nan] if values is None else [np.nan if x is None else x for x in values], kind)
                usable = len(vector) and np.isfinite(vector).all() and vector.any()
                if usable:  # a power of two: the direction stays exact, and no square overflows or vanishes
                    vector = np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])
                packed.append(vector.tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else
                                                                               "array<double>"))
    rows = stored(rows.mapInArrow(pack, "vec_id long, vector binary").withColumn(
        "node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    # Equal vectors are one node, so copies never multiply the pairs.
    nodes = stored(rows.where("node is not null").groupBy("node", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "distinct-vectors")

    crowded = _filtered(nodes, kind, False).groupBy("dims", "filter").count().where(F.col("count") > BLOCK_ROWS)
    crowded = crowded.select("dims", "filter", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = _filtered(nodes, kind, True).join(crowded, ["dims", "filter"], "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1)))
    # A member of block b meets every block c in the cell of the two.
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    dealt = dealt.select("dims", "filter", cell.alias("cell"), "node", "vector") \
        .repartition("dims", "filter", "cell").sortWithinPartitions("dims", "filter", "cell")
    links = stored(_linked_pairs(dealt, kind, cosine).distinct(), "vector-links")

    components = connected_components(links)
    both = links.union(links.select("b", "a")).toDF("node", "other")
    linked = both.join(nodes.select(F.col("node").alias("other"), "copies"), "other") \
        .groupBy("node").agg(F.sum("copies").alias("linked"))
    named = nodes.select("node", "copies", "first_id").join(linked, "node", "left").join(components, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    alone = F.col("node").isNull()
    return rows.select("vec_id", "node").join(named, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of `embeddings` at a cosine of 0.95 or more."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
