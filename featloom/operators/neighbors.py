"""Exact nearest neighbours with a space-partitioning tree.

The tree halves the reference points along their widest coordinate, again and again,
until a leaf holds about a thousand.  It is laid out on a bounded sample, but every point
goes to a leaf and every node gets the exact box around its points.  A query first
searches its own leaf, which bounds its distance.  Then it walks down the tree, a
join with the table of boxes for each step, and keeps only nodes whose box is not
farther than that bound.  Only points in the leaves that are left are compared, so
the result is exact.  A leaf meets its queries in one task, all pairs at once, and
gives back only what is within the bound, so few rows move between tasks.

Equal points are one point, in the references as in the queries, so a point shared
by a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from featloom.session import cut_lineage

LEAF_POINTS = 1000
# Queries that meet a leaf in one task; more are dealt over several tasks.
GROUP_QUERIES = 20_000
# Distances held at a time.
PAIRS = 1_000_000
# Points that lay out the tree, and the most halvings it has.
SAMPLE_POINTS = 400_000
MAX_DEPTH = 15
# Halvings that one step of the walk passes.
STEP = 3


def _lay_out(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate and cut of every inner node; the children of node k are 2k (up to
    the cut) and 2k + 1.  A node of equal points sends everything to 2k."""
    axes, cuts = np.zeros(2**depth, np.int64), np.full(2**depth, np.inf)
    own = {1: points}
    for node in range(1, 2**depth):
        here = own.pop(node)
        if len(here) and (here.max(axis=0) > here.min(axis=0)).any():
            axis = int(np.argmax(np.where(here.max(axis=0) > here.min(axis=0), here.std(axis=0) + 1e-300, -1)))
            x = here[:, axis]
            cut = np.median(x)
            if cut >= x.max():
                cut = x[x < x.max()].max()
            axes[node], cuts[node] = axis, cut
        low = here[:, axes[node]] <= cuts[node]
        own[2 * node], own[2 * node + 1] = here[low], here[~low]
    return axes, cuts


def _coordinates(rows: pa.Table, cols: Sequence[str]) -> np.ndarray:
    return np.array([rows.column(c).to_numpy() for c in cols]).reshape(len(cols), -1)


def _least(queries: np.ndarray, refs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first closest reference of each query and its squared
    distance; a distance that is not a number is above all others."""
    d2 = np.zeros((queries.shape[1], refs.shape[1]))
    with np.errstate(invalid="ignore", over="ignore"):
        for x, r in zip(queries, refs):
            d2 += (x[:, None] - r) ** 2
    at = d2.argmin(axis=1)
    for k in np.flatnonzero(np.isnan(d2[np.arange(len(at)), at])):
        at[k] = np.argmax(d2[k] == np.fmin.reduce(d2[k]))
    return at, d2[np.arange(len(at)), at]


class NeighborTree:
    """The tree over reference rows: `points` (cols, leaf, best) with the least `best`
    row of each distinct point, and `boxes` (parent, node, low, high) of every level."""

    def __init__(self, refs: DataFrame, cols: Sequence[str], best: Column):
        self.cols = list(cols)
        points = cut_lineage(refs.groupBy(*cols).agg(F.min(best).alias("best")))
        n = points.count()
        self.depth = min(MAX_DEPTH, max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_POINTS)))))
        share = min(1.0, SAMPLE_POINTS / max(n, 1))
        sample = points if share == 1.0 else points.where(F.rand(seed=5) < share)
        self.axes, self.cuts = _lay_out(sample.select(*cols).toPandas().to_numpy(float).reshape(-1, len(self.cols)), self.depth)
        self.points = cut_lineage(points.withColumn("leaf", self.leaf()).withColumn(
            "place", F.row_number().over(Window.partitionBy("leaf").orderBy("best"))))
        sides = [F.min(c).alias(f"low_{c}") for c in cols] + [
            F.max(F.when(~F.isnan(c), F.col(c))).alias(f"high_{c}") for c in cols]
        self.levels = [*range(STEP, self.depth, STEP), self.depth] if self.depth else []
        leaves = cut_lineage(self.points.groupBy("leaf").agg(*sides))
        self.boxes = []
        for before, level in zip([0, *self.levels], self.levels):
            node = F.shiftright("leaf", self.depth - level)
            self.boxes.append(leaves.groupBy(node.alias("node")).agg(
                *[F.min(f"low_{c}").alias(f"low_{c}") for c in cols], *[F.max(f"high_{c}").alias(f"high_{c}") for c in cols]
            ).withColumn("parent", F.shiftright("node", level - before)))

    def leaf(self) -> Column:
        """The leaf that the coordinates of a row fall into."""
        axes, cuts, depth = self.axes, self.cuts, self.depth

        @F.pandas_udf("int")
        def find(x: pd.DataFrame) -> pd.Series:
            values, node = x.to_numpy(float), np.ones(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + (values[np.arange(len(x)), axes[node]] > cuts[node])
            return pd.Series(node.astype(np.int32))

        return find(F.struct(*self.cols))

    def near_leaves(self, queries: DataFrame) -> DataFrame:
        """queries (cols, bound) with each `node`, a leaf, whose box is within the
        squared distance bound."""
        ways = queries.withColumn("node", F.lit(1))
        for boxes in self.boxes:
            apart = sum((F.greatest(F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"), F.lit(0.0)) ** 2
                         for c in self.cols), F.lit(0.0))
            # The box table has at most 2 ** MAX_DEPTH rows.
            ways = ways.withColumnRenamed("node", "parent").join(F.broadcast(boxes), "parent").where(
                apart <= F.col("bound")).select(*queries.columns, "node")
        return ways

    def closest(self, queries: DataFrame) -> DataFrame:
        """(cols, leaf, found) for queries (cols, leaf) in their leaf; found is (d2, best).
        If queries have a `bound`, only what is within it."""
        cols, found = self.cols, StructType([StructField("d2", DoubleType()), self.points.schema["best"]])
        schema = StructType([*[StructField(c, DoubleType()) for c in cols], StructField("leaf", IntegerType()),
                             StructField("found", found)])

        def compare(queries: pa.Table, refs: pa.Table) -> pa.Table:
            refs = refs.sort_by("place")
            x, r = _coordinates(queries, cols), _coordinates(refs, cols)
            step = max(1, PAIRS // max(len(refs), 1))
            parts = [_least(x[:, k:k + step], r) for k in range(0, len(queries) if len(refs) else 0, step)]
            at, d2 = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))
            best = refs.column("best").take(pa.array(at)).combine_chunks()
            out = queries.select([*cols, "leaf"]).slice(0, len(at)).append_column(
                "found", pa.StructArray.from_arrays([pa.array(d2), best], ["d2", "best"]))
            if "bound" in queries.column_names and len(at):
                bound = queries.column("bound").to_numpy()
                out = out.filter(pa.array((d2 <= bound) | np.isnan(bound)))
            return out

        queries = cut_lineage(queries)
        # One row a leaf.
        slices = F.broadcast(queries.groupBy("leaf").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("slices")))
        dealt = queries.join(slices, "leaf").withColumn("slice", F.pmod(F.hash(*cols), "slices")).drop("slices")
        refs = self.points.join(slices, "leaf").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")
        return dealt.groupBy("leaf", "slice").cogroup(refs.groupBy("leaf", "slice")).applyInArrow(compare, schema)


def nearest(queries: DataFrame, refs: DataFrame, id_col: str, cols: Sequence[str],
            payload: Sequence[str] = ()) -> DataFrame:
    """For each query row: the reference row at least Euclidean distance over
    ``cols`` (ties by smaller id).  Returns (id, neighbor_id, payload.., distance),
    with nulls if there are no references.  Coordinates must not be null."""
    number = [F.col(c).cast("double").alias(c) for c in cols]
    refs = refs.select(F.col(id_col), *payload, *number)
    queries = queries.select(F.col(id_col), *number)
    tree = NeighborTree(refs, cols, F.struct(F.col(id_col).alias("neighbor_id"), *payload))
    points = queries.select(*cols).distinct().withColumn("leaf", tree.leaf())
    first = cut_lineage(tree.closest(points).withColumn("bound", F.col("found.d2")))
    others = tree.near_leaves(first.select(*cols, "leaf", "bound")).where("node <> leaf").select(
        *cols, "bound", F.col("node").alias("leaf"))
    found = first.select(*cols, "found").union(tree.closest(others).select(*cols, "found")).groupBy(*cols).agg(F.min("found").alias("found"))
    return queries.join(found, list(cols), "left").select(
        id_col, "found.best.neighbor_id", *[F.col(f"found.best.{p}").alias(p) for p in payload], F.sqrt("found.d2").alias("distance"))
