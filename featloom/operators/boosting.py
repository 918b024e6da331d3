"""Boosted trees for a binary label, several settings grown in the same passes.

MLlib's boosting starts several jobs for every level of every tree and of every
model.  Here the rows are binned once and stay in memory as blocks of one byte a
value, next to the score that each model gives them so far.  One pass per tree
level then counts the blocks for all models at once; the counts are summed and
the best splits chosen on the executors, so only the splits reach the driver.

The trees follow the rules of MLlib's ``GBTClassifier``: labels -1 and 1, log
loss, up to 32 bins a feature, splits by the variance of the gradients, the
first tree at full weight.  Bin edges come from all training rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featloom.session import cut_lineage

BINS = 32
# Rows counted in one go; their bins and gradients fit in a processor's cache.
BLOCK_ROWS = 20_000
# Distinct values a task keeps per feature; beyond them, as many even quantiles.
EDGE_VALUES = 4096
# Scores are made anew from all trees after this many rounds, which keeps lineage short.
RENEW_ROUNDS = 20
# Nodes whose gradients vary less than this are not split.
PURE = 2.0 ** -52


class TreeSetting(NamedTuple):
    """Depth of the trees and weight of every tree after the first."""
    depth: int
    rate: float


class Tree(NamedTuple):
    """Per level the feature (-1: not split) and cut of each node, and the leaf values.
    Rows above the cut go right; rows of a node that is not split go left."""
    levels: list
    values: np.ndarray


class Block(NamedTuple):
    """Rows as columns of bins, training rows first, with labels -1 and 1."""
    bins: np.ndarray
    labels: np.ndarray
    n_train: int
    scores: np.ndarray


class Boosted(NamedTuple):
    """The trees of each setting, and the first setting's log loss on the other rows by round."""
    models: list
    losses: list


def _leaves(levels: Sequence, columns: np.ndarray) -> np.ndarray:
    """The node below the given levels that each row reaches."""
    at = np.zeros(columns.shape[1], np.uint16)
    for features, cuts in levels:
        right = np.zeros(len(at), bool)
        for node, (feature, cut) in enumerate(zip(features, cuts)):
            if feature >= 0:
                right |= (at == node) & (columns[feature] > cut)
        at = 2 * at + right
    return at


def _add_trees(scores: np.ndarray, columns: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    for tree in trees:
        scores = scores + tree.values[_leaves(tree.levels, columns)]
    return scores


def _batches_of(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Arrow batches joined to at least ``rows`` rows, with their features as a matrix."""
    def joined(held):
        table = pa.Table.from_batches(held).combine_chunks()
        values = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table, values.reshape(table.num_rows, -1).T
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= rows:
            yield joined(held)
            held, n = [], 0
    if held:
        yield joined(held)


def _cuts(values: np.ndarray, counts: np.ndarray) -> list[float]:
    """Cuts halfway between neighbouring values so that bins hold about equally many rows."""
    values, at = np.unique(values, return_inverse=True)
    counts = np.bincount(at, counts)
    n_cuts = min(BINS, int(counts.sum())) - 1
    middles = (values[:-1] + values[1:]) / 2
    if len(middles) <= n_cuts:
        return middles.tolist()
    stride = counts.sum() / (n_cuts + 1)
    upto = np.cumsum(counts)
    around = upto[:-1] + upto[1:]
    cuts, start, target = [], 0, stride
    while len(cuts) < n_cuts:
        # the first value whose own rows would lead further away from the target
        i = start + int(np.searchsorted(around[start:], 2 * target, side="right"))
        if i >= len(middles):
            break
        cuts.append(float(middles[i]))
        start, target = i + 1, target + stride
    return cuts


def bin_edges(rows: DataFrame) -> tuple[list[np.ndarray], int]:
    """Cuts of each feature in the array column ``x``, from every row, and the number of rows."""
    def summarise(batches):
        for _, columns in _batches_of(batches, 1 << 18):
            for feature, column in enumerate(columns):
                column = np.sort(column)
                ends = np.flatnonzero(np.append(column[1:] != column[:-1], True))
                if len(ends) > EDGE_VALUES:
                    ends = np.arange(1, EDGE_VALUES + 1) * len(column) // EDGE_VALUES - 1
                yield pa.RecordBatch.from_pydict({
                    "feature": np.full(len(ends), feature, np.int32), "value": column[ends],
                    "n": np.diff(ends, prepend=-1).astype(np.int64)})

    def cut(group: pd.DataFrame) -> pd.DataFrame:
        cuts = _cuts(group["value"].to_numpy(), group["n"].to_numpy())
        return pd.DataFrame({"feature": [group["feature"].iloc[0]], "cuts": [cuts], "n": [group["n"].sum()]})

    found = rows.select("x").mapInArrow(summarise, "feature int, value double, n long") \
        .groupBy("feature").applyInPandas(cut, "feature int, cuts array<double>, n long").collect()
    return [np.array(r["cuts"], float) for r in sorted(found, key=lambda r: r["feature"])], found[0]["n"] if found else 0


def _blocks(rows: DataFrame, edges: list[np.ndarray], n_models: int, n_parts: int) -> RDD:
    def pack(batches):
        for table, columns in _batches_of(batches, BLOCK_ROWS):
            train = table["train"].to_numpy()
            order = np.argsort(~train, kind="stable")
            bins = np.stack([np.searchsorted(e, c[order]).astype(np.uint8) for e, c in zip(edges, columns)])
            labels = table["y"].to_numpy()[order].astype(np.int8)
            yield pa.RecordBatch.from_pydict({
                "bins": [bins.tobytes()], "labels": [labels.tobytes()], "n_train": [int(train.sum())]})

    def block(row):
        labels = np.frombuffer(row["labels"], np.int8) * 2.0 - 1.0
        bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(labels))
        return Block(bins, labels, row["n_train"], np.zeros((n_models, len(labels))))

    # Stored, since every later job would carry the plan of the input along.
    packed = cut_lineage(rows.mapInArrow(pack, "bins binary, labels binary, n_train long").repartition(n_parts))
    return packed.rdd.map(block)


def _with_trees(blocks: RDD, trees: Sequence[Sequence[Tree]]) -> RDD:
    """The blocks with these trees of each model added to their scores."""
    def add(block):
        return block._replace(scores=np.stack(
            [_add_trees(s, block.bins, own) for s, own in zip(block.scores, trees)]))
    return blocks.map(add)


def _variance(n, total, squares):
    n_ = np.maximum(n, 1)
    return (squares - total * total / n_) / n_


def _best_split(cells: np.ndarray, impurity: float | None) -> tuple:
    """Gain, feature and cut of the best split of a node, and count, sum and sum of
    squares on either side; ``cells`` holds those three by feature and bin."""
    left = np.cumsum(cells, axis=2)
    right = left[:, :, -1:] - left
    left, right = left[:, :, :-1], right[:, :, :-1]
    whole = left[:, 0, 0] + right[:, 0, 0]
    if impurity is None:
        impurity = _variance(*whole)
    n = left[0] + right[0]
    gain = impurity - left[0] / n * _variance(*left) - right[0] / n * _variance(*right)
    gain = np.where((left[0] > 0) & (right[0] > 0), gain, -np.inf)
    feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return float(gain[feature, cut]), int(feature), int(cut), left[:, feature, cut], right[:, feature, cut], whole


def _level_splits(blocks: RDD, levels: list, open_nodes: list[dict], first: bool,
                  measure: bool) -> tuple[dict, float]:
    """The best split of every open node of every model, by (model, node), from one pass
    over the rows; with ``measure``, also the first model's log loss on the other rows."""
    width = 1 + max((max(nodes) for nodes in open_nodes if nodes), default=0)

    def count(part):
        sums, loss = {}, np.zeros(2)
        for bins, labels, n_train, scores in part:
            if measure:
                margins = labels[n_train:] * scores[0, n_train:]
                loss += np.logaddexp(0, -2 * margins).sum(), len(margins)
            bins, labels = bins[:, :n_train], labels[:n_train]
            for model, nodes in enumerate(open_nodes):
                if not nodes:
                    continue
                with np.errstate(over="ignore"):
                    gradients = labels if first else 4 * labels / (1 + np.exp(2 * labels * scores[model, :n_train]))
                rank = np.full(1 << len(levels[model]), -1)
                rank[list(nodes)] = np.arange(len(nodes))
                place, own = rank[_leaves(levels[model], bins)], bins
                if (closed := place < 0).any():
                    place, gradients, own = place[~closed], gradients[~closed], bins[:, ~closed]
                if model not in sums:
                    sums[model] = np.zeros((3, len(bins), len(nodes), BINS))
                squares, place = gradients * gradients, place * BINS
                for feature, column in enumerate(own):
                    cells = place + column
                    for i, weights in enumerate((None, gradients, squares)):
                        sums[model][i, feature] += np.bincount(
                            cells, weights, len(nodes) * BINS).reshape(-1, BINS)
        for model, total in sums.items():
            for i, node in enumerate(open_nodes[model]):
                yield model * width + node, total[:, :, i]
        if measure:
            yield -1, loss

    def choose(item):
        key, total = item
        return key, total if key < 0 else _best_split(total, open_nodes[key // width][key % width])

    counted, n_parts = blocks.mapPartitions(count), blocks.getNumPartitions()
    if n_parts > 1:
        counted = counted.reduceByKey(np.add, min(sum(map(len, open_nodes)) + measure, n_parts))
    found = dict(counted.map(choose).collect())
    loss, n = found.pop(-1, (0.0, 0))
    return {(key // width, key % width): split for key, split in found.items()}, float(loss / n) if n else math.nan


def _grow(blocks: RDD, settings: Sequence[TreeSetting], first: bool, measure: bool,
          stop: Callable[[float], bool]) -> list[Tree] | None:
    """One more tree for every model, or None if ``stop`` says so of the loss before it."""
    levels = [[] for _ in settings]
    values = [np.zeros(1 << s.depth) for s in settings]
    open_nodes = [{0: None} for _ in settings]  # node: variance of its gradients
    for level in range(max(s.depth for s in settings)):
        if any(open_nodes):
            splits, loss = _level_splits(blocks, levels, open_nodes, first, measure and level == 0)
        if measure and level == 0 and stop(loss):
            return None
        for model, setting in enumerate(settings):
            if level >= setting.depth:
                continue
            features, cuts, below = np.full(1 << level, -1), np.zeros(1 << level, int), {}
            for node in open_nodes[model]:
                gain, feature, cut, *sides, whole = splits[model, node]
                reach = setting.depth - level
                if gain <= 0:
                    if level == 0:
                        values[model][0] = whole[1] / whole[0]
                    continue
                features[node], cuts[node] = feature, cut
                for child, side in enumerate(sides, 2 * node):
                    values[model][child << (reach - 1)] = side[1] / side[0]
                    if reach > 1 and abs(spread := _variance(*side)) >= PURE:
                        below[child] = float(spread)
            levels[model].append((features, cuts))
            open_nodes[model] = below
    weights = [1.0 if first else s.rate for s in settings]
    return [Tree(own, v * w) for own, v, w in zip(levels, values, weights)]


def fit_boosted_trees(table: DataFrame, settings: Sequence[TreeSetting], rounds: int, train: str | None = None,
                      stop: Callable[[list[float]], bool] | None = None) -> Boosted:
    """One model per setting, fitted to the rows where the boolean column ``train`` holds
    (by default all).

    With ``stop``, the first model's log loss on the other rows is taken after every
    round, and boosting ends once ``stop`` holds for the losses so far.
    """
    rows = table.select(vector_to_array("features").alias("x"), F.col("label").cast("int").alias("y"),
                        (F.col(train) if train else F.lit(True)).alias("train"))
    edges, n_train = bin_edges(rows.where("train"))
    # Blocks are dealt evenly, however few tasks the table was read by.
    n_parts = max(1, min(table.sparkSession.sparkContext.defaultParallelism, n_train // BLOCK_ROWS))
    base = _blocks(rows, edges, len(settings), n_parts).persist(StorageLevel.MEMORY_AND_DISK)
    models: list[list[Tree]] = [[] for _ in settings]
    losses: list[float] = []

    def ends(loss: float) -> bool:
        losses.append(loss)
        return len(models[0]) == rounds or stop(losses)

    scored = base
    for done in range(rounds + (stop is not None)):
        before = scored
        if done:
            renew = done % RENEW_ROUNDS == 0
            scored = _with_trees(base if renew else before, [own if renew else own[-1:] for own in models]) \
                .persist(StorageLevel.MEMORY_AND_DISK)
        trees = _grow(scored, settings, done == 0, stop is not None and done > 0, ends)
        if before is not base and before is not scored:
            before.unpersist()
        if trees is None:
            break
        for own, tree in zip(models, trees):
            own.append(tree)
    scored.unpersist()
    base.unpersist()

    def on_values(tree: Tree) -> Tree:
        return tree._replace(levels=[(features, np.array([edges[f][c] if f >= 0 else 0.0
                                                          for f, c in zip(features, cuts)]))
                                     for features, cuts in tree.levels])
    return Boosted([[on_values(tree) for tree in own] for own in models], losses)


def boosted_scores(table: DataFrame, models: Sequence[Sequence[Tree]]) -> DataFrame:
    """One row per row and model: label, model (its position) and score, P(class 1) to 12
    places, so that leaves whose values differ only by the order of summing stay tied."""
    def score(batches):
        for rows, columns in _batches_of(batches, 1):
            for model, trees in enumerate(models):
                margins = _add_trees(np.zeros(rows.num_rows), columns, trees)
                with np.errstate(over="ignore"):
                    yield pa.RecordBatch.from_pydict({
                        "label": rows["label"].combine_chunks(), "model": np.full(len(margins), model, np.int32),
                        "score": np.round(1 / (1 + np.exp(-2 * margins)), 12)})
    return table.select(F.col("label").cast("int"), vector_to_array("features").alias("x")) \
        .mapInArrow(score, "label int, model int, score double")
