"""Scores of texts under a Brown class-based bigram model.

P(word | word before) = P(class | class before) * P(word | class).  The 8,192
most frequent words have a class each by themselves; all others, also those
never seen, share the class of their first three bytes.  Exchange clustering
assigns the classes: each pass counts, over all training texts, the classes next
to every word, and half of the words move to the class under which their
occurrences are likeliest.

Word counts are exact and cover all training texts.  Frequent words, at most a
million by their definition, are looked up in memory; the counts of rare words
come from a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.llm.storage import stored
from featloom.llm.words import _LOWER, text_bytes, word_hashes, word_spans
from featloom.session import configure

CLASSES = 32
SINGLE_WORDS, BEGINNINGS = 8192, 4096
# A word with one token in so many is frequent; there can't be more of them.
FREQUENT = 2**20
PASSES = 10
SLICE_ROWS = 1000
END = SINGLE_WORDS + BEGINNINGS
UNITS = END + 1


def _beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The unit of each word by its first three bytes, lower case."""
    code = np.zeros(len(starts), np.int64)
    for k in range(3):
        at = np.minimum(starts + k, ends - 1)
        code = code * 257 + np.where(starts + k < ends, _LOWER[data[at]].astype(np.int64) + 1, 0)
    return SINGLE_WORDS + code * 40503 % 65521 % BEGINNINGS


def _slices(batches):
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, unit, n): exact counts of the words of all texts, by hash."""

    def count(batches):
        for batch in batches:  # a whole batch at once leaves fewer rows to add up
            data, offsets = text_bytes(batch.column(0))
            starts, ends, _ = word_spans(data, offsets)
            words, first, counts = np.unique(word_hashes(data, starts, ends), return_index=True, return_counts=True)
            units = _beginnings(data, starts[first], ends[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(units.astype(np.int32)), pa.array(counts)], ["word", "unit", "n"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, unit int, n long")
    return parts.groupBy("word").agg(F.min("unit").alias("unit"), F.sum("n").alias("n"))


def _find(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return at, keys[at] == words


def _unit_texts(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray], single: np.ndarray) -> DataFrame:
    """Each text as units, with what frequent words add to its sums, and its
    rare words.  `row` tells rows apart, as they may share a doc_id."""
    keys, counts = frequent
    order = np.argsort(single)
    names = ["row", "doc_id", "held_out", "units", "log_sum", "known", "rare"]

    def read(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in _slices(batches):
            data, offsets = text_bytes(batch.column(2))
            starts, ends, firsts = word_spans(data, offsets)
            words = word_hashes(data, starts, ends).view(np.int64)
            units = _beginnings(data, starts, ends)
            at, own = _find(single[order], words)
            units[own] = order[at[own]]
            at, often = _find(keys, words)
            logs = np.zeros(len(words) + 1)
            logs[1:][often] = np.log10(counts[at[often]] + 1.0)
            logs, known = np.cumsum(logs), np.concatenate(([0], np.cumsum(often)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(batch))), batch.column(0), batch.column(1),
                 pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(units.astype(np.int32))),
                 pa.array(np.diff(logs[firsts])), pa.array(np.diff(known[firsts])),
                 pa.ListArray.from_arrays(pa.array((np.arange(len(words) + 1) - known)[firsts], pa.int32()),
                                          pa.array(words[~often]))], names)
            row += len(batch)

    return docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string")).mapInArrow(
        read, "row long, doc_id long, held_out boolean, units array<int>, log_sum double, known long, rare array<long>")


def _with_ends(units: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All units end to end, each text followed by END, and the ends' places."""
    bounds = units.offsets.to_numpy().astype(np.int64)
    flat = np.insert(units.values.to_numpy()[bounds[0]:bounds[-1]], bounds[1:] - bounds[0], END)
    return flat, bounds[1:] - bounds[0] + np.arange(len(units))


def neighbour_counts(texts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """counts[side, unit, class]: how often a class stands before (0) or after
    (1) each unit.  Its size is fixed, whatever the corpus."""
    width = CLASSES + 1

    def count(batches):
        total = np.zeros(2 * UNITS * width, np.int64)
        for batch in _slices(batches):
            flat, _ = _with_ends(batch.column(0))
            flat = flat.astype(np.int64)
            own = classes[flat]
            before = np.concatenate(([classes[END]], own[:-1]))
            after = np.concatenate((own[1:], [classes[END]]))
            after[flat == END] = classes[END]  # the next text is none of its business
            total += np.bincount(flat * width + before, minlength=len(total))
            total += np.bincount((flat + UNITS) * width + after, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = texts.where("not held_out").select("units").mapInArrow(count, "cell long, n long") \
        .groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 * UNITS * width)
    out[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return out.reshape(2, UNITS, width)


def _transitions(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """P(class | class before), smoothed by the classes' own shares."""
    pairs = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(pairs.T, classes, counts[0])
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    return (pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1)


def exchange_classes(texts: DataFrame) -> np.ndarray:
    """The class of each unit; END keeps a class of its own."""
    classes = np.random.default_rng(1).integers(0, CLASSES, UNITS)
    classes[END] = CLASSES
    for turn in range(PASSES):
        counts = neighbour_counts(texts, classes)
        size = counts[0].sum(axis=1)
        steps = np.log(_transitions(counts, classes))
        mass = np.bincount(classes, size, CLASSES + 1) + 1
        # The log-likelihood of a unit's occurrences in each class.
        fit = counts[0] @ steps + counts[1] @ steps.T - size[:, None] * np.log(mass)
        best = fit[:, :CLASSES].argmax(axis=1)
        movable = (np.arange(UNITS) % 2 == turn % 2) & (np.arange(UNITS) != END) & (size > 0)
        moved = size[movable & (best != classes)].sum()
        classes = np.where(movable, best, classes)
        if turn > 2 and moved < 0.001 * size.sum():
            break
    return classes


def score_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of
    each row of docs (doc_id, text, held_out); rows held out are not learned from.

    Scores are log10 probabilities of the whole text and its end.  base_score is
    that of a unigram model with one added to each count.  A null or blank text
    is only an end.  Words never seen count as one more word.
    """
    configure(docs.sparkSession)
    training = docs.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    texts_read = training.count()
    total, types = counts.agg(F.sum("n"), F.count("*")).first()
    total, types = (total or 0) + texts_read, types + (texts_read > 0)
    single = counts.orderBy(F.desc("n"), "word").limit(SINGLE_WORDS).toArrow()
    often = counts.where(F.col("n") * FREQUENT >= total).orderBy("word").select("word", "n").toArrow()
    single_words, single_counts = single["word"].to_numpy(), single["n"].to_numpy().astype(float)
    frequent = (often["word"].to_numpy(), often["n"].to_numpy())
    texts = stored(_unit_texts(docs, frequent, single_words), "unit-texts")

    classes = exchange_classes(texts)
    neighbours = neighbour_counts(texts, classes)
    steps = np.log10(_transitions(neighbours, classes))
    # Words outside the single ones count once more than seen, and one unseen word is added.
    others = counts.groupBy("unit").count().toArrow()
    other_types = np.bincount(others["unit"].to_numpy(), others["count"].to_numpy(), UNITS)
    inner = single["unit"].to_numpy()
    other_types -= np.bincount(inner, minlength=UNITS)
    mass = np.log10(np.bincount(classes, neighbours[0].sum(axis=1) + other_types, CLASSES + 1) + 1)
    mass[CLASSES] = 0.0
    # A single word weighs its own count, where log_sum holds one more.
    fix = np.zeros(UNITS)
    fix[:len(single_counts)] = np.log10(single_counts / (single_counts + 1))

    def score(batches):
        for batch in _slices(batches):
            flat, ends = _with_ends(batch.column(1))
            own = classes[flat]
            before = np.concatenate(([CLASSES], own[:-1]))
            sums = np.cumsum(steps[before, own] - mass[own] + fix[flat])[ends]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends, prepend=-1)), pa.array(np.diff(sums, prepend=0.0))],
                ["row", "n_tokens", "path"])

    paths = texts.select("row", "units").mapInArrow(score, "row long, n_tokens long, path double")
    rare = texts.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("n") * FREQUENT < total).select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"), F.count("*").alias("rare_known"))
    sums = texts.drop("units", "rare").join(paths, "row").join(rare, "row", "left")
    logs = F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0))
    end = float(np.log10(texts_read + 1))
    return sums.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts_read > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs + end - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"),
        (logs + F.col("path")).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of `documents`; a seventh of them is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.withColumn("held_out", out))
