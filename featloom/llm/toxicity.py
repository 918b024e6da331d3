"""Toxicity of whole texts by a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target, negation, reporting verb, quote or
other.  Small transducers read the symbols of a clause: one finds insults and
threats, the others remember a target, a negation nearby and reported speech.
Composed, they give every match with its context, so "you are an idiot" weighs
more than "he said that nobody is an idiot".  A logistic model turns the matches
of a text into a score.  Its weights start from the grammar's own and are
learned from labelled rows, and so are further beginnings of insulting words,
which cover other languages and inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from featloom.llm.storage import set_aside
from featloom.session import configure, cut_lineage

# Beginnings of words, by meaning: English, German, French and Spanish.
INSULTS = ["idiot", "moron", "stupid", "pathetic", "worthless", "disgusting", "scum", "loser", "imbecile", "bastard",
           "vermin", "arschloch", "dummkopf", "abschaum", "widerlich", "versager", "connard", "abruti", "minable",
           "ordure", "imbécile", "estúpid", "imbécil", "escoria", "asqueros", "gilipollas"]
THREATS = ["kill", "murder", "hurt", "destroy", "strangle", "umbringen", "töten", "tuer", "frapper", "matar", "golpear"]
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "dich", "ihr", "euch", "tu", "te", "toi",
           "vous", "tú", "ti", "usted", "ustedes"}
NEGATIONS = {"not", "never", "no", "nobody", "isn't", "aren't", "nicht", "kein", "keine", "nie", "pas", "jamais",
             "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "claimed", "quoted", "reported", "called", "sagte", "schrieb", "behauptete", "dit",
           "écrit", "déclaré", "dijo", "escribió"}

# Labelled rows to learn from at most: those whose doc_id hashes lowest.
TRAINING_ROWS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
# A learned beginning occurs in this share of the toxic rows, so many times the share
# of the clean ones,
# with this many different words a row on average if toxic rows are scarce.
STEM_SHARE, STEM_ROWS, STEM_ODDS, STEM_WORDS = 0.02, 3, 5.0, 2
SCARCE_ROWS = 10
SLICE_ROWS = 1000
SYMBOLS = "ITPNRQO"
_CLAUSE = re.compile(r"[.!?;:\n\r|]+")
_WORD = re.compile(r"[\"“”«»]|[^\W_]+(?:'[^\W_]+)*")


@dataclass(frozen=True)
class Transducer:
    """steps[state, symbol] = (next state, marks); the first state is 0."""

    steps: dict

    def compose(self, other: Transducer) -> Transducer:
        """Both machines reading the same symbols; marks are joined."""
        numbers, steps, waiting = {(0, 0): 0}, {}, [(0, 0)]
        while waiting:
            a, b = pair = waiting.pop()
            for symbol in SYMBOLS:
                (next_a, marks_a), (next_b, marks_b) = self.steps[a, symbol], other.steps[b, symbol]
                if (next_a, next_b) not in numbers:
                    numbers[next_a, next_b] = len(numbers)
                    waiting.append((next_a, next_b))
                steps[numbers[pair], symbol] = (numbers[next_a, next_b], marks_a | marks_b)
        return Transducer(steps)

    def read(self, symbols: str) -> list[frozenset]:
        state, out = 0, []
        for symbol in symbols:
            state, marks = self.steps[state, symbol]
            out.append(marks)
        return out


def _memory(symbol: str, mark: str, words: int) -> Transducer:
    """Marks the given number of words that follow a symbol."""
    steps = {}
    for state in range(words + 1):
        for s in SYMBOLS:
            steps[state, s] = (words if s == symbol else max(state - 1, 0), frozenset([mark] if state else []))
    return Transducer(steps)


def _quoted() -> Transducer:
    steps = {}
    for s in SYMBOLS:
        steps[0, s] = (int(s == "Q"), frozenset())
        steps[1, s] = (int(s != "Q"), frozenset(["reported"]))
    return Transducer(steps)


def _matches() -> Transducer:
    marks = {"I": frozenset(["insult"]), "T": frozenset(["threat"])}
    return Transducer({(0, s): (0, marks.get(s, frozenset())) for s in SYMBOLS})


GRAMMAR = _matches().compose(_memory("P", "targeted", 6)).compose(_memory("N", "negated", 3)) \
    .compose(_memory("R", "reported", 12)).compose(_quoted())
# Read backwards, for targets that follow: "I will hurt you".
AHEAD = _memory("P", "targeted", 6)
FEATURES = ["insult", "threat", "targeted", "negated", "reported"]
# Log-odds without a match, then for each feature; a threat counts with a target only.
PRIOR = np.array([-4.0, 2.0, 1.5, 0.5, -1.0, -1.0])
# The weight of a match whose beginning was not learned.  A learned one weighs
# the square of its log-odds above 1, so chance finds hardly count.
INSULT_WEIGHT = 9.0
PRIOR_STRENGTH = 0.5


def _finder(stems: list[str]) -> re.Pattern:
    return re.compile(r"(?<![^\W_])(?:" + "|".join(map(re.escape, sorted(stems, key=len, reverse=True))) + ")")


def clause_matches(text: str, insults: re.Pattern, threats: re.Pattern, weights: dict[str, float]) -> np.ndarray:
    """For each feature the summed weight of its matches in a lower-case text."""
    counts = np.zeros(len(FEATURES))
    found = [m.start() for m in insults.finditer(text)] + [m.start() for m in threats.finditer(text)]
    if not found:
        return counts
    start = 0
    places = iter(sorted(found))
    place = next(places)
    for end in [*(m.start() for m in _CLAUSE.finditer(text)), len(text)]:
        if place is not None and place < end:
            while place is not None and place < end:
                place = next(places, None)
            words = _WORD.findall(text[start:end])
            symbols = "".join(_symbol(w, insults, threats) for w in words)
            for word, behind, ahead in zip(words, GRAMMAR.read(symbols), AHEAD.read(symbols[::-1])[::-1]):
                marks = behind | ahead
                if "insult" in marks:
                    weight = weights[insults.match(word).group()]
                    counts += [weight * (f in marks) for f in FEATURES]
                elif "threat" in marks and "targeted" in marks:
                    counts += [INSULT_WEIGHT * (f in marks) for f in FEATURES]
        start = end
    return counts


def _symbol(word: str, insults: re.Pattern, threats: re.Pattern) -> str:
    if insults.match(word):
        return "I"
    if threats.match(word):
        return "T"
    if word in TARGETS:
        return "P"
    if word in NEGATIONS:
        return "N"
    if word in REPORTS:
        return "R"
    return "Q" if word in '"“”«»' else "O"


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted beginnings of insulting words, and log-odds: the base, then FEATURES."""

    insults: dict[str, float]
    weights: tuple[float, ...]


def _features(docs: DataFrame, insults: dict[str, float], column: str) -> DataFrame:
    """docs with an array of feature weights added."""

    def match(batches):
        insult, threat = _finder(list(insults)), _finder(THREATS)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = [clause_matches((t or "").lower(), insult, threat, insults) for t in part.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(pa.float64()))], schema.names)

    docs = docs.drop(column)
    at = [c.lower() for c in docs.columns].index("text")
    schema = StructType([*docs.schema.fields, StructField(column, ArrayType(DoubleType()))])
    return docs.mapInArrow(match, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labels (doc_id, toxic 0 or 1).

    At most `rows` labelled rows are used, those whose doc_id hashes lowest;
    null labels are ignored.  Without any toxic or clean row the model keeps the
    grammar's own weights.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("_toxic"))
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Bounded by `rows`: two integers each.
    sample = cut_lineage(texts.join(F.broadcast(known), "doc_id").select("text", "_toxic"))

    def count(batches):
        seen, forms = {0: Counter(), 1: Counter()}, Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = set(_WORD.findall((text or "").lower()))
                stems = [w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n]
                seen[toxic].update(set(stems))
                if toxic:
                    forms.update(stems)
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()),
                                          pa.array([seen[0][s] for s in stems], pa.int64()),
                                          pa.array([forms[s] for s in stems], pa.int64())],
                                         ["stem", "bad", "good", "forms"])

    totals = dict(sample.groupBy("_toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel(dict.fromkeys(INSULTS, INSULT_WEIGHT), tuple(PRIOR))
    stems = sample.mapInArrow(count, "stem string, bad long, good long, forms long").groupBy("stem").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum("forms").alias("forms"))
    odds = (F.col("bad") + 0.1) / (bad + 0.2) / ((F.col("good") + 0.1) / (good + 0.2))
    # At most 1 / STEM_SHARE beginnings for each matching word of a row.
    learned = stems.where((F.col("bad") >= max(STEM_ROWS, STEM_SHARE * bad)) & (odds >= STEM_ODDS) &
                          ((F.col("bad") >= SCARCE_ROWS) | (F.col("forms") >= STEM_WORDS * F.col("bad")))) \
        .select("stem", "bad", F.pow(F.log(odds) - 1, 2).alias("weight")).collect()
    insults = _telling({r.stem: (r.bad, r.weight) for r in learned})
    table = _features(sample, insults, "_matches").select("_toxic", "_matches").collect()
    counts = np.log1p(np.array([r._matches for r in table]))
    return ToxicityModel(insults, tuple(_fit(counts, np.array([r._toxic for r in table]))))


def _telling(learned: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of beginnings, without those that say no more than another: a
    shorter one that occurs as often, or a longer one in nearly the same rows."""
    kept: dict[str, float] = {}
    for stem, (rows, weight) in sorted(learned.items(), key=lambda x: (len(x[0]), x[0])):
        longer = (x for x in learned if len(x) == len(stem) + 1 and x.startswith(stem))
        above = max((w for x, w in kept.items() if stem.startswith(x)), default=0.0)
        if weight >= above + 0.5 and all(learned[x][0] < 0.9 * rows for x in longer):
            kept[stem] = weight
    own = {x: INSULT_WEIGHT for x in INSULTS if not any(x.startswith(y) for y in kept)}
    return own | kept


def _fit(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards PRIOR."""
    x, w = np.column_stack([np.ones(len(counts)), counts]), PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + PRIOR_STRENGTH * (w - PRIOR)
        curve = (x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs with toxicity (0 to 1) added; null and empty texts get the score of
    a text without matches."""
    scored = _features(docs, model.insults, "_matches")
    odds = F.lit(float(model.weights[0]))
    for k, weight in enumerate(model.weights[1:]):
        odds = odds + F.log1p(F.col("_matches")[k]) * float(weight)
    return scored.withColumn("toxicity", 1 / (1 + F.exp(-odds))).drop("_matches")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """docs without those whose toxicity reaches the threshold; columns are unchanged."""
    plain, restore = set_aside(docs, "doc_id", "text")
    return restore(score_toxicity(plain, fit_toxicity(docs, labels)).where(F.col("toxicity") < threshold))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the rows, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of `documents`, learned from three quarters of `labels`."""
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
