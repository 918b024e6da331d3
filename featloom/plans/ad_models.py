"""Trade prediction for ad impressions with a factorization machine.

The machine adds a weight for each value of each field, however rare, and a product of
short factors for each pair of values.  How strongly the weights are held back, and how
far the pairs count, is chosen on a part of the training rows that the models have not
seen.

Weights and factors stay in tables, one per field.  A step fits those of one field while
the others stand still: sums of the losses' slopes and curvatures for each value give a
Newton step, and a join carries the change to the impressions' running scores.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.operators.metrics import log_loss, sigmoid
from featloom.operators.models import SEED, training_table
from featloom.operators.ordering import row_positions
from featloom.session import configure
from featloom.sources.tables import read_table

# Categorical fields crossed by the factorization machine.
FM_FIELDS = ["item_id", "item_brand_id", "shop_id", "user_gender_id", "user_age_level", "context_page_id"]
# Settings compared on the inner split: penalty of the weights, share of the pair term.
PENALTIES = [0.001, 0.003, 0.01, 0.03]
PAIR_SHARES = [0.0, 0.25, 0.5, 1.0]
INNER_SHARE = 0.25
# Length of the factors, bound of their first values, their penalty and the passes over all fields.
FACTORS = 4
FIRST_FACTOR = 0.1
FACTOR_PENALTY = 1.0
SWEEPS = 3
# Tables of up to so many values are sent to the impressions, not the other way round.
FEW_VALUES = 1000
# Two machines are fitted side by side: to the rows outside the inner split, and to all.
FITS = ["inner", "full"]


def _values(rows: DataFrame, fields=FM_FIELDS) -> DataFrame:
    """(field, value), one row per field."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    return rows.select(F.explode(pairs).alias("v")).select("v.*")


def _sent_if_small(values: DataFrame) -> DataFrame:
    return F.broadcast(values) if values.count() <= FEW_VALUES else values


def level_ids(train: DataFrame, fields=FM_FIELDS) -> DataFrame:
    """(field, value, id): ids from 0 without gaps, one for each value in the training rows."""
    levels = _values(train, fields).where("value is not null").distinct()
    levels = levels.withColumn("_h", F.xxhash64("field", "value").cast("double"))
    return training_table(row_positions(levels, ["_h", "field", "value"], name="id").select(
        "field", "value", (F.col("id") - 1).cast("int").alias("id")))


def encode_levels(rows: DataFrame, ids: DataFrame, fields=FM_FIELDS) -> DataFrame:
    """rows with the id of its value in place of each field; null for values without an id."""
    for f in fields:
        known = ids.where(F.col("field") == f).select(F.col("value").alias("_value"), F.col("id").alias("_id"))
        rows = rows.join(_sent_if_small(known), F.col(f).cast("string") == F.col("_value"), "left").withColumn(f, F.col("_id")).drop(
            "_value", "_id")
    return rows


# The running scores are many columns, so their steps are built as SQL text.

def _first_factor(field: str, j: int) -> str:
    """A factor's first value, fixed by a hash of the value's id; 0 without one."""
    return (f"if({field} is null, 0D, (pmod(xxhash64({j}, {field}), {1 << 20}) / {float(1 << 19)!r}D - 1D)"
            f" * {FIRST_FACTOR!r}D)")


def _p(score: str) -> str:
    return f"(1D / (1D + exp(-{score})))"


def _start(rows: DataFrame, fields: list[str], base: dict) -> DataFrame:
    """rows with the running scores of both machines: `lin_` of each penalty, `pair_`,
    and `sum_`, the sum of the fields' factors."""
    first = {(f, j): f"_first_{f}{j}" for f in fields for j in range(FACTORS)}
    rows = rows.selectExpr("*", *[f"{_first_factor(*key)} AS {name}" for key, name in first.items()])
    rows = rows.selectExpr("*", *[" + ".join(first[f, j] for f in fields) + f" AS _sum{j}" for j in range(FACTORS)])
    # The products of all pairs: half of the squared sum less the squares.
    squares = " + ".join([f"_sum{j} * _sum{j}" for j in range(FACTORS)]), " - ".join(f"{n} * {n}" for n in first.values())
    cols = []
    for fit in FITS:
        cols += [f"{base[fit]!r}D AS lin_{fit}{k}" for k in range(len(PENALTIES))]
        cols += [f"_sum{j} AS sum_{fit}{j}" for j in range(FACTORS)]
        cols.append(f"{base[fit]!r}D + ({squares[0]} - {squares[1]}) / 2D AS pair_{fit}")
    return rows.selectExpr("*", *cols).drop(*first.values(), *[f"_sum{j}" for j in range(FACTORS)])


def _slopes(fit: str) -> tuple[list[str], list[str]]:
    """Slopes and curvatures of a row's losses, and their sums over a value's training rows."""
    rows, sums = [], []
    for k in range(len(PENALTIES)):
        rows.append(f"{_p(f'lin_{fit}{k}')} AS p_{fit}{k}")
        sums += [f"label - p_{fit}{k} AS g_{fit}{k}", f"p_{fit}{k} * (1D - p_{fit}{k}) AS h_{fit}{k}"]
    rows.append(f"{_p(f'pair_{fit}')} AS p_{fit}")
    g, h = f"(label - p_{fit})", f"(p_{fit} * (1D - p_{fit}))"
    sums += [f"{g} AS g_{fit}", f"{h} AS h_{fit}"]
    for j in range(FACTORS):
        s = f"sum_{fit}{j}"
        sums += [f"{g} * {s} AS gs_{fit}{j}", f"{h} * {s} AS hs_{fit}{j}", f"{h} * {s} * {s} AS hss_{fit}{j}"]
    return rows, [f"sum(if(_in_{fit}, {x}, 0D)) AS {name}" for x, name in (c.split(" AS ") for c in sums)]


def _newton(fit: str, rows: int) -> tuple[list[str], list[str]]:
    """Changes of a value's weights (`dw_`) and factors (`dv_`), and the new values."""
    steps, new = [], []
    for k, penalty in enumerate(PENALTIES):
        i, hold = f"{fit}{k}", f"{float(penalty * max(rows, 1))!r}D"
        steps.append(f"(g_{i} - {hold} * w_{i}) / (h_{i} + {hold}) AS dw_{i}")
        new += [f"dw_{i}", f"w_{i} + dw_{i} AS w_{i}"]
    for j in range(FACTORS):
        i = f"{fit}{j}"
        # The other fields' factors are the sum of all less the value's own.  All factors of
        # a value move at once, so each takes its share of the curvature.
        curve = f"greatest(hss_{i} - 2D * v_{i} * hs_{i} + v_{i} * v_{i} * h_{fit}, 0D)"
        steps.append(f"(gs_{i} - v_{i} * g_{fit} - {FACTOR_PENALTY!r}D * v_{i}) / "
                     f"({FACTORS} * {curve} + {FACTOR_PENALTY!r}D) AS dv_{i}")
        new += [f"dv_{i}", f"v_{i} + dv_{i} AS v_{i}"]
    return steps, [*new, " + ".join(f"dv_{fit}{j} * v_{fit}{j}" for j in range(FACTORS)) + f" AS own_{fit}"]


def _moved(fit: str) -> list[str]:
    """Running scores after a step of one field; values without an id change nothing."""
    out = [f"lin_{fit}{k} + coalesce(dw_{fit}{k}, 0D) AS lin_{fit}{k}" for k in range(len(PENALTIES))]
    out += [f"sum_{fit}{j} + coalesce(dv_{fit}{j}, 0D) AS sum_{fit}{j}" for j in range(FACTORS)]
    pairs = " + ".join(f"dv_{fit}{j} * sum_{fit}{j}" for j in range(FACTORS))
    return [*out, f"pair_{fit} + coalesce({pairs} - own_{fit}, 0D) AS pair_{fit}"]


def _fit_field(table: DataFrame, field: str, old: DataFrame | None, rows: dict) -> DataFrame:
    """The field's weights and factors after one step: a row per value, with the changes."""
    slopes, newton = [_slopes(fit) for fit in FITS], [_newton(fit, rows[fit]) for fit in FITS]
    sums = table.where(f"{field} is not null").selectExpr("*", *[c for s in slopes for c in s[0]]).groupBy(field).agg(
        *[F.expr(c) for s in slopes for c in s[1]])
    places = [(x, fit, i) for fit in FITS for x, n in (("w", len(PENALTIES)), ("v", FACTORS)) for i in range(n)]
    if old is None:
        sums = sums.selectExpr("*", *[f"{_first_factor(field, i) if x == 'v' else '0D'} AS {x}_{fit}{i}"
                                      for x, fit, i in places])
    else:
        sums = sums.join(old.select(field, *[f"{x}_{fit}{i}" for x, fit, i in places]), field)
    return training_table(sums.selectExpr("*", *[c for n in newton for c in n[0]]).selectExpr(
        field, *[c for n in newton for c in n[1]]))


def _base_scores(rows: DataFrame) -> tuple[dict, dict]:
    """Training rows of each machine, and the score that gives their share of trades."""
    used = {fit: F.col(f"_in_{fit}") for fit in FITS}
    n = rows.agg(*[F.count_if(used[fit]).alias(fit) for fit in FITS],
                 *[F.count_if(used[fit] & (F.col("label") == 1)).alias(f"{fit}_1") for fit in FITS]).first()
    # Half a row more in each class keeps the scores finite.
    return ({fit: n[fit] for fit in FITS},
            {fit: math.log((n[f"{fit}_1"] + 0.5) / (n[fit] - n[f"{fit}_1"] + 0.5)) for fit in FITS})


def fit_factor_model(rows: DataFrame, size: dict, base: dict, fields=FM_FIELDS) -> DataFrame:
    """rows (label, _in_inner, _in_full and a column of ids for each field) with the running
    scores of both machines after all steps."""
    table, weights = _start(rows, fields, base), {}
    for _ in range(SWEEPS):
        kept = []
        for field in fields:
            weights[field] = _fit_field(table, field, weights.get(field), size)
            # The table before is no longer read once the one after it is stored.
            for old in kept[:-1]:
                old.unpersist()
            changes = weights[field].select(field, *[c for c in weights[field].columns
                                                     if c.startswith(("dw_", "dv_", "own_"))])
            table = table.join(_sent_if_small(changes), field, "left").selectExpr(
                *rows.columns, *[c for fit in FITS for c in _moved(fit)]).persist(StorageLevel.MEMORY_AND_DISK)
            kept = [*kept[-1:], table]
        # Plans of tables stored one on another get long, so each pass ends with a new start.
        table = training_table(table)
        for old in kept:
            old.unpersist()
    return table


def _score(fit: str, k: int, share: float, base: dict) -> Column:
    return sigmoid(F.col(f"lin_{fit}{k}") + share * (F.col(f"pair_{fit}") - base[fit]))


def train_and_score(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Scores of rows by a machine fitted to the impressions in train.

    All settings are compared by log loss on a quarter of the training rows after
    fitting to the others; the best one then scores with the fit to all of them."""
    inner = unit_hash(F.col("instance_id"), seed=SEED + 1) < INNER_SHARE
    known = train.select("instance_id", F.col("is_trade").cast("double").alias("label"), (~inner).alias("_in_inner"),
                         F.lit(True).alias("_in_full"), *FM_FIELDS)
    asked = rows.select("instance_id", F.lit(None).cast("double").alias("label"), F.lit(False).alias("_in_inner"),
                        F.lit(False).alias("_in_full"), *FM_FIELDS)
    table = training_table(encode_levels(known.unionByName(asked), level_ids(train)))
    size, base = _base_scores(table)
    fitted = fit_factor_model(table, size, base)
    settings = [(k, share) for k in range(len(PENALTIES)) for share in PAIR_SHARES]
    losses = fitted.where(F.col("_in_full") & ~F.col("_in_inner")).agg(
        *[F.avg(log_loss(_score("inner", *s, base), F.col("label"))) for s in settings]).first()
    best = settings[min(range(len(settings)), key=lambda i: losses[i] if losses[i] is not None else 0.0)]
    return fitted.where(~F.col("_in_full")).select("instance_id", _score("full", *best, base).alias("score"))


def fit_interaction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machine over one-hot ad fields, trained on labelled
    impressions; impressions without a label are scored."""
    configure(spark)
    ads = read_table(spark, data_dir, "ad_impressions").select("instance_id", "is_trade", *FM_FIELDS)
    return train_and_score(ads.where(F.col("is_trade").isin(0, 1)), ads.where(F.col("is_trade") == -1))
