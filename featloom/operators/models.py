"""Model fitting helpers on MLlib.

Feature columns become one vector column; missing values either become 0
(linear models, after which features are z-scored with the population
deviation) or a sentinel far below any observed value (trees, which can split
it off).  Scores are P(class 1) as a plain double.  Repeated fits (folds,
rounds, grids) run on a cached, lineage-cut training table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featloom.session import cut_lineage

# Stand-in for a missing value in tree inputs: below every observed value.
TREE_MISSING = -1.0e12
SEED = 7


def tree_inputs(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)).alias(f"_x_{c}")
                              for c in cols])
    vec = VectorAssembler(inputCols=[f"_x_{c}" for c in cols], outputCol=out)
    return vec.transform(filled).drop(*[f"_x_{c}" for c in cols])


def zscore_params(df: DataFrame, cols: Sequence[str]) -> dict:
    """Population mean and deviation of each column with nulls as 0."""
    aggs = []
    for c in cols:
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def linear_inputs(df: DataFrame, cols: Sequence[str], params: dict, out: str = "features") -> DataFrame:
    """Nulls as 0, then population z-scores (0 for a constant column)."""
    zs = []
    for c in cols:
        m, s = params[c]
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        zs.append(((x - F.lit(m)) / F.lit(s) if s else F.lit(0.0)).alias(f"_z_{c}"))
    vec = VectorAssembler(inputCols=[f"_z_{c}" for c in cols], outputCol=out)
    return vec.transform(df.select("*", *zs)).drop(*[f"_z_{c}" for c in cols])


def p_one(col: str = "probability") -> Column:
    return vector_to_array(F.col(col)).getItem(1)


def classifier(kind: str, label: str = "label", features: str = "features", **params):
    """A binary classifier by name: 'gbt', 'forest', 'tree' or 'logistic'."""
    common = dict(labelCol=label, featuresCol=features)
    if kind == "gbt":
        p = dict(maxIter=20, maxDepth=5, stepSize=0.1, seed=SEED)
        p.update(params)
        return GBTClassifier(**common, **p)
    if kind == "forest":
        p = dict(numTrees=30, maxDepth=6, seed=SEED)
        p.update(params)
        return RandomForestClassifier(**common, **p)
    if kind == "tree":
        p = dict(maxDepth=6, seed=SEED)
        p.update(params)
        return DecisionTreeClassifier(**common, **p)
    if kind == "logistic":
        p = dict(maxIter=100, regParam=0.01, elasticNetParam=0.0, standardization=False)
        p.update(params)
        return LogisticRegression(**common, **p)
    raise ValueError(f"unknown classifier {kind}")


def training_table(df: DataFrame) -> DataFrame:
    """Materialise a training table once for many fits."""
    return cut_lineage(df)


def parallel_fits(fn, items, workers: int = 8) -> list:
    """Run independent fits concurrently from driver threads; each fit is its
    own set of Spark jobs, so small fits overlap instead of queueing."""
    from concurrent.futures import ThreadPoolExecutor
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
