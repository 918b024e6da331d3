"""Boosted trees: the same trees as MLlib's, for several settings at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featloom.operators.boosting import TreeSetting, _cuts, boosted_scores, fit_boosted_trees
from featloom.operators.models import classifier, p_one, tree_inputs


@pytest.fixture(scope="module")
def table(spark):
    # Made up for the test: a label that depends on two of three columns, with noise.
    rng = np.random.default_rng(3)
    a, b, c = rng.normal(size=(3, 900))
    y = (a + b * b + rng.normal(size=900) > 1).astype(int)
    rows = [(int(l), float(x), float(z), None if i % 9 == 0 else float(w), i % 4 == 1)
            for i, (l, x, z, w) in enumerate(zip(y, a, b, c))]
    df = spark.createDataFrame(rows, "label int, a double, b double, c double, held boolean").coalesce(1)
    return tree_inputs(df, ["a", "b", "c"]).cache()


def test_same_scores_as_mllib(table):
    settings = [TreeSetting(3, 0.5), TreeSetting(5, 0.1)]
    fitted = fit_boosted_trees(table.withColumn("t", ~F.col("held")), settings, 6, "t")
    rows = boosted_scores(table.where("held"), fitted.models).collect()
    for i, s in enumerate(settings):
        model = classifier("gbt", maxIter=6, maxDepth=s.depth, stepSize=s.rate).fit(table.where("not held"))
        theirs = [r[0] for r in model.transform(table.where("held")).select(p_one()).collect()]
        assert [r["score"] for r in rows if r["model"] == i] == pytest.approx(theirs, abs=1e-9)


def test_stops_by_the_curve_of_the_other_rows(table):
    marked = table.withColumn("t", ~F.col("held"))
    losses = fit_boosted_trees(marked, [TreeSetting(3, 0.5)], 6, "t", stop=lambda curve: len(curve) == 4).losses
    assert len(losses) == 4
    model = classifier("gbt", maxIter=6, maxDepth=3, stepSize=0.5).fit(table.where("not held"))
    # MLlib's loss is twice the log loss.
    theirs = [v / 2 for v in model.evaluateEachIteration(table.where("held"))]
    assert losses == pytest.approx(theirs[:4], abs=1e-9)
    full = fit_boosted_trees(marked, [TreeSetting(3, 0.5)], 6, "t", stop=lambda curve: False)
    assert len(full.losses) == len(full.models[0]) == 6


def test_cuts_hold_equal_shares():
    assert _cuts(np.array([1.0, 3.0, 3.0]), np.array([5, 40, 2])) == [2.0]
    cuts = _cuts(np.arange(320.0), np.ones(320))
    assert len(cuts) == 31 and cuts[0] == 9.5
