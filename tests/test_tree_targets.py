"""Tree predictions of values and classes against their two baselines."""

import os

import pytest
from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.plans import tree_targets as T
from featloom.plans.payments import payments


def test_models_beat_mean_and_commonest_class(spark, data_root):
    rows = T.target_rows(payments(spark, os.path.join(data_root, "sf0.1"))).where("label in (0, 1) and value is not null")
    held = unit_hash(F.col("event_id")) < 0.2
    truth = rows.where(held).select("event_id", F.col("value").alias("v"), "bin")
    scored = T.predict_value_and_class(T.fit_value_and_class(rows.where(~held)), rows.where(held).drop("bin")).join(truth, "event_id")
    s = scored.agg(F.avg((F.col("value") - F.col("v")) ** 2).alias("mse"), F.var_pop("v").alias("variance"),
                   F.avg((F.col("class") == F.col("bin")).cast("int")).alias("right")).first()
    common = truth.where("bin is not null").groupBy("bin").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert s.mse < s.variance and s.right > common


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_every_unlabelled_payment_gets_all(spark, request, which):
    folder = request.getfixturevalue(which)
    found = T.tree_value_and_class(spark, folder).collect()
    assert len(found) == payments(spark, folder).where("label = -1").count()
    for r in found:
        assert r.value is not None and len(r.probs) == 4 and abs(sum(r.probs) - 1) < 1e-9
        assert r["class"] == r.probs.index(max(r.probs))
