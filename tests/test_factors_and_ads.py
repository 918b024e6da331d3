"""Latent factors, activity tensors and the factorization machine."""

import math

from pyspark.sql import functions as F

from featloom.functions.hashing import unit_hash
from featloom.operators.metrics import log_loss
from featloom.plans import ad_models, factors
from featloom.sources.tables import read_table
from tests.oracle import duck


def test_factor_variances_descend(spark, small_dir):
    out = factors.svd_factors(spark, small_dir)
    assert len(out.columns) == 6
    v = out.agg(*[F.var_pop(f"factor_{i}").alias(f"v{i}") for i in range(1, 6)]).first()
    vals = [v[f"v{i}"] for i in range(1, 6)]
    assert all(a >= b - 1e-9 for a, b in zip(vals, vals[1:]))


def test_tensor_holds_every_app_and_day(spark, small_dir):
    rows = factors.app_usage_tensor(spark, small_dir).collect()
    db = duck(small_dir)
    apps = [a for a, in db.sql("SELECT DISTINCT app FROM app_usage ORDER BY app").fetchall()]
    got = {(r["user_id"], 29 - d, apps[k]): v
           for r in rows for d, day in enumerate(r["tensor"]) for k, v in enumerate(day) if v}
    want = {(u, d, a): s for u, d, a, s in db.sql("""
        SELECT user_id, days_ago, app, sum(seconds) FROM (SELECT DISTINCT * FROM app_usage)
        GROUP BY ALL HAVING sum(seconds) > 0""").fetchall()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-3 * want[k] for k in want)


def test_fm_beats_base_rate(spark, data_root):
    ads = read_table(spark, f"{data_root}/sf0.1", "ad_impressions").where(F.col("is_trade").isin(0, 1))
    hold = unit_hash(F.col("instance_id")) < 0.2
    rate = ads.where(~hold).agg(F.avg("is_trade")).first()[0]
    scored = ad_models.train_and_score(ads.where(~hold), ads.where(hold)).join(ads, "instance_id")
    loss = lambda score: F.avg(log_loss(score, F.col("is_trade")))
    found = scored.agg(loss(F.col("score")).alias("fm"), loss(F.lit(rate)).alias("base"), F.min("score"), F.max("score")).first()
    assert found.fm < found.base and 0 <= found[2] <= found[3] <= 1


def test_every_level_has_its_own_id(spark, small_dir):
    ads = read_table(spark, small_dir, "ad_impressions")
    ids = ad_models.level_ids(ads).collect()
    values = ads.select(*[F.count_distinct(f) for f in ad_models.FM_FIELDS]).first()
    assert sorted(r.id for r in ids) == list(range(sum(values)))


def test_weights_settle_where_slope_meets_penalty(spark):
    # Impressions made up for the test: id 0 trades often, id 1 seldom, id 2 is not trained on.
    rows = [(float(i % 10 < (4 if v == 0 else 1)), True, True, v) for v in (0, 1) for i in range(100)]
    table = spark.createDataFrame([*rows, (None, False, False, 2)], "label double, _in_inner boolean, _in_full boolean, item_id int")
    size, base = ad_models._base_scores(table)
    assert size == {"inner": 200, "full": 200}
    found = {r.item_id: r for r in ad_models.fit_factor_model(table, size, base, ["item_id"]).collect()}
    for k, penalty in enumerate(ad_models.PENALTIES):
        for v, trades in ((0, 40), (1, 10)):
            score = found[v][f"lin_full{k}"]
            assert abs(trades - 100 / (1 + math.exp(-score)) - penalty * 200 * (score - base["full"])) < 0.01
        assert found[2][f"lin_full{k}"] == base["full"]
