"""Saved tables and models are found again and keep their ids and scores."""

import pytest
from pyspark.sql import functions as F

from featloom.operators.vocabulary import extend_feature_space
from featloom.plans import samples
from featloom.sources.fitted import FittedStore


def test_only_complete_versions_are_read(spark, tmp_path):
    store = FittedStore(spark, f"file://{tmp_path}")
    with pytest.raises(LookupError):
        store.load_table("ids")
    first = store.save_table("ids", spark.range(3))
    with pytest.raises(Exception):  # the write fails half way
        store.save_table("ids", spark.range(9).select(F.raise_error(F.lit("lost"))))
    assert store.versions("ids") == [first] and store.table("ids", lambda: spark.range(5)).count() == 3
    second = store.save_table("ids", spark.range(4))
    assert store.load_table("ids").count() == 4 and store.load_table("ids", first).count() == 3
    assert store.versions("ids") == [first, second]


def test_later_runs_keep_the_ids(spark, tiny_dir, small_dir, tmp_path):
    path = str(tmp_path)
    rows = lambda df: {r["feature_id"]: r["name"] for r in df.collect()}
    first = rows(samples.fitted_state_store(spark, tiny_dir, path))
    assert rows(samples.fitted_state_store(spark, small_dir, path)) == first
    grown = rows(samples.refresh_state(spark, small_dir, path))
    assert first.items() <= grown.items() and len(set(grown.values())) == len(grown)
    assert set(grown) == set(range(1, len(grown) + 1))


def test_new_tokens_go_behind_the_old(spark):
    space = spark.createDataFrame([(1, "a", "x", "a:x"), (2, "b", "x", "b:x")], "feature_id int, family string, token string, name string")
    vocab = spark.createDataFrame([("b", "z", 1, 1), ("b", "x", 2, 1), ("b", "y", 3, 1), ("a", "q", 1, 1), ("a", "rare", None, 1)],
                                  "family string, token string, local_id int, cover long")
    found = {r["name"]: r["feature_id"] for r in extend_feature_space(space, vocab, ["a", "b"]).collect()}
    assert found == {"a:x": 1, "b:x": 2, "a:q": 3, "b:z": 4, "b:y": 5}
