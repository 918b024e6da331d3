"""Vocabulary, aligned id space and sparse samples against reference SQL;
LibSVM round trip and cutoff isolation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featloom.plans import samples as M
from featloom.plans import samples_sql as S
from featloom.sources.libsvm import parse_lines
from tests.oracle import assert_same, duck

CASES = [
    (M.fit_vocabulary_job, S.FIT_VOCABULARY_SQL, ["family", "token"]),
    (M.align_feature_space_job, S.ALIGN_FEATURE_SPACE_SQL, ["feature_id"]),
    (M.encode_tokens_job, S.ENCODE_TOKENS_SQL, ["uid"]),
    (M.assemble_samples, S.ASSEMBLE_SAMPLES_SQL, ["uid"]),
    (M.select_features, S.SELECT_FEATURES_SQL, ["uid"]),
    (M.densify_samples, S.DENSIFY_SAMPLES_SQL, ["uid"]),
    (M.fitted_state_store, S.FITTED_STATE_STORE_SQL, ["feature_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).df(), key)


def test_libsvm_round_trip(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="libsvm-"), "out")
    lines = M.libsvm_export(spark, small_dir, out_path=path)
    assert lines.count() == spark.read.text(path).count()
    back = M.read_exported(spark, path)
    samples = M.assemble_samples(spark, small_dir, out_path=path + "-names")
    j = samples.alias("a").join(back.alias("b"), "uid")
    assert j.count() == samples.count()
    bad = j.where(F.abs(F.col("a.label") - F.col("b.label")) > 1e-6).count()
    assert bad == 0
    ids_equal = j.where(F.transform("a.features", lambda p: p["id"])
                        != F.transform("b.features", lambda p: p["id"])).count()
    assert ids_equal == 0


def test_parser_rejects_unsorted(spark):
    # made-up sample lines for the test; the second has ids out of order
    df = spark.createDataFrame([("1 qid:7 aid:3 2:0.5 9:1",), ("0 qid:7 aid:4 9:1 2:0.5",)], "value string")
    with pytest.raises(Exception):
        parse_lines(df, keyed=True).collect()


def test_parser_drops_wide_ids_and_blanks(spark):
    df = spark.createDataFrame([("1 qid:7 aid:3 2:0.5 60:1",), ("   ",)], "value string")
    rows = parse_lines(df, width=49, keyed=True).collect()
    assert len(rows) == 1 and [p["id"] for p in rows[0]["features"]] == [2]


def test_changing_later_rows_changes_only_label(spark, tiny_dir):
    from featloom.sources.tables import read_table
    b, l, p, v = [read_table(spark, tiny_dir, n) for n in ("borrowers", "loans", "purchases", "page_views")]
    space = M.align_feature_space(M.fit_vocabulary(M.borrower_tokens(b, p, v), 1), M.FAMILIES)
    w = M.space_width(space)
    late = l.where(F.col("loan_time") >= F.lit("2025-01-01").cast("timestamp"))
    l2 = l.unionByName(late)
    a = M.samples_at(b, l, p, v, space, w).orderBy("uid").collect()
    c = M.samples_at(b, l2, p, v, space, w).orderBy("uid").collect()
    assert [r["features"] for r in a] == [r["features"] for r in c]


def test_append_score_golden(spark):
    samples = spark.createDataFrame([(1, 0.0, [(2, 1.0)]), (2, 1.0, [])],
                                    "uid long, label double, features array<struct<id:int,value:double>>")
    scores = spark.createDataFrame([(1, 0.5), (2, 0.0)], "uid long, score double")
    got = {r["uid"]: [(p["id"], p["value"]) for p in r["features"]] for r in M.append_score(samples, scores, 9).collect()}
    assert got == {1: [(2, 1.0), (9, 0.5)], 2: []}
