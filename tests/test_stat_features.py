"""Statistic encoders and vector interactions against reference SQL, and their laws."""

import pytest

from featloom.plans import phone_users as P
from featloom.plans import stat_features as S
from featloom.plans import stat_features_sql as Q
from tests.oracle import assert_same, duck

CASES = [(S.encode_top_n_stats, Q.ENCODE_TOP_N_STATS_SQL, ["uid"]), (S.encode_stat, Q.ENCODE_STAT_SQL, ["uid"]),
         (S.encode_stat_expanded, Q.ENCODE_STAT_EXPANDED_SQL, ["uid", "serve_month"]),
         (P.embedding_cross_term, P.EMBEDDING_CROSS_TERM_SQL, ["user_id"])]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder).sql(sql).df(), key)


def test_largest_statistics_take_the_first_slots(spark):
    members = spark.createDataFrame([(1, g) for g in "abcdd"] + [(2, "b"), (3, "none"), (4, "e"), (4, "e")], "uid long, g string")
    stats = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("c", 5.0), ("d", 5.0), ("e", -2.0)], "g string, s double")
    top = S.top_n_stats(members, stats, "uid", "g", "s")
    found = {r.uid: [tuple(p) for p in r.features] for r in top.collect()}
    assert found == {1: [(1, 5.0), (2, 5.0), (3, 1.0)], 2: [(1, 0.0)], 3: [], 4: [(1, -2.0)]}
    assert {r.uid: [tuple(p) for p in r.features] for r in S.top_n_stats(members.union(members), stats, "uid", "g", "s").collect()} == found
    # rows are cut to n a key before the shuffle
    assert "WindowGroupLimit" in top._jdf.queryExecution().sparkPlan().toString()


def test_interactions_of_odd_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0]), (4, None), (5, [float("nan"), 7.0]), (6, [2.0])],
                                    "vec_id long, embedding array<double>")
    rows = spark.createDataFrame([(1, [1, 2, 3]), (1, [1, 2, 3]), (2, [1, None, 4, 99]), (3, []), (4, [5, 1]), (5, [6, 2]), (6, [2, 2])],
                                 "user long, vec_ids array<long>")
    found = sorted(tuple(r) for r in P.pairwise_interactions(rows, vectors, "user").collect())
    assert found == [(1, 3, 17.0), (1, 3, 17.0), (2, 1, 0.0), (3, 0, 0.0), (4, 2, 14.0), (5, 2, 6.0), (6, 2, 25.0)]
