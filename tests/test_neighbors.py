"""Nearest neighbours against a brute-force SQL scan of all pairs."""

import pytest


def test_far_query_still_finds_a_neighbour(spark):
    from featloom.operators.neighbors import nearest
    refs = spark.createDataFrame([(f"r{i}", float(i % 10), float(i // 10)) for i in range(100)], "id string, a double, b double")
    qs = spark.createDataFrame([("q1", 1e6, -1e6), ("q2", 4.4, 4.6)], "id string, a double, b double")
    got = {r["id"]: r["neighbor_id"] for r in nearest(qs, refs, "id", ["a", "b"]).collect()}
    assert got == {"q1": "r9", "q2": "r54"}


def test_equal_points_and_empty_tables(spark):
    from featloom.operators.neighbors import nearest
    refs = spark.range(3000).selectExpr("id", "if(id < 2000, 0D, id % 7) as a", "if(id < 2000, 0D, id % 11) as b", "id % 5 as p")
    qs = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 3.2, 9.9)], "id long, a double, b double")
    got = {tuple(r)[:3] for r in nearest(qs, refs, "id", ["a", "b"], ["p"]).collect()}
    third = min(i for i in range(2000, 3000) if i % 7 == 3 and i % 11 == 10)
    assert got == {(1, 0, 0), (2, 0, 0), (3, third, third % 5)}
    assert {tuple(r) for r in nearest(qs, refs.limit(0), "id", ["a", "b"]).collect()} == {(k, None, None) for k in (1, 2, 3)}


def test_share_of_compared_pairs_falls_with_size(spark):
    from pyspark.sql import functions as F
    from featloom.operators.neighbors import NeighborTree
    cols, shares = ["a", "b", "c"], []
    for n in (2_000, 20_000):
        rows = spark.range(n).select("id", *[F.randn(k).alias(c) for k, c in enumerate(cols)])
        tree = NeighborTree(rows, cols, F.struct("id"))
        qs = spark.range(300).select(*[F.randn(k + 10).alias(c) for k, c in enumerate(cols)])
        first = tree.closest(qs.withColumn("leaf", tree.leaf())).withColumn("bound", F.col("found.d2"))
        sizes = tree.points.groupBy("leaf").count()
        near = tree.near_leaves(first.select(*cols, "bound")).join(sizes, F.col("node") == F.col("leaf"))
        shares.append(near.agg(F.sum("count")).first()[0] / (300 * n))
    assert shares[1] < 0.4 * shares[0]


def test_few_rows_move_for_each_query(spark):
    from pyspark.sql import functions as F
    from featloom.operators.neighbors import NeighborTree
    cols = [f"x{k}" for k in range(6)]
    draw = lambda n, seed: spark.range(n).select("id", *[F.randn(seed + k).alias(c) for k, c in enumerate(cols)])
    tree, qs = NeighborTree(draw(50_000, 1), cols, F.struct("id")), draw(500, 20).select(*cols)
    first = tree.closest(qs.withColumn("leaf", tree.leaf())).withColumn("bound", F.col("found.d2"))
    assert tree.near_leaves(first.select(*cols, "bound")).count() < 30 * 500


def test_coordinates_that_are_no_numbers_hide_no_neighbour(spark):
    from featloom.operators.neighbors import nearest
    refs = spark.createDataFrame([(1, 0.0, float("nan")), (2, 5.0, 5.0), (3, float("inf"), 0.0)], "id long, a double, b double")
    qs = spark.createDataFrame([(1, 0.0, 0.0), (2, float("nan"), 0.0)], "id long, a double, b double")
    assert {r[0]: r[1] for r in nearest(qs, refs, "id", ["a", "b"]).collect()} == {1: 2, 2: 1}
