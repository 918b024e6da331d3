"""Sample line checks and the stored audience model; the odd lines are made up for the test."""

import os

from pyspark.sql import functions as F

from featloom.plans import audience
from featloom.sources.fitted import FittedStore
from featloom.sources.libsvm import check_lines, scan_samples


def test_lines_are_checked_part_by_part(spark):
    lines = {"1 qid:7 aid:3 0:0.5 9:-1e2": None, "x qid:7 aid:3": "label", "1 aid:3 qid:7": "qid", "1 qid:7": "aid",
             "0 qid:7 aid:3 2:1 2:1": "order", "0 qid:7 aid:3 9:1 2:1": "order", "0 qid:7 aid:3 2:": "pair", "0 qid:7 aid:3 2:1:1": "pair",
             "0 qid:7 aid:3 -2:1": "pair", "0 qid:7 aid:3 2:nan": "pair", "\t-1  qid:-7\taid:3 50:0 99999999999999:1 ": None, "0 qid:7 aid:3": None}
    table = spark.createDataFrame([(line,) for line in [*lines, "", " \t"]], "value string")
    found = {r.value: r for r in check_lines(table, width=51, first_id=0, keys=("qid", "aid")).collect()}
    assert {line: r.fault for line, r in found.items()} == lines
    rows = {line: (r.label, r.qid, r.aid, [tuple(p) for p in r.features]) for line, r in found.items() if r.fault is None}
    assert rows["1 qid:7 aid:3 0:0.5 9:-1e2"] == (1.0, 7, 3, [(0, 0.5), (9, -100.0)])
    assert rows["\t-1  qid:-7\taid:3 50:0 99999999999999:1 "] == (-1.0, -7, 3, [(50, 0.0)])
    assert rows["0 qid:7 aid:3"] == (0.0, 7, 3, [])


def test_plain_sample_files_are_scanned(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([("1 1:2 10:3 11:4",), ("0 0:1",), ("",), ("2.5",)], "value string").write.text(f"{path}/in")
    found = scan_samples(spark, f"{path}/in", 10, f"{path}/report").collect()
    assert sorted((r.label, [tuple(p) for p in r.features]) for r in found) == [(1.0, [(1, 2.0), (10, 3.0)]), (2.5, [])]
    assert [(r.fault, r.lines) for r in spark.read.json(f"{path}/report").collect()] == [("order", 1)]


def test_scores_come_from_the_stored_model(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "sf0.1"), FittedStore(spark, str(tmp_path))
    first = audience.audience_scores(spark, folder, str(tmp_path))
    lines = audience.audience_samples(spark.read.parquet(f"{folder}/sample_lines.parquet"))
    assert first.count() == lines.where("split = 'test' and fault is null").count()
    assert first.where("score is null or score < 0 or score > 1").count() == 0
    equal = first.join(lines.select("line_no", F.to_json("features").alias("f")), "line_no").groupBy("f").agg(
        F.max("score") - F.min("score"))
    assert equal.agg(F.max(equal[1])).first()[0] == 0
    assert store.load_table("holdout-auc").first().auc > 0.6
    assert audience.audience_scores(spark, folder, str(tmp_path)).exceptAll(first).count() == 0
    assert len(store.versions("model")) == 1
