"""Streaming results equal the batch answers over the same rows."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from featloom.plans import lending
from featloom.streaming import jobs as S
from featloom.streaming.jobs import chain_frame
from tests.oracle import assert_same, duck


def _staged(src_dir, name, parts=3):
    """A folder holding the table in several files, rows in reversed time order,
    so later files bring earlier loans."""
    import pyarrow.parquet as pq
    tab = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    tab = tab.take(list(range(tab.num_rows - 1, -1, -1)))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    step = math.ceil(tab.num_rows / parts)
    for i in range(parts):
        pq.write_table(tab.slice(i * step, step), os.path.join(folder, f"{name}_{i}.parquet"))
    return folder


def test_daily_counts_stream(spark, small_dir, tmp_path):
    got = S.page_view_daily_counts_stream(spark, small_dir, out_path=str(tmp_path / "pv"))
    want = duck(small_dir).sql("""
        SELECT uid, CAST(click_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS views,
               count(DISTINCT pid) AS pages FROM page_views GROUP BY ALL""").df()
    assert_same(got, want, ["uid", "day"])


def test_loan_chain_stream_matches_batch(spark, small_dir, tmp_path):
    got = S.loan_chain_stream(spark, small_dir, out_path=str(tmp_path / "lc"))
    want = lending.chain_running_sum(spark, small_dir)
    cols = ["uid", "loan_time", "loan_amount", "plannum", "chain_no"]
    a = got.select(*cols, F.round("chain_total", 6).alias("c"))
    b = want.select(*cols, F.round("chain_total", 6).alias("c"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loan_chain_stream_out_of_order_files(spark, small_dir, tmp_path):
    folder = _staged(small_dir, "loans")
    got = S.loan_chain_stream(spark, folder, out_path=str(tmp_path / "lc2"))
    want = lending.chain_running_sum(spark, small_dir)
    cols = ["uid", "loan_time", "plannum", "chain_no"]
    a = got.select(*cols, F.round("chain_total", 6).alias("c"))
    b = want.select(*cols, F.round("chain_total", 6).alias("c"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    versions = spark.read.parquet(str(tmp_path / "lc2" / "versions")).select("_batch").distinct().count()
    assert versions == 3


def test_latest_counts_need_no_join(spark, small_dir, tmp_path):
    days = S.page_view_daily_counts_stream(spark, small_dir, out_path=str(tmp_path / "pv"))
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan


def test_latest_rows_are_the_same_with_and_without_a_join(spark, tmp_path):
    """Rows without a key are left out, and a missing value can be the latest one."""
    spark.createDataFrame([(1, "a", 5, 0), (1, "a", None, 2), (1, "b", 3, 1), (2, "a", 4, 0), (2, "a", 6, 1),
                           (None, "a", 1, 0), (3, None, 1, 2)],
                          "uid long, day string, views long, _batch int").write.parquet(str(tmp_path / "versions"))
    for one_row in (True, False):
        rows = S.latest(spark, str(tmp_path), ["uid", "day"], one_row=one_row).collect()
        assert {(r.uid, r.day, r.views) for r in rows} == {(1, "a", None), (1, "b", 3), (2, "a", 6)} and len(rows) == 3


def test_view_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    """Its part files do not name the table themselves."""
    views = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP '2024-05-01 10:00:00', 3, 1),
        (1L, TIMESTAMP '2024-05-01 11:00:00', 4, 1), (2L, TIMESTAMP '2024-05-02 10:00:00', 3, 1)
        AS t(uid, click_time, pid, param)""")
    views.repartition(3).write.parquet(str(tmp_path / "page_views.parquet"))
    days = S.page_view_daily_counts_stream(spark, str(tmp_path), out_path=str(tmp_path / "pv"))
    assert sorted((r.uid, r.views, r.pages) for r in days.collect()) == [(1, 2, 2), (2, 1, 1)]


def test_loan_stream_reads_many_files_in_few_batches(spark, tmp_path):
    loans = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP '2024-01-31 10:00:00', 1D, 1),
        (1L, TIMESTAMP '2024-03-01 09:59:59', 1D, 1), (1L, TIMESTAMP '2024-04-02 09:59:59', 1D, 1),
        (2L, TIMESTAMP '2024-01-01 10:00:00', 2D, 3) AS t(uid, loan_time, loan_amount, plannum)""")
    for _ in range(3):
        loans.where("uid = 2").repartition(1).write.mode("append").parquet(str(tmp_path / "loans.parquet"))
    for day in ("2024-04-02", "2024-01-31", "2024-03-01") * 3:
        loans.where(f"uid = 1 AND to_date(loan_time) = '{day}'").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "loans.parquet"))
    chains = S.loan_chain_stream(spark, str(tmp_path), out_path=str(tmp_path / "lc"))
    got = [(r.uid, r.chain_no, round(r.chain_total, 6)) for r in chains.orderBy("uid", "loan_time", "chain_total").collect()]
    assert got == [(1, 1, 4.0 * n) for n in range(1, 7)] + [(1, 2, 4.0 * n) for n in range(1, 4)] + [
        (2, 1, 24.0 * n) for n in range(1, 4)]
    batches = spark.read.parquet(str(tmp_path / "lc" / "versions")).select("_batch").distinct().count()
    assert 1 < batches <= S.MAX_BATCHES


def test_chains_take_and_give_arrow_batches():
    """Lists of several borrowers, read from the middle of a larger batch."""
    import pyarrow as pa
    day = 86_400_000_000
    batch = pa.RecordBatch.from_pydict({"uid": [9, 2, 1], "t": [[0], [40 * day, 0], [5 * day]],
                                        "a": [[1.0], [1.0, 2.0], [1.0]], "n": [[1], [1, 1], [1]]}).slice(1)
    out, = S._chains(iter([batch]))
    rows = [(r["uid"], r["loan_time"].day, r["chain_no"], round(r["chain_total"], 6)) for r in out.to_pylist()]
    assert rows == [(1, 6, 1, 4.0), (2, 1, 1, 24.0), (2, 10, 2, 4.0)]


def test_chain_frame_golden():
    import pandas as pd
    t = [pd.Timestamp(x, tz="UTC").value // 1000 for x in
         ("2016-08-01 10:00", "2016-09-02 09:00", "2016-10-03 09:00")]
    a = [math.log(v + 1, 5) for v in (100, 50, 30)]
    out = chain_frame(1, t, a, [1, 1, 1])
    assert [round(x, 6) for x in out["chain_total"]] == [100.0, 150.0, 30.0]
