"""Text and record round trips."""

from pyspark.sql import functions as F

from featloom.plans import record_io as R
from featloom.sources.tables import read_table


def test_delimited_round_trip(spark, small_dir, tmp_path):
    back = R.delimited_roundtrip(spark, small_dir, out_path=str(tmp_path / "tsv"))
    orig = read_table(spark, small_dir, "plate_counts")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    line = spark.read.text(str(tmp_path / "tsv")).first()["value"]
    assert line.count("\t") == 3


def test_example_records_round_trip(spark, small_dir, tmp_path):
    back = R.example_record_io(spark, small_dir, out_path=str(tmp_path / "rec"))
    orig = read_table(spark, small_dir, "payments")
    assert back.count() == orig.count()
    shards = [p for p in (tmp_path / "rec").iterdir() if p.name.endswith(".records")]
    assert 1 <= len(shards) <= R.RECORD_SHARDS
    j = orig.alias("a").join(back.alias("b"), "event_id")
    assert j.where(F.col("a.label") != F.col("b.label")).count() == 0
    # features travel as 32-bit floats
    bad = j.where(F.abs(F.col("a.f1") - F.col("b.f1")) > 1e-5 * F.greatest(F.lit(1.0), F.abs("a.f1"))).count()
    assert bad == 0
    assert j.where(F.col("a.f7").isNull() != F.col("b.f7").isNull()).count() == 0
