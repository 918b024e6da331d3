"""Correlations, weighted recency sums, shuffled batches, BIO text, dictionaries
and jittered labels."""

import pytest

from featloom.plans import lending, lending_sql, notes, payments, payments_sql, record_io, samples, samples_sql
from tests.oracle import assert_same, duck

CASES = [
    (payments.feature_correlations, payments_sql.FEATURE_CORRELATIONS_SQL, ["a", "b"]),
    (lending.recency_weighted_sum, lending_sql.RECENCY_WEIGHTED_SUM_SQL, ["uid"]),
    (samples.dictionary_scan, samples_sql.DICTIONARY_SCAN_SQL, ["feature_id"]),
    (lending.label_jitter, lending_sql.LABEL_JITTER_SQL, ["uid"]),
    (samples.except_features, samples_sql.EXCEPT_FEATURES_SQL, ["uid"]),
    (record_io.defaulted_record_scan, record_io.DEFAULTED_RECORD_SCAN_SQL, ["event_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), duck(d).sql(sql).df(), key)


def test_bio_text_round_trip(spark, small_dir):
    back = notes.bio_text_scan(spark, small_dir)
    orig = notes.bio_corpus(spark, small_dir).select("tokens", "tags")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_bio_reader_keeps_unterminated_sentence(spark, tmp_path):
    (tmp_path / "b.txt").write_text("a\tO\nb\tB-X\n\nc\tI-X")
    rows = notes.read_bio_text(spark, str(tmp_path)).collect()
    assert sorted(r["tokens"] for r in rows) == [["a", "b"], ["c"]]


def test_shuffle_shards_cover_every_row_per_epoch(spark, small_dir):
    out = payments.shuffle_shards(spark, small_dir, epochs=2, batch=64).cache()
    n = payments.labelled(payments.payments(spark, small_dir)).count()
    assert out.count() == 2 * n
    assert out.groupBy("epoch", "event_id").count().where("count > 1").count() == 0
    assert out.groupBy("epoch", "shard", "batch").count().where("count > 64").count() == 0
    a = out.where("epoch = 1").select("event_id", "shard", "batch")
    b = out.where("epoch = 2").select("event_id", "shard", "batch")
    assert a.exceptAll(b).count() > 0
