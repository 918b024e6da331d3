"""Samples of the wide ad table against reference SQL, and their stored ids."""

import pytest

from featloom.plans import mixed_samples as M
from featloom.sources.fitted import FittedStore
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(M.mixed_table_samples(spark, folder), duck(folder).sql(M.MIXED_TABLE_SAMPLES_SQL).df(), ["instance_id"])


def test_unlabelled_rows_change_no_id(spark, small_dir, tmp_path):
    ads = M.read_table(spark, small_dir, "ad_impressions")
    path = str(tmp_path)
    M.mixed_table_samples(spark, small_dir, path)
    stored = FittedStore(spark, path).load_table("column-ids")
    again = M.column_ids(ads.where("is_trade in (0, 1)"))
    assert stored.exceptAll(again).count() == again.exceptAll(stored).count() == 0
    M.mixed_table_samples(spark, small_dir, path)
    assert len(FittedStore(spark, path).versions("column-ids")) == 1
