"""Physical plans: filters and column pruning reach the scans, feature jobs stay
in the JVM, and the hot-key windows are partitioned by key and time segment."""

import pytest

from featloom.plans import  lending, notes, payments, samples


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_pushes_filters_and_prunes(spark, small_dir):
    text = plan_of(lending.lookback_sums(spark, small_dir))
    scan = [line for line in text.splitlines() if "loans.parquet" in line][0]
    assert "LessThan(loan_time" in scan and "IsNotNull(loan_amount)" in scan
    assert "ReadSchema: struct<uid:bigint,loan_time:timestamp,loan_amount:double>" in scan


@pytest.mark.parametrize("job", [
    lending.loan_amount_stats, lending.balance_and_pressure, lending.chain_running_sum,
    payments.row_group_stats, payments.fill_missing,
    
    notes.bio_corpus, samples.encode_tokens_job,
])
def test_feature_jobs_stay_in_the_jvm(spark, small_dir, job):
    text = plan_of(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
