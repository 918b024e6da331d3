"""Reference SQL (DuckDB dialect) stating what the lending jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names.  The test suite runs them next to the Spark jobs and
compares the results; the Spark jobs never execute them.
"""

_HIST = """
h AS (
  SELECT uid, loan_time, loan_amount, plannum, plannum AS n,
         pow(5, loan_amount) - 1 AS a,
         floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(loan_time)) / 86400000000.0) AS age,
         plannum - ((2025 * 12 + 1) - (year(loan_time AT TIME ZONE 'UTC') * 12
                                       + month(loan_time AT TIME ZONE 'UTC'))) AS lft
  FROM loans
  WHERE loan_amount IS NOT NULL AND loan_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""


def _enc(x: str) -> str:
    return f"(ln(({x}) + 1) / ln(5))"


LOAN_AMOUNT_STATS_SQL = f"""
WITH {_HIST},
m AS (SELECT uid, count(*) AS cnt, sum(a) AS s, min(a) AS mn, max(a) AS mx, avg(a) AS mean,
             quantile_cont(a, 0.5) AS med, coalesce(stddev_samp(a), 0) AS sd,
             skewness(a) AS sk, kurtosis(a) AS ku FROM h GROUP BY uid),
d AS (SELECT h.uid, avg(abs(h.a - m.mean)) AS mad FROM h JOIN m USING (uid) GROUP BY h.uid)
SELECT uid, cnt, {_enc('s')} AS sum, {_enc('mn')} AS min, {_enc('mx')} AS max,
       {_enc('mean')} AS mean, {_enc('med')} AS median, sd AS std,
       {_enc('mean + 0.5 * sd')} AS mean_std_05, {_enc('mean + sd')} AS mean_std_1,
       {_enc('mean + 2 * sd')} AS mean_std_2, mad,
       CASE WHEN cnt < 3 OR sd = 0 THEN 0 ELSE sk END AS skew,
       CASE WHEN cnt < 4 OR sd = 0 THEN 0 ELSE ku END AS kurt
FROM m JOIN d USING (uid)
"""

TERM_CONDITIONAL_STATS_SQL = f"""
WITH {_HIST}
SELECT uid,
  count(*) FILTER (WHERE n = 1) AS cnt_1, count(*) FILTER (WHERE n = 3) AS cnt_3,
  count(*) FILTER (WHERE n = 6) AS cnt_6, count(*) FILTER (WHERE n = 12) AS cnt_12,
  {_enc("coalesce(sum(a) FILTER (WHERE n = 1), 0)")} AS amt_1,
  {_enc("coalesce(sum(a) FILTER (WHERE n = 3), 0)")} AS amt_3,
  {_enc("coalesce(sum(a) FILTER (WHERE n = 6), 0)")} AS amt_6,
  {_enc("coalesce(sum(a) FILTER (WHERE n = 12), 0)")} AS amt_12
FROM h GROUP BY uid
"""

LOOKBACK_SUMS_SQL = f"""
WITH {_HIST},
s AS (SELECT uid,
        sum(a) FILTER (WHERE age <= 7) AS s7, sum(a) FILTER (WHERE age <= 21) AS s21,
        sum(a) FILTER (WHERE age <= 45) AS s45, sum(a) FILTER (WHERE age <= 57) AS s57
      FROM h GROUP BY uid)
SELECT b.uid, {_enc('coalesce(s7, 0)')} AS sum_7, {_enc('coalesce(s21, 0)')} AS sum_21,
       {_enc('coalesce(s45, 0)')} AS sum_45, {_enc('coalesce(s57, 0)')} AS sum_57
FROM (SELECT DISTINCT uid FROM borrowers) b LEFT JOIN s USING (uid)
"""

AMOUNT_DUE_AHEAD_SQL = f"""
WITH {_HIST},
x AS (SELECT uid, a, n, age, floor(age / 30) AS paid FROM h),
s AS (SELECT uid,
  sum(least(n - paid, floor((age + 7) / 30) - paid) * a / n)
      FILTER (WHERE floor((age + 7) / 30) - paid >= 1 AND age / 30.0 < n) AS d7,
  sum(least(n - paid, floor((age + 21) / 30) - paid) * a / n)
      FILTER (WHERE floor((age + 21) / 30) - paid >= 1 AND age / 30.0 < n) AS d21,
  sum(least(n - paid, floor((age + 45) / 30) - paid) * a / n)
      FILTER (WHERE floor((age + 45) / 30) - paid >= 1 AND age / 30.0 < n) AS d45,
  sum(least(n - paid, floor((age + 57) / 30) - paid) * a / n)
      FILTER (WHERE floor((age + 57) / 30) - paid >= 1 AND age / 30.0 < n) AS d57
  FROM x GROUP BY uid)
SELECT b.uid, {_enc('coalesce(d7, 0)')} AS due_7, {_enc('coalesce(d21, 0)')} AS due_21,
       {_enc('coalesce(d45, 0)')} AS due_45, {_enc('coalesce(d57, 0)')} AS due_57
FROM (SELECT DISTINCT uid FROM borrowers) b LEFT JOIN s USING (uid)
"""

INSTALMENT_STATUS_SQL = f"""
WITH {_HIST}
SELECT uid,
  count(*) FILTER (WHERE lft >= 0) AS open_cnt_0,
  count(*) FILTER (WHERE lft <= 0) AS cleared_cnt_0,
  {_enc("coalesce(sum(a) FILTER (WHERE lft <= 0), 0)")} AS cleared_amt_0,
  count(*) FILTER (WHERE lft = 0) AS clearing_cnt_0,
  {_enc("coalesce(sum(a) FILTER (WHERE lft = 0), 0)")} AS clearing_amt_0,
  count(*) FILTER (WHERE lft >= 1) AS open_cnt_1,
  count(*) FILTER (WHERE lft <= 1) AS cleared_cnt_1,
  {_enc("coalesce(sum(a) FILTER (WHERE lft <= 1), 0)")} AS cleared_amt_1,
  count(*) FILTER (WHERE lft = 1) AS clearing_cnt_1,
  {_enc("coalesce(sum(a) FILTER (WHERE lft = 1), 0)")} AS clearing_amt_1
FROM h GROUP BY uid
"""

BALANCE_AND_PRESSURE_SQL = f"""
WITH {_HIST}
SELECT uid,
  {_enc("coalesce(sum(a / n) FILTER (WHERE lft >= 0), 0)")} AS pressure_0,
  {_enc("coalesce(sum(a / n) FILTER (WHERE lft >= 1), 0)")} AS pressure_1,
  {_enc("coalesce(sum(a / n) FILTER (WHERE lft >= 2), 0)")} AS pressure_2,
  {_enc("coalesce(sum(a / n) FILTER (WHERE lft >= 3), 0)")} AS pressure_3,
  {_enc("coalesce(sum(a / n * greatest(lft + 1, 0)) FILTER (WHERE lft >= 0), 0)")} AS balance_0,
  {_enc("coalesce(sum(a / n * greatest(lft, 0)) FILTER (WHERE lft >= 1), 0)")} AS balance_1,
  {_enc("coalesce(sum(a / n * greatest(lft - 1, 0)) FILTER (WHERE lft >= 2), 0)")} AS balance_2,
  {_enc("coalesce(sum(a / n * greatest(lft - 2, 0)) FILTER (WHERE lft >= 3), 0)")} AS balance_3,
  coalesce(sum(lft) FILTER (WHERE lft >= 0), 0)::BIGINT AS terms_left_0,
  coalesce(sum(a / n) FILTER (WHERE lft >= 0), 0) / (count(*) FILTER (WHERE lft >= 0) + 0.0001)
      AS pressure_per_loan_0
FROM h GROUP BY uid
"""

LIMIT_UTILISATION_SQL = f"""
WITH {_HIST},
s AS (SELECT uid, sum(a) FILTER (WHERE lft >= 1) AS in_use, max(a) AS max_a FROM h GROUP BY uid),
b AS (SELECT DISTINCT uid, pow(5, credit_limit) - 1 AS lim FROM borrowers)
SELECT b.uid, {_enc('coalesce(in_use, 0)')} AS in_use_amt,
  CASE WHEN lim IS NOT NULL AND lim <> 0 THEN coalesce(in_use, 0) / lim END AS in_use_rate,
  CASE WHEN lim IS NOT NULL AND lim <> 0 THEN {_enc('greatest(lim - coalesce(in_use, 0), 0)')} END AS free_amt,
  CASE WHEN lim IS NOT NULL AND lim <> 0 THEN max_a / lim END AS max_loan_rate
FROM b LEFT JOIN s USING (uid)
"""

AVERAGE_RANK_SQL = f"""
WITH {_HIST},
t AS (SELECT uid, sum(a) AS total, sum(a::DECIMAL(30,6)) AS exact FROM h GROUP BY uid)
SELECT uid, {_enc('total')} AS total_enc,
       (rank() OVER (ORDER BY exact) + (count(*) OVER (PARTITION BY exact) - 1) / 2.0)::DOUBLE AS rank
FROM t
"""

RECENCY_STATS_SQL = f"""
WITH {_HIST},
m AS (SELECT uid, min(age)::BIGINT AS age_min, max(age)::BIGINT AS age_max, avg(age) AS age_mean,
             quantile_cont(age, 0.5) AS age_median, count(*) AS c, stddev_samp(age) AS sd,
             skewness(age) AS sk FROM h GROUP BY uid),
d AS (SELECT h.uid, avg(abs(h.age - m.age_mean)) AS age_mad FROM h JOIN m USING (uid) GROUP BY h.uid)
SELECT uid, age_min, age_max, age_mean, age_median, age_mad,
       CASE WHEN c < 3 OR sd = 0 THEN 0 ELSE sk END AS age_skew
FROM m JOIN d USING (uid)
"""

TENURE_STATS_SQL = f"""
WITH {_HIST},
b AS (SELECT DISTINCT uid, active_date FROM borrowers),
d AS (SELECT h.uid, (CAST(h.loan_time AT TIME ZONE 'UTC' AS DATE) - b.active_date) AS d
      FROM h JOIN b USING (uid)),
m AS (SELECT uid, min(d) AS tenure_min, max(d) AS tenure_max, avg(d) AS tenure_mean,
             quantile_cont(d, 0.5) AS tenure_median FROM d GROUP BY uid),
ad AS (SELECT d.uid, avg(abs(d.d - m.tenure_mean)) AS tenure_mad FROM d JOIN m USING (uid) GROUP BY d.uid)
SELECT b.uid, (DATE '2025-01-01' - b.active_date) AS account_age, tenure_min, tenure_max,
       tenure_mean, tenure_median, tenure_mad
FROM b LEFT JOIN m USING (uid) LEFT JOIN ad USING (uid)
"""

PREVIOUS_PERIOD_STATS_SQL = f"""
WITH {_HIST},
k AS (SELECT *, (2025 * 12 + 1) - (year(loan_time AT TIME ZONE 'UTC') * 12
                                   + month(loan_time AT TIME ZONE 'UTC')) AS k FROM h),
one AS (SELECT * FROM k WHERE k = 1),
m AS (SELECT uid, sum(a) AS s, avg(a) AS mean, count(*) AS c, stddev_samp(a) AS sd,
             skewness(a) AS sk, kurtosis(a) AS ku, min(loan_amount) AS lmin,
             max(loan_amount) AS lmax, quantile_cont(loan_amount, 0.5) AS lmed
      FROM one GROUP BY uid),
d AS (SELECT one.uid, avg(abs(one.a - m.mean)) AS mad FROM one JOIN m USING (uid) GROUP BY one.uid),
two AS (SELECT uid, sum(a) AS s2 FROM k WHERE k = 2 GROUP BY uid),
u AS (SELECT DISTINCT uid FROM k WHERE k IN (1, 2))
SELECT u.uid, {_enc('m.s')} AS prev_sum, {_enc('m.mean')} AS prev_mean, d.mad AS prev_mad,
  CASE WHEN m.c IS NULL THEN NULL WHEN m.c < 3 OR m.sd = 0 THEN 0 ELSE m.sk END AS prev_skew,
  CASE WHEN m.c IS NULL THEN NULL WHEN m.c < 4 OR m.sd = 0 THEN 0 ELSE m.ku END AS prev_kurt,
  coalesce(m.c, 0) AS prev_cnt, m.lmin AS prev_log_min, m.lmax AS prev_log_max,
  m.lmed AS prev_log_median, {_enc('coalesce(two.s2, 0)')} AS prev2_sum
FROM u LEFT JOIN m USING (uid) LEFT JOIN d USING (uid) LEFT JOIN two USING (uid)
"""

ACTIVE_EXPOSURE_SQL = f"""
WITH {_HIST},
x AS (SELECT uid, a / n / 30.0 AS daily, loan_time,
        floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')
               - epoch_us(loan_time + to_days(30 * n))) / 86400000000.0) AS g0,
        floor((epoch_us(TIMESTAMPTZ '2025-01-31 00:00:00+00')
               - epoch_us(loan_time + to_days(30 * n))) / 86400000000.0) AS g30
      FROM h),
s AS (SELECT uid,
  sum(daily) FILTER (WHERE g0 <= 2) AS exp_p0_2, sum(daily) FILTER (WHERE g0 <= 15) AS exp_p0_15,
  sum(daily) FILTER (WHERE g0 <= 21) AS exp_p0_21, sum(daily) FILTER (WHERE g0 <= 30) AS exp_p0_30,
  sum(daily) FILTER (WHERE g0 <= 45) AS exp_p0_45,
  sum(daily) FILTER (WHERE g30 <= 2) AS exp_p30_2, sum(daily) FILTER (WHERE g30 <= 15) AS exp_p30_15,
  sum(daily) FILTER (WHERE g30 <= 21) AS exp_p30_21, sum(daily) FILTER (WHERE g30 <= 30) AS exp_p30_30,
  sum(daily) FILTER (WHERE g30 <= 45) AS exp_p30_45
  FROM x GROUP BY uid)
SELECT b.uid, exp_p0_2, exp_p0_15, exp_p0_21, exp_p0_30, exp_p0_45,
       exp_p30_2, exp_p30_15, exp_p30_21, exp_p30_30, exp_p30_45
FROM (SELECT DISTINCT uid FROM borrowers) b LEFT JOIN s USING (uid)
"""

_CHAIN = """
o AS (SELECT uid, loan_time, loan_amount, plannum, pow(5, loan_amount) - 1 AS a,
        row_number() OVER (PARTITION BY uid ORDER BY loan_time, loan_amount, plannum) AS rn,
        lag(loan_time) OVER (PARTITION BY uid ORDER BY loan_time, loan_amount, plannum) AS pt,
        lag(plannum) OVER (PARTITION BY uid ORDER BY loan_time, loan_amount, plannum) AS pn
      FROM {src}),
c AS (SELECT *, sum(CASE WHEN pt IS NULL OR (loan_time AT TIME ZONE 'UTC')
                     >= (pt AT TIME ZONE 'UTC') + to_months(pn) + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY uid ORDER BY rn) AS chain_no FROM o),
r AS (SELECT uid, loan_time, loan_amount, plannum, chain_no::INTEGER AS chain_no,
        sum(a) OVER (PARTITION BY uid, chain_no ORDER BY rn) AS chain_total FROM c)
"""

CHAIN_RUNNING_SUM_SQL = ("WITH " + _CHAIN.format(
    src="(SELECT * FROM loans WHERE loan_amount IS NOT NULL)")
    + " SELECT * FROM r")

CHAIN_HEADROOM_SQL = (f"WITH {_HIST}, " + _CHAIN.format(src="h") + f""",
p AS (SELECT uid, max(chain_total) AS peak FROM r GROUP BY uid),
b AS (SELECT uid, coalesce(sum(a / n * greatest(lft + 1, 0)) FILTER (WHERE lft >= 0), 0) AS bal
      FROM h GROUP BY uid)
SELECT uid, {_enc('peak')} AS peak_chain, {_enc('greatest(peak - bal, 0)')} AS headroom
FROM p JOIN b USING (uid)
""")

STATE_PATH_SQL = f"""
WITH {_HIST}
SELECT uid, string_agg(plannum::VARCHAR, ':' ORDER BY loan_time, loan_amount, plannum) AS path,
       count(*) AS n
FROM h GROUP BY uid
"""

_PUR = """
pu AS (SELECT uid, cate_id, qty, pow(5, price) - 1 AS unit,
              coalesce(pow(5, discount) - 1, 0) AS disc
       FROM purchases WHERE buy_time < DATE '2025-01-01' AND price IS NOT NULL)
"""

PURCHASE_THRESHOLD_COUNTS_SQL = f"""
WITH {_PUR}
SELECT uid, count(*) AS cnt_all, count(*) FILTER (WHERE unit > 130) AS cnt_gt_2,
       count(*) FILTER (WHERE unit > 650) AS cnt_gt_10, count(*) FILTER (WHERE unit > 6500) AS cnt_gt_100,
       count(*) FILTER (WHERE unit > 65000) AS cnt_gt_1000
FROM pu GROUP BY uid
"""

PURCHASE_CATEGORY_STATS_SQL = f"""
WITH {_PUR}
SELECT uid, cate_id, count(*) AS cnt, {_enc('sum(unit * qty)')} AS spend,
       {_enc('sum(disc)')} AS discount, stddev_samp(unit * qty) AS spend_std
FROM pu GROUP BY uid, cate_id
"""

PAGE_PARAM_COUNTS_SQL = """
WITH v AS (SELECT * FROM page_views WHERE click_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT uid, pid, NULL::INTEGER AS param, count(*) AS views FROM v GROUP BY uid, pid
UNION ALL
SELECT uid, pid, param, count(*) AS views FROM v WHERE param IS NOT NULL GROUP BY uid, pid, param
"""

CATEGORY_PAGE_CROSS_SQL = """
SELECT DISTINCT p.uid, p.cate_id, v.pid
FROM purchases p JOIN page_views v ON p.uid = v.uid
WHERE p.buy_time < DATE '2025-01-01' AND v.click_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

LAGGED_COHORT_MEAN_SQL = """
WITH l AS (SELECT l.loan_amount, b.age, b.sex,
             (date_trunc('month', l.loan_time AT TIME ZONE 'UTC') + INTERVAL 1 MONTH)::DATE AS serve_month
           FROM loans l JOIN borrowers b USING (uid) WHERE l.loan_amount IS NOT NULL)
SELECT 'age' AS attribute, age::VARCHAR AS value, serve_month, avg(loan_amount) AS mean_log,
       count(*) AS loans FROM l WHERE age IS NOT NULL GROUP BY age, serve_month
UNION ALL
SELECT 'sex', sex::VARCHAR, serve_month, avg(loan_amount), count(*)
FROM l WHERE sex IS NOT NULL GROUP BY sex, serve_month
"""

CATEGORY_TARGET_MEAN_SQL = f"""
WITH {_HIST},
t AS (SELECT uid, sum(a) AS total FROM h GROUP BY uid),
b AS (SELECT DISTINCT cate_id, uid FROM purchases WHERE buy_time < DATE '2025-01-01')
SELECT cate_id, count(*) AS buyers, {_enc('avg(coalesce(total, 0))')} AS mean_total
FROM b LEFT JOIN t USING (uid) GROUP BY cate_id
"""

RECENCY_WEIGHTED_SUM_SQL = f"""
WITH {_HIST}
SELECT uid, {_enc("sum(a * CASE (2025 * 12 + 1) - (year(loan_time AT TIME ZONE 'UTC') * 12 + month(loan_time AT TIME ZONE 'UTC')) WHEN 1 THEN 4 WHEN 2 THEN 2 WHEN 3 THEN 1 ELSE 0 END)")} AS weighted_sum
FROM h GROUP BY uid
"""


def _u(key: str, seed: int) -> str:
    """Seeded uniform draw: first 8 hex digits of md5('<seed>:' || key) over 2^32."""
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::UBIGINT / 4294967296.0)"


LABEL_JITTER_SQL = f"""
WITH m AS (SELECT uid, sum(pow(5, loan_amount) - 1) AS m FROM loans WHERE loan_amount IS NOT NULL
           AND loan_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND loan_time < TIMESTAMPTZ '2025-02-01 00:00:00+00'
           GROUP BY uid),
b AS (SELECT DISTINCT uid FROM borrowers),
l AS (SELECT b.uid, {_enc('coalesce(m.m, 0)')} AS label,
             sqrt(-2 * ln(1 - {_u('b.uid::VARCHAR', 21)})) * cos(2 * pi() * {_u('b.uid::VARCHAR', 22)}) AS z
      FROM b LEFT JOIN m USING (uid))
SELECT uid, label, CASE WHEN label <= 0 THEN {_enc('greatest(200 + 800 * z, 0)')} ELSE label END AS jittered FROM l
"""
