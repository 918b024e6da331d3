"""Reference SQL (DuckDB) for the statistic encoders."""

from featloom.plans.lending_sql import CATEGORY_TARGET_MEAN_SQL, LAGGED_COHORT_MEAN_SQL

ENCODE_TOP_N_STATS_SQL = f"""
WITH s AS ({CATEGORY_TARGET_MEAN_SQL}),
b AS (SELECT DISTINCT uid, cate_id FROM purchases WHERE buy_time < DATE '2025-01-01'),
r AS (SELECT uid, mean_total, row_number() OVER (PARTITION BY uid ORDER BY mean_total DESC) AS k FROM b JOIN s USING (cate_id))
SELECT uid, coalesce(list({{'id': k::INTEGER, 'value': mean_total}} ORDER BY k) FILTER (WHERE k <= 3), []) AS features
FROM (SELECT DISTINCT uid FROM b) LEFT JOIN r USING (uid) GROUP BY uid
"""

_PEOPLE = "SELECT uid, min(age) AS age, min(sex) AS sex FROM borrowers GROUP BY uid"

ENCODE_STAT_SQL = f"""
WITH m AS ({LAGGED_COHORT_MEAN_SQL}), n AS (SELECT * FROM m WHERE serve_month = DATE '2025-01-01'), p AS ({_PEOPLE})
SELECT uid, [{{'id': 1, 'value': coalesce(a.mean_log, 0)}}, {{'id': 2, 'value': coalesce(s.mean_log, 0)}}] AS features
FROM p LEFT JOIN n a ON a.attribute = 'age' AND a.value = p.age::VARCHAR
LEFT JOIN n s ON s.attribute = 'sex' AND s.value = p.sex::VARCHAR
"""

ENCODE_STAT_EXPANDED_SQL = f"""
WITH m AS ({LAGGED_COHORT_MEAN_SQL}), p AS ({_PEOPLE}),
v AS (SELECT DISTINCT 'age' AS attribute, age AS x FROM borrowers WHERE age IS NOT NULL
      UNION SELECT DISTINCT 'sex', sex FROM borrowers WHERE sex IS NOT NULL),
slots AS (SELECT attribute, x::VARCHAR AS value, row_number() OVER (ORDER BY attribute, x)::INTEGER AS id FROM v),
c AS (SELECT uid, 'age' AS attribute, age::VARCHAR AS value FROM p UNION ALL SELECT uid, 'sex', sex::VARCHAR FROM p),
f AS (SELECT uid, serve_month, list({{'id': id, 'value': mean_log}} ORDER BY id) AS features
      FROM c JOIN slots USING (attribute, value) JOIN m USING (attribute, value) GROUP BY ALL)
SELECT uid, serve_month, coalesce(features, []) AS features
FROM p CROSS JOIN (SELECT DISTINCT serve_month FROM m) LEFT JOIN f USING (uid, serve_month)
"""
