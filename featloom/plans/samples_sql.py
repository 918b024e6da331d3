"""Reference SQL (DuckDB dialect) for the sparse sample jobs."""

_TOKENS = """
tok AS (SELECT 'sex' AS family, sex::VARCHAR AS token, uid, active_date::TIMESTAMPTZ AS time FROM borrowers
          WHERE sex IS NOT NULL AND active_date < DATE '2025-01-01'
        UNION ALL SELECT 'pid', pid::VARCHAR, uid, click_time FROM page_views
          WHERE click_time < TIMESTAMPTZ '2025-01-01 00:00:00+00'
        UNION ALL SELECT 'cate', cate_id::VARCHAR, uid, buy_time::TIMESTAMPTZ FROM purchases
          WHERE buy_time < DATE '2025-01-01'),
voc AS (SELECT family, token, count(DISTINCT uid) AS cover, min(time) AS first FROM tok GROUP BY ALL),
ids AS (SELECT family, token, (row_number() OVER (PARTITION BY family ORDER BY first, token))::INT AS local_id, cover
        FROM voc),
fam AS (SELECT * FROM (VALUES ('sex', 0), ('pid', 1), ('cate', 2)) f(family, ord)),
wid AS (SELECT fam.family, fam.ord, count(ids.token) AS w FROM fam LEFT JOIN ids USING (family) GROUP BY ALL),
st AS (SELECT family, 1 + coalesce(sum(w) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
       FROM wid),
space AS (SELECT (start + local_id - 1)::INT AS feature_id, family, token, family || ':' || token AS name
          FROM ids JOIN st USING (family))
"""

FIT_VOCABULARY_SQL = f"WITH {_TOKENS} SELECT family, token, local_id, cover FROM ids"

ALIGN_FEATURE_SPACE_SQL = f"WITH {_TOKENS} SELECT * FROM space"

ENCODE_TOKENS_SQL = f"""
WITH {_TOKENS},
hit AS (SELECT DISTINCT tok.uid, space.feature_id FROM tok JOIN space USING (family, token))
SELECT uid, list({{'id': feature_id, 'value': 1.0}} ORDER BY feature_id) AS features FROM hit GROUP BY uid
"""

_SAMPLES = _TOKENS + """,
hit AS (SELECT DISTINCT tok.uid, space.feature_id AS id, 1.0 AS value FROM tok JOIN space USING (family, token)),
v AS (SELECT count(*) AS v FROM space),
lb AS (SELECT uid, a, floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(loan_time)) / 86400000000.0) AS age
       FROM (SELECT uid, loan_time, pow(5, loan_amount) - 1 AS a FROM loans
             WHERE loan_amount IS NOT NULL AND loan_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')),
sums AS (SELECT b.uid, ln(coalesce(sum(a) FILTER (WHERE age <= 7), 0) + 1) / ln(5) AS s7,
                ln(coalesce(sum(a) FILTER (WHERE age <= 21), 0) + 1) / ln(5) AS s21,
                ln(coalesce(sum(a) FILTER (WHERE age <= 45), 0) + 1) / ln(5) AS s45,
                ln(coalesce(sum(a) FILTER (WHERE age <= 57), 0) + 1) / ln(5) AS s57
         FROM (SELECT DISTINCT uid FROM borrowers) b LEFT JOIN lb USING (uid) GROUP BY b.uid),
extra AS (SELECT uid, (v + 1)::INT AS id, s7 AS value FROM sums, v
          UNION ALL SELECT uid, (v + 2)::INT, s21 FROM sums, v
          UNION ALL SELECT uid, (v + 3)::INT, s45 FROM sums, v
          UNION ALL SELECT uid, (v + 4)::INT, s57 FROM sums, v),
pairs AS (SELECT uid, id::INT AS id, value FROM hit UNION ALL SELECT * FROM extra WHERE value <> 0),
lab AS (SELECT uid, sum(pow(5, loan_amount) - 1) AS nxt FROM loans WHERE loan_amount IS NOT NULL
        AND loan_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND loan_time < TIMESTAMPTZ '2025-02-01 00:00:00+00'
        GROUP BY uid),
spine AS (SELECT DISTINCT uid FROM borrowers),
samples AS (SELECT s.uid, ln(coalesce(lab.nxt, 0) + 1) / ln(5) AS label,
               coalesce((SELECT list({'id': p.id, 'value': p.value} ORDER BY p.id) FROM pairs p WHERE p.uid = s.uid), [])
               AS features
            FROM spine s LEFT JOIN lab USING (uid))
"""

ASSEMBLE_SAMPLES_SQL = f"WITH {_SAMPLES} SELECT uid, label, features FROM samples"

SELECT_FEATURES_SQL = f"""
WITH {_SAMPLES},
keep AS (SELECT list(feature_id) AS ids FROM space WHERE family IN ('pid', 'cate'))
SELECT uid, label, list_filter(features, lambda p: list_contains(ids, p.id)) AS features FROM samples, keep
"""

DENSIFY_SAMPLES_SQL = f"""
WITH {_SAMPLES}
SELECT uid, label, list_transform(range(1, (SELECT v FROM v) + 5),
         lambda i: coalesce(list_filter(features, lambda p: p.id = i)[1].value, 0.0)) AS dense
FROM samples
"""

FITTED_STATE_STORE_SQL = ALIGN_FEATURE_SPACE_SQL

DICTIONARY_SCAN_SQL = ALIGN_FEATURE_SPACE_SQL

EXCEPT_FEATURES_SQL = f"""
WITH {_SAMPLES},
drop_ids AS (SELECT list(feature_id) AS ids FROM space WHERE family = 'sex')
SELECT uid, label, list_filter(features, lambda p: NOT list_contains(ids, p.id)) AS features FROM samples, drop_ids
"""
