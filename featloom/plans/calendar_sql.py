"""Reference SQL (DuckDB dialect) for the registration calendar jobs."""

_NUMBERED = """
nd AS (SELECT DISTINCT day_seq, day_of_week FROM plate_counts),
st AS (SELECT day_seq, CASE WHEN lag(day_of_week) OVER (ORDER BY day_seq) IS NULL THEN day_seq
                            ELSE ((day_of_week - lag(day_of_week) OVER (ORDER BY day_seq) - 1) % 7 + 7) % 7 + 1
                       END AS step FROM nd),
num AS (SELECT day_seq, (sum(step) OVER (ORDER BY day_seq))::INT AS day_index FROM st),
cal AS (SELECT i.day_index, (DATE '2019-01-04' + (i.day_index - 1)::INT) AS day, num.day_seq,
               isodow(DATE '2019-01-04' + (i.day_index - 1)::INT) AS day_of_week,
               num.day_seq IS NULL AS inserted
        FROM (SELECT unnest(range(min(day_index), max(day_index) + 1))::INT AS day_index FROM num) i
        LEFT JOIN num USING (day_index))
"""

REPAIR_CALENDAR_SQL = f"WITH {_NUMBERED} SELECT day_index, day, day_seq, day_of_week, inserted FROM cal"

_DENSE = _NUMBERED + """,
br AS (SELECT DISTINCT brand FROM plate_counts),
sm AS (SELECT brand, day_seq, sum(cnt) AS c FROM plate_counts GROUP BY ALL),
dense AS (SELECT br.brand, cal.day, coalesce(sm.c, 0)::BIGINT AS cnt
          FROM br CROSS JOIN cal LEFT JOIN sm ON sm.brand = br.brand AND sm.day_seq = cal.day_seq)
"""

DENSIFY_SERIES_SQL = f"WITH {_DENSE} SELECT brand, day, cnt FROM dense"

BRAND_DAILY_TOTALS_SQL = f"""
WITH {_NUMBERED},
t AS (SELECT cal.day_of_week, coalesce(sum(p.cnt), 0) AS total
      FROM cal LEFT JOIN plate_counts p USING (day_seq) GROUP BY cal.day_index, cal.day_of_week)
SELECT day_of_week, count(*) AS days, avg(total) AS mean_total,
       quantile_cont(total, 0.5) AS median_total, max(total)::BIGINT AS max_total
FROM t GROUP BY day_of_week
"""

_HOL = """
h AS (SELECT start_day, span, regexp_replace(lower(trim(tag)), '\\s+', '_', 'g') AS name
      FROM holidays WHERE kind = 'holiday'),
ex AS (SELECT (start_day + o::INT)::DATE AS day, name, start_day, TRUE AS in_span
       FROM h, (SELECT unnest(range(0, 400)) AS o) r WHERE o < span
       UNION ALL SELECT (start_day + span::INT)::DATE, name || '_fore', start_day, FALSE FROM h
       UNION ALL SELECT (start_day - 1)::DATE, name || '_lag1', start_day, FALSE FROM h
       UNION ALL SELECT (start_day - 2)::DATE, name || '_lag2', start_day, FALSE FROM h),
hd AS (SELECT day, first(name ORDER BY in_span DESC, start_day DESC, name DESC) AS holiday_name,
              max(in_span) AS in_span FROM ex GROUP BY day),
cov AS (SELECT DISTINCT (start_day + o::INT)::DATE AS day, kind FROM holidays, (SELECT unnest(range(0, 400)) AS o) r
        WHERE o < span)
"""

EXPAND_HOLIDAYS_SQL = f"WITH {_HOL} SELECT day, holiday_name, in_span FROM hd"

_CLASSIFY = """
SELECT d.*, CASE WHEN EXISTS (SELECT 1 FROM cov WHERE cov.day = d.day AND kind = 'holiday') THEN 'holiday'
                 WHEN EXISTS (SELECT 1 FROM cov WHERE cov.day = d.day AND kind = 'workday') THEN 'workday'
                 WHEN isodow(d.day) >= 6 THEN 'weekend' ELSE 'normal' END AS day_type
FROM {src} d
"""

CLASSIFY_DAYS_SQL = f"""
WITH {_NUMBERED}, {_HOL},
c AS ({_CLASSIFY.format(src='cal')})
SELECT c.day, day_type, CASE WHEN day_type = 'holiday' THEN hd.holiday_name END AS holiday_name
FROM c LEFT JOIN (SELECT * FROM hd WHERE in_span) hd USING (day)
"""

FUTURE_FRAME_SQL = f"""
WITH {_NUMBERED}, {_HOL},
f AS (SELECT (max(day) + o::INT)::DATE AS day FROM cal, (SELECT unnest(range(1, 91)) AS o) r GROUP BY o),
c AS ({_CLASSIFY.format(src='f')})
SELECT c.day, isodow(c.day)::INT AS day_of_week, day_type,
       CASE WHEN day_type = 'holiday' THEN hd.holiday_name END AS holiday_name
FROM c LEFT JOIN (SELECT * FROM hd WHERE in_span) hd USING (day)
"""

DISTANCE_TO_FLAG_SQL = f"""
WITH {_NUMBERED}, {_HOL},
c AS ({_CLASSIFY.format(src='cal')}),
o AS (SELECT day, day_type IN ('holiday', 'weekend') AS off, min(day) OVER () AS first, max(day) OVER () AS last FROM c)
SELECT day,
  (day - coalesce(max(CASE WHEN off THEN day END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), first))::INT AS since_off,
  (coalesce(min(CASE WHEN off THEN day END) OVER (ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), last) - day)::INT AS until_off,
  (day - coalesce(max(CASE WHEN NOT off THEN day END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), first))::INT AS since_work,
  (coalesce(min(CASE WHEN NOT off THEN day END) OVER (ORDER BY day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), last) - day)::INT AS until_work
FROM o
"""
