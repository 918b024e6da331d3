"""Reference SQL (DuckDB dialect) for the inverter jobs that SQL can state."""

_READ = """
r AS (SELECT DISTINCT term_num, dist_num, block_num, power_num, read_time, power
      FROM inverter_readings WHERE power IS NOT NULL)
"""
_DEV = "PARTITION BY term_num, dist_num, block_num, power_num ORDER BY read_time, power"

_F7 = "ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
_F21 = "ROWS BETWEEN 20 PRECEDING AND CURRENT ROW"

_ROLL = f"""
{_READ},
w AS (SELECT *,
  count(power) OVER ({_DEV} {_F7}) AS n7, avg(power) OVER ({_DEV} {_F7}) AS a7,
  count(power) OVER ({_DEV} {_F21}) AS n21, avg(power) OVER ({_DEV} {_F21}) AS a21,
  stddev_samp(power) OVER ({_DEV} {_F21}) AS s21,
  power - lag(power) OVER ({_DEV}) AS momentum
  FROM r)
"""

ROLLING_MEAN_SQL = f"""
WITH {_ROLL}
SELECT term_num, dist_num, block_num, power_num, read_time, power,
       CASE WHEN n7 >= 7 THEN a7 ELSE 0.0 END AS mean_7,
       CASE WHEN n21 >= 21 THEN a21 ELSE 0.0 END AS mean_21 FROM w
"""

ROLLING_BANDS_SQL = f"""
WITH {_ROLL}
SELECT term_num, dist_num, block_num, power_num, read_time,
       CASE WHEN n21 >= 21 THEN a21 + 2 * s21 ELSE 0.0 END AS upper_2,
       CASE WHEN n21 >= 21 THEN a21 + 3 * s21 ELSE 0.0 END AS upper_3,
       CASE WHEN n21 >= 21 THEN a21 - 2 * s21 ELSE 0.0 END AS lower_2 FROM w
"""

ANOMALY_LABELS_SQL = f"""
WITH {_ROLL}
SELECT term_num, dist_num, block_num, power_num, read_time,
  CASE WHEN NOT (n21 >= 21 AND abs(power - a21) > 3 * s21) THEN 0
       WHEN power = 0 THEN -1 WHEN power > a21 + 3 * s21 THEN -2 ELSE -3 END AS code FROM w
"""

DEVICE_PARTITIONED_EXPORT_SQL = f"""
WITH {_ROLL}
SELECT term_num, dist_num, block_num, power_num, read_time, power,
       CASE WHEN n7 >= 7 THEN a7 ELSE 0.0 END AS mean_7,
       CASE WHEN n21 >= 21 THEN a21 ELSE 0.0 END AS mean_21,
       CASE WHEN n21 >= 21 THEN a21 + 3 * s21 ELSE 0.0 END AS upper_3 FROM w
"""

PEER_AVERAGE_SQL = f"""
WITH {_READ},
s AS (SELECT term_num, dist_num, block_num, read_time,
        CASE WHEN count(*) FILTER (WHERE power_num = 1) = 1 AND count(*) FILTER (WHERE power_num = 2) = 1
              AND count(*) FILTER (WHERE power_num = 3) = 1 THEN avg(power) END AS peer
      FROM r GROUP BY term_num, dist_num, block_num, read_time),
j AS (SELECT r.*, s.peer FROM r LEFT JOIN s USING (term_num, dist_num, block_num, read_time)),
p AS (SELECT term_num, dist_num, block_num, power_num, read_time, power,
        CASE WHEN count(peer) OVER ({_DEV} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) >= 7
             THEN avg(peer) OVER ({_DEV} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ELSE 0.0 END AS pm7
      FROM j WHERE peer IS NOT NULL),
k AS (SELECT j.*, p.pm7 FROM j LEFT JOIN p
        USING (term_num, dist_num, block_num, power_num, read_time, power))
SELECT term_num, dist_num, block_num, power_num, read_time, peer,
       coalesce(last_value(pm7 IGNORE NULLS) OVER ({_DEV} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)
         AS peer_mean_7,
       power / (peer + 0.001) AS ratio
FROM k
"""

SEQUENCE_WINDOWS_SQL = f"""
WITH {_READ},
d AS (SELECT term_num, CAST(read_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(power) AS energy
      FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY term_num ORDER BY day) - 10 AS k FROM d),
b AS (SELECT term_num, (k // 40)::INT AS block, list(energy ORDER BY day) AS e, min(day) AS first_day
      FROM k WHERE k >= 0 GROUP BY term_num, k // 40 HAVING count(*) = 40)
SELECT term_num, block, first_day, e[1:39] AS inputs, e[2:40] AS targets FROM b
"""
