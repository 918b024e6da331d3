"""Reference SQL (DuckDB dialect) stating what the payment jobs return.

Each constant is a complete query over the raw tables registered as views under
their own names; the tests compare the Spark jobs with them.
"""

_FEATS = [f"f{i}" for i in range(1, 25)]


def _u(key: str) -> str:
    """Seeded uniform draw: first 8 hex digits of md5('7:' || key) over 2^32."""
    return f"(('0x' || substr(md5('7:' || {key}), 1, 8))::UBIGINT / 4294967296.0)"


def _sig(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


_LONG = "SELECT * FROM (UNPIVOT payments ON {cols} INTO NAME column_name VALUE value)".format(
    cols=", ".join(_FEATS))
_LONG_NULLS = ("SELECT event_id, column_name, value FROM payments, "
               "(SELECT unnest([" + ", ".join(f"'{c}'" for c in _FEATS) + "]) AS column_name) c")

FILL_MISSING_SQL = "SELECT event_id, label, event_day, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 'inf'::DOUBLE THEN 0.0 ELSE {c} END AS {c}"
    for c in _FEATS) + " FROM payments"

SIGMA_FILTER_SQL = """
WITH s AS (SELECT avg(f1) AS m, stddev_samp(f1) AS sd FROM payments)
SELECT event_id, f1 FROM payments, s WHERE f1 IS NOT NULL AND abs(f1 - m) <= 10 * sd
"""

SMOOTHED_RATIOS_SQL = """
SELECT event_id,
  CASE WHEN f1 + 1 <> 0 THEN f2 / (f1 + 1) END AS r_2_1,
  CASE WHEN f5 + 0.001 <> 0 THEN f6 / (f5 + 0.001) END AS r_6_5,
  CASE WHEN f9 + 0.0001 <> 0 THEN f10 / (f9 + 0.0001) END AS r_10_9
FROM payments
"""

PAIRWISE_RATIO_PRODUCT_SQL = " UNION ALL ".join(
    f"SELECT event_id, {a} AS a, {b} AS b, CASE WHEN f{b} <> 0 THEN f{a} / f{b} END AS ratio, "
    f"f{a} * f{b} AS product FROM payments"
    for a in range(1, 7) for b in range(a + 1, 7))

FIXED_BINS_SQL = """
SELECT event_id, CASE WHEN f2 <= 3 THEN 0 WHEN f2 <= 6 THEN 1 WHEN f2 <= 10 THEN 2
                      WHEN f2 <= 40 THEN 3 END AS bin
FROM payments
"""

INTERACTION_FEATURES_SQL = """
WITH x AS (SELECT event_id, coalesce(f1, 0) AS a, coalesce(f2, 0) AS b, coalesce(f3, 0) AS c,
                  coalesce(f4, 0) AS d FROM payments)
SELECT event_id, [1.0, a, b, c, d, a * b, a * c, a * d, b * c, b * d, c * d] AS poly FROM x
"""

SCALE_FEATURES_SQL = "WITH s AS (SELECT " + ", ".join(
    f"max(abs(f{i})) AS m{i}, avg(f{i}) AS a{i}, stddev_pop(f{i}) AS s{i}" for i in range(1, 7)
) + " FROM payments) SELECT event_id, " + ", ".join(
    f"CASE WHEN m{i} = 0 OR m{i} IS NULL THEN f{i} ELSE f{i} / m{i} END AS maxabs_{i}" for i in range(1, 7)
) + ", " + ", ".join(
    f"CASE WHEN f{i} IS NULL THEN NULL WHEN s{i} = 0 OR s{i} IS NULL THEN 0.0 "
    f"ELSE (f{i} - a{i}) / s{i} END AS z_{i}" for i in range(1, 7)) + " FROM payments, s"

COLUMN_ROLES_SQL = f"""
SELECT column_name, max(value) AS max_value, max(value) > 1000000 AS date_like
FROM ({_LONG_NULLS.replace('value', 'CASE column_name ' + ' '.join(f"WHEN '{c}' THEN {c}" for c in _FEATS) + ' END AS value')})
GROUP BY column_name
"""

DESCRIBE_FEATURES_SQL = f"""
WITH l AS ({_LONG_NULLS.replace('value', 'CASE column_name ' + ' '.join(f"WHEN '{c}' THEN {c}" for c in _FEATS) + ' END AS value')})
SELECT column_name, count(value) AS cnt, count(*) - count(value) AS nulls, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY column_name
"""

ROW_GROUP_STATS_SQL = f"""
WITH l AS (SELECT event_id, column_name, value,
                  'g' || ((regexp_extract(column_name, '\\d+')::INT - 1) // 6 + 1) AS grp
           FROM {_LONG.replace('SELECT * FROM ', '')} AS u),
m AS (SELECT event_id, grp, count(*)::INT AS n, min(value) AS vmin, max(value) AS vmax,
             sum(value) AS vsum, quantile_cont(value, 0.5) AS vmedian, avg(value) AS vmean
      FROM l GROUP BY event_id, grp),
d AS (SELECT l.event_id, l.grp, avg(abs(value - vmean)) AS vmad,
             avg(power(value - vmean, 2)) AS m2, avg(power(value - vmean, 3)) AS m3
      FROM l JOIN m USING (event_id, grp) GROUP BY l.event_id, l.grp)
SELECT event_id, grp, n, vmin, vmax, vsum, vmedian, vmean, vmad,
       CASE WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) END AS vskew
FROM m JOIN d USING (event_id, grp)
"""

QUANTILE_BIN_RATES_SQL = """
WITH e AS (SELECT list_distinct(quantile_cont(f2, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9])) AS edges
           FROM payments),
b AS (SELECT label, CASE WHEN f2 IS NULL THEN -1
                         ELSE len(list_filter(edges, lambda x: x < f2)) END AS bin FROM payments, e),
per AS (SELECT bin, count(*) FILTER (WHERE label IN (0, 1)) AS rows,
               count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
               avg(label::DOUBLE) FILTER (WHERE label IN (0, 1)) AS rate FROM b GROUP BY bin)
SELECT bin::INT AS bin, rows, pos, neg, rate, pos / (sum(pos) OVER () + 1.0) AS share_pos,
       neg / (sum(neg) OVER () + 1.0) AS share_neg FROM per
"""

CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT * FROM payments WHERE label IN (0, 1)),
c AS (SELECT count(*) FILTER (WHERE label = 0)::DOUBLE / count(*) FILTER (WHERE label = 1) AS w FROM l)
SELECT event_id, label, CASE WHEN label = 1 THEN w ELSE 1.0 END AS weight FROM l, c
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT event_id, CASE WHEN {_u('event_id')} < 0.2 THEN 'holdout' ELSE 'train' END AS split
FROM payments WHERE label IN (0, 1)
"""

ASSIGN_FOLDS_SQL = f"""
WITH l AS (SELECT event_id, label, {_u('event_id')} AS u FROM payments WHERE label IN (0, 1))
SELECT event_id, floor(5 * u)::INT AS fold,
       ((row_number() OVER (PARTITION BY label ORDER BY u, event_id) - 1) % 5)::INT AS strat_fold
FROM l
"""

MATCH_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT *, isodow(strptime(event_day::VARCHAR, '%Y%m%d')) AS stratum FROM payments),
s AS (SELECT stratum, count(*) FILTER (WHERE label = -1) AS u,
             count(*) FILTER (WHERE label IN (0, 1)) AS l FROM p GROUP BY stratum),
r AS (SELECT stratum, (u / sum(u) OVER ()) / (l / sum(l) OVER ()) AS r FROM s),
k AS (SELECT stratum, r / max(r) OVER () AS keep_p FROM r)
SELECT event_id, stratum::INT AS stratum FROM p JOIN k USING (stratum)
WHERE label IN (0, 1) AND {_u('event_id')} < keep_p
"""








SELECT_K_BEST_SQL = f"""
WITH l AS ({_LONG_NULLS.replace('value', 'label, CASE column_name ' + ' '.join(f"WHEN '{c}' THEN {c}" for c in _FEATS) + ' END AS value')}),
s AS (SELECT column_name, corr(value, label) AS r, count(value) AS n,
             stddev_pop(value) AS sx, stddev_pop(label) FILTER (WHERE value IS NOT NULL) AS sy
      FROM l WHERE label IN (0, 1) GROUP BY column_name),
f AS (SELECT column_name, CASE WHEN sx = 0 OR sy = 0 OR r IS NULL OR isnan(r) THEN NULL
                              WHEN r * r >= 1 THEN 'inf'::DOUBLE
                              ELSE r * r / (1 - r * r) * (n - 2) END AS f_stat FROM s)
SELECT column_name, f_stat,
       row_number() OVER (ORDER BY f_stat DESC NULLS LAST, column_name)::INT AS rank,
       row_number() OVER (ORDER BY f_stat DESC NULLS LAST, column_name) <= 10 AS kept
FROM f
"""

FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT 'f{a}' AS a, 'f{b}' AS b, count(*) FILTER (WHERE f{a} IS NOT NULL AND f{b} IS NOT NULL) AS rows, "
    f"CASE WHEN stddev_pop(f{a}) FILTER (WHERE f{b} IS NOT NULL) > 0 AND stddev_pop(f{b}) FILTER (WHERE f{a} IS NOT NULL) > 0 "
    f"THEN corr(f{a}, f{b}) END AS corr FROM payments"
    for a in range(1, 7) for b in range(a + 1, 7))
