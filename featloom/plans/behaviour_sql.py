"""Reference SQL (DuckDB dialect) for the behaviour jobs."""

INTEREST_RATIO_SQL = """
WITH c AS (SELECT uid, click_time, pid,
  count(*) OVER (PARTITION BY uid ORDER BY click_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  - count(*) OVER (PARTITION BY uid, click_time) AS e,
  count(*) OVER (PARTITION BY uid, pid ORDER BY click_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  - count(*) OVER (PARTITION BY uid, pid, click_time) AS s
  FROM page_views)
SELECT uid, click_time, pid, CASE WHEN e > 0 THEN s::DOUBLE / e END AS ratio FROM c
"""

_HW = []
for _n, _s in (("1h", 3600), ("1d", 86400), ("7d", 604800)):
    _us = _s * 1_000_000
    _HW.append(
        f"count(*) OVER (PARTITION BY uid ORDER BY t RANGE BETWEEN {_us} PRECEDING AND CURRENT ROW) - 1 AS cnt_{_n}, "
        f"count(*) OVER (PARTITION BY uid, pid ORDER BY t RANGE BETWEEN {_us} PRECEDING AND CURRENT ROW) - 1 "
        f"AS match_{_n}")

HISTORY_WINDOW_FEATURES_SQL = f"""
WITH v AS (SELECT uid, click_time, pid, epoch_us(click_time) AS t FROM page_views),
c AS (SELECT uid, click_time, pid, {', '.join(_HW)} FROM v)
SELECT uid, click_time, pid,
  cnt_1h, match_1h, CASE WHEN cnt_1h > 0 THEN match_1h::DOUBLE / cnt_1h END AS rate_1h,
  cnt_1d, match_1d, CASE WHEN cnt_1d > 0 THEN match_1d::DOUBLE / cnt_1d END AS rate_1d,
  cnt_7d, match_7d, CASE WHEN cnt_7d > 0 THEN match_7d::DOUBLE / cnt_7d END AS rate_7d
FROM c
"""

HISTORY_LISTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views WHERE click_time < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT uid,
  list(pid::VARCHAR || ':' || epoch(click_time)::BIGINT::VARCHAR ORDER BY click_time, pid, param NULLS FIRST) AS history,
  coalesce(list(DISTINCT param ORDER BY param) FILTER (WHERE param IS NOT NULL), []) AS params
FROM v GROUP BY uid
"""

ATTENTION_SHARE_SQL = """
WITH c AS (SELECT uid, pid, count(*) AS views FROM page_views
           WHERE click_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY uid, pid)
SELECT uid, pid, views, views / sum(views) OVER (PARTITION BY uid) AS share FROM c
"""

EVENT_GAPS_SQL = """
WITH o AS (SELECT instance_id, context_timestamp AS t,
  lag(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS p,
  lead(context_timestamp) OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS n,
  row_number() OVER (PARTITION BY user_id ORDER BY context_timestamp, instance_id) AS r,
  count(*) OVER (PARTITION BY user_id) AS c FROM ad_impressions)
SELECT instance_id, t - p AS since_prev, n - t AS until_next, r = 1 AS is_first, r = c AS is_last FROM o
"""

AD_CATEGORY_PAIRS_SQL = """
WITH c AS (SELECT instance_id, unnest(string_split(predict_category_property, ';')) AS c,
                  generate_subscripts(string_split(predict_category_property, ';'), 1) AS cat_pos
           FROM ad_impressions WHERE predict_category_property NOT IN ('-1', '')),
k AS (SELECT instance_id, cat_pos::INT AS cat_pos,
             CASE WHEN strpos(c, ':') > 0 THEN substr(c, 1, strpos(c, ':') - 1) ELSE c END AS category,
             CASE WHEN strpos(c, ':') > 0 THEN substr(c, strpos(c, ':') + 1) ELSE '-1' END AS props FROM c)
SELECT instance_id, cat_pos, category, CASE WHEN p <> '-1' THEN p END AS property
FROM (SELECT instance_id, cat_pos, category, unnest(string_split(props, ',')) AS p FROM k)
"""

AD_LIST_TOKENS_SQL = """
SELECT instance_id,
  list_concat(list_transform(string_split(item_category_list, ';'), lambda t: 'item_category_list=' || t),
              list_transform(string_split(item_property_list, ';'), lambda t: 'item_property_list=' || t)) AS tokens,
  'gender_page:' || user_gender_id || '_' || context_page_id AS "cross",
  strftime(to_timestamp(context_timestamp) AT TIME ZONE 'UTC', '%Y-%m-%d') AS day,
  hour(to_timestamp(context_timestamp) AT TIME ZONE 'UTC')::INT AS hour
FROM ad_impressions
"""

AD_HISTORICAL_RATES_SQL = """
WITH a AS (SELECT *, CAST(to_timestamp(context_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day FROM ad_impressions),
l AS (SELECT 'item_id' AS dimension, item_id AS value, day, is_trade FROM a
      UNION ALL SELECT 'shop_id', shop_id, day, is_trade FROM a),
d AS (SELECT dimension, value, day, count(*) AS v, count(*) FILTER (WHERE is_trade = 1) AS t FROM l GROUP BY ALL),
c AS (SELECT dimension, value, day,
        coalesce(sum(v) OVER (PARTITION BY dimension, value ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_views,
        coalesce(sum(t) OVER (PARTITION BY dimension, value ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_trades
      FROM d)
SELECT *, CASE WHEN prior_views > 0 THEN prior_trades::DOUBLE / prior_views END AS prior_rate FROM c
"""
