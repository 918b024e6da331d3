"""Reference SQL (DuckDB dialect) for the loan evaluation jobs."""

STAT_GRID_BINS_SQL = """
WITH h AS (SELECT uid, count(*)::DOUBLE AS x, ln(sum(pow(5, loan_amount) - 1) + 1) / ln(5) AS y FROM loans
           WHERE loan_amount IS NOT NULL AND loan_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY uid),
e AS (SELECT list_distinct(quantile_cont(x, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9])) AS ex,
             list_distinct(quantile_cont(y, [0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9])) AS ey FROM h),
b AS (SELECT uid, len(list_filter(ex, lambda v: v < x))::INT AS bin_x,
             len(list_filter(ey, lambda v: v < y))::INT AS bin_y FROM h, e)
SELECT uid, bin_x, bin_y, bin_x || '_' || bin_y AS token FROM b
"""
