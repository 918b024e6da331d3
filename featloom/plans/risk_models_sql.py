"""Reference SQL (DuckDB dialect) for the model jobs whose result SQL can state."""

NEAREST_NEIGHBOR_LABEL_SQL = """
WITH p AS (SELECT event_id, label, coalesce(f1, 0) AS a, coalesce(f2, 0) AS b, coalesce(f3, 0) AS c,
                  coalesce(f4, 0) AS d, coalesce(f5, 0) AS e, coalesce(f6, 0) AS f FROM payments),
q AS (SELECT * FROM p WHERE label = -1), r AS (SELECT * FROM p WHERE label IN (0, 1)),
x AS (SELECT q.event_id, r.event_id AS neighbor_id, r.label AS neighbor_label,
             (q.a - r.a) ^ 2 + (q.b - r.b) ^ 2 + (q.c - r.c) ^ 2 + (q.d - r.d) ^ 2 + (q.e - r.e) ^ 2
             + (q.f - r.f) ^ 2 AS d2 FROM q, r)
SELECT event_id, arg_min(neighbor_id, (d2, neighbor_id)) AS neighbor_id,
       arg_min(neighbor_label, (d2, neighbor_id))::INT AS neighbor_label, sqrt(min(d2)) AS distance
FROM x GROUP BY event_id
"""
