"""Reference SQL (DuckDB dialect) for the clinical note jobs."""

_CHECK = """
chk AS (SELECT DISTINCT s.*, CASE WHEN t.doc_id IS NULL THEN 'no_doc'
                     WHEN NOT (s.start_pos >= 0 AND s.start_pos < s.end_pos AND s.end_pos <= length(t.text)) THEN 'bad_range'
                     WHEN substring(t.text, s.start_pos + 1, s.end_pos - s.start_pos) <> s.span THEN 'text_mismatch'
                END AS reason
        FROM note_spans s LEFT JOIN note_texts t USING (doc_id))
"""

VALIDATE_SPANS_SQL = f"""
WITH {_CHECK}
SELECT doc_id, ann_id, entity_type, start_pos, end_pos, span, reason FROM chk WHERE reason IS NOT NULL
"""

MENTION_POOL_SQL = """
SELECT entity_type, span, count(DISTINCT doc_id) AS docs, count(*) AS mentions FROM note_spans GROUP BY ALL
"""

_BASE = _CHECK + """,
v AS (SELECT * FROM chk WHERE reason IS NULL),
o AS (SELECT *, max(end_pos) OVER (PARTITION BY doc_id ORDER BY start_pos, end_pos, ann_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
                min(start_pos) OVER (PARTITION BY doc_id ORDER BY start_pos, end_pos, ann_id
                                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ns FROM v),
base AS (SELECT doc_id, ann_id, entity_type, start_pos, end_pos, span FROM o
         WHERE (pe IS NULL OR pe <= start_pos) AND (ns IS NULL OR ns >= end_pos))
"""

STANDOFF_EXPORT_SQL = f"""
WITH {_BASE},
l AS (SELECT doc_id, string_agg(ann_id || chr(9) || entity_type || ' ' || start_pos || ' ' || end_pos || chr(9) || span,
                                chr(10) ORDER BY start_pos, ann_id) AS ann FROM base GROUP BY doc_id)
SELECT t.doc_id, t.text, coalesce(l.ann, '') AS ann FROM note_texts t LEFT JOIN l USING (doc_id)
"""
