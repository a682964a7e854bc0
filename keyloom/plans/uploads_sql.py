"""Upload-level results stated as plain SQL over ``uploads``, ``upload_lines``
and ``runs``."""

_KNOWN = "('hired_employees', 'jobs', 'departments')"

UPLOAD_LINE_COUNT_SQL = """
SELECT u.upload_id, u.entity,
  count(l.text) FILTER (WHERE l.text <> '') AS lines,
  count(l.text) FILTER (WHERE l.text = '') AS blank_lines
FROM uploads u LEFT JOIN upload_lines l USING (upload_id)
GROUP BY u.upload_id, u.entity"""

UNKNOWN_ENTITY_UPLOADS_SQL = f"""
SELECT u.upload_id, u.entity,
  CASE WHEN u.entity IS NULL OR u.entity = '' THEN 'missing' ELSE 'unknown' END AS reason,
  count(l.line_no) AS lines
FROM uploads u LEFT JOIN upload_lines l USING (upload_id)
WHERE u.entity IS NULL OR u.entity NOT IN {_KNOWN}
GROUP BY u.upload_id, u.entity"""

PENDING_RUNS_SQL = f"""
SELECT upload_id AS run, entity, received_at FROM uploads
WHERE entity IN {_KNOWN} AND upload_id NOT IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL)"""

_NUMBERED = f"""
WITH numbered AS (
  SELECT u.entity, l.upload_id, l.line_no,
         row_number() OVER (PARTITION BY l.upload_id ORDER BY l.line_no) AS ordinal
  FROM upload_lines l JOIN uploads u USING (upload_id)
  WHERE u.entity IN {_KNOWN} AND l.text <> ''
),
chunked AS (SELECT *, CAST((ordinal - 1) // 1000 + 1 AS INTEGER) AS chunk FROM numbered)"""

ASSIGN_CHUNKS_SQL = _NUMBERED + """
SELECT upload_id, line_no, ordinal, chunk FROM chunked"""

LAND_UPLOADS_SQL = _NUMBERED + """
SELECT entity, upload_id, chunk, upload_id || '-' || lpad(CAST(chunk AS VARCHAR), 9, '0') AS run,
       min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines
FROM chunked GROUP BY entity, upload_id, chunk"""
