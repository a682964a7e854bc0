"""Resubmissions, undone corrections, retried orphans and a reverted upload as plain SQL."""

from keyloom.plans.ingest_sql import UPSERT_EMPLOYEES
from keyloom.plans.validation_sql import CLASSIFIED_AFTER_DIMENSIONS_SQL, CLASSIFIED_SQL

REJECT_RESUBMISSIONS_SQL = CLASSIFIED_SQL + """,
fixes AS (
  SELECT r.upload_id, r.line_no, r.id_v AS id, r.outcome AS reason, min(a.upload_id) AS fixed_by
  FROM outcomes r JOIN accepted a ON a.id = r.id_v AND a.upload_id > r.upload_id
  WHERE r.entity = 'hired_employees' AND r.outcome <> 'accepted'
  GROUP BY ALL
)
SELECT x.upload_id, x.line_no, x.id, x.reason, x.fixed_by,
  (epoch_us(f.received_at) - epoch_us(u.received_at)) / 1e6 AS wait_seconds
FROM fixes x JOIN uploads u ON u.upload_id = x.upload_id JOIN uploads f ON f.upload_id = x.fixed_by"""

UNDONE_CORRECTIONS_SQL = CLASSIFIED_SQL + """,
marked AS (
  SELECT a.*, n.run AS current_run,
    (a.name, a.datetime, a.department_id, a.job_id) = (n.name, n.datetime, n.department_id, n.job_id) AS in_force
  FROM accepted a JOIN newest n USING (id)
),
lost AS (
  SELECT * FROM marked WHERE NOT in_force
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, line_no DESC) = 1
),
firsts AS (
  SELECT id, run, line_no FROM marked WHERE in_force
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run, line_no) = 1
)
SELECT l.id, l.name, l.datetime, l.department_id, l.job_id, l.run AS undone_run, f.run AS first_run, l.current_run
FROM lost l JOIN firsts f USING (id) WHERE (f.run, f.line_no) < (l.run, l.line_no)"""

# Retrying orphans ends where checking every line against the final
# dimensions would.
ORPHAN_RETRY_SQL = CLASSIFIED_AFTER_DIMENSIONS_SQL + UPSERT_EMPLOYEES

REVERT_UPLOAD_SQL = CLASSIFIED_SQL + """,
largest AS (
  SELECT l.upload_id FROM upload_lines l JOIN uploads u USING (upload_id) WHERE u.entity = 'hired_employees'
  GROUP BY l.upload_id ORDER BY count(*) DESC, l.upload_id LIMIT 1
),
others AS (
  SELECT * FROM accepted WHERE run <> (SELECT upload_id FROM largest)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, line_no DESC) = 1
)
SELECT id, name, datetime, department_id, job_id, run FROM hired_employees WHERE id NOT IN (SELECT id FROM others)
UNION ALL
SELECT id, name, datetime, department_id, job_id, run FROM others"""
