"""Audit results stated as plain SQL over the input tables."""

from keyloom.plans.validation_sql import CLASSIFIED_SQL

TABLE_INTEGRITY_AUDIT_SQL = """
SELECT id, department_id, job_id,
  concat_ws(',', CASE WHEN dep_bad THEN 'department_id' END, CASE WHEN job_bad THEN 'job_id' END) AS failed_keys
FROM (
  SELECT h.*,
    (department_id IS NULL OR department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)) AS dep_bad,
    (job_id IS NULL OR job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)) AS job_bad
  FROM hired_employees h
) WHERE dep_bad OR job_bad"""

LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT run_id AS run, count(*) AS ledger_rows FROM runs WHERE run_id IS NOT NULL GROUP BY run_id),
t AS (
  SELECT run, count(*) AS table_rows FROM (
    SELECT run FROM hired_employees UNION ALL SELECT run FROM jobs UNION ALL SELECT run FROM departments)
  WHERE run IS NOT NULL GROUP BY run
),
b AS (SELECT run, count(*) AS backup_rows FROM employee_backups WHERE run IS NOT NULL GROUP BY run),
a AS (SELECT run FROM l UNION SELECT run FROM t UNION SELECT run FROM b),
c AS (
  SELECT a.run, coalesce(ledger_rows, 0) AS ledger_rows, coalesce(table_rows, 0) AS table_rows,
         coalesce(backup_rows, 0) AS backup_rows
  FROM a LEFT JOIN l USING (run) LEFT JOIN t USING (run) LEFT JOIN b USING (run)
)
SELECT run, ledger_rows, table_rows, backup_rows,
  CASE WHEN ledger_rows = 0 THEN 'unlogged' WHEN table_rows = 0 AND backup_rows = 0 THEN 'empty' ELSE 'repeated' END AS issue
FROM c WHERE ledger_rows = 0 OR ledger_rows > 1 OR (table_rows = 0 AND backup_rows = 0)"""

UPSERT_CHANGE_LOG_SQL = CLASSIFIED_SQL + """,
cmp AS (
  SELECT n.id, o.id IS NOT NULL AS existed, o.run AS old_run, n.run AS new_run,
    concat_ws(',',
      CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
      CASE WHEN n.datetime IS DISTINCT FROM o.datetime THEN 'datetime' END,
      CASE WHEN n.department_id IS DISTINCT FROM o.department_id THEN 'department_id' END,
      CASE WHEN n.job_id IS DISTINCT FROM o.job_id THEN 'job_id' END) AS diff
  FROM newest n LEFT JOIN hired_employees o ON o.id = n.id
)
SELECT id,
  CASE WHEN NOT existed THEN 'insert' WHEN diff <> '' THEN 'update' ELSE 'restamp' END AS action,
  old_run, new_run,
  CASE WHEN existed AND diff <> '' THEN diff END AS changed_columns
FROM cmp"""

DIMENSION_CHANGE_LOG_SQL = CLASSIFIED_SQL + """,
cur AS (
  SELECT 'jobs' AS entity, id, job AS label FROM jobs
  UNION ALL SELECT 'departments' AS entity, id, department AS label FROM departments
),
cmp AS (
  SELECT n.entity, n.id, o.id IS NOT NULL AS existed, o.label AS old_label, n.label AS new_label, n.run AS new_run
  FROM newest_dims n LEFT JOIN cur o ON o.entity = n.entity AND o.id = n.id
)
SELECT entity, id,
  CASE WHEN NOT existed THEN 'insert' WHEN old_label IS DISTINCT FROM new_label THEN 'rename' ELSE 'restamp' END AS action,
  old_label, new_label, new_run
FROM cmp"""

RECHECK_ORPHANS_SQL = CLASSIFIED_SQL + """,
dep_after AS (SELECT id FROM departments UNION SELECT id FROM accepted_dims WHERE entity = 'departments'),
job_after AS (SELECT id FROM jobs UNION SELECT id FROM accepted_dims WHERE entity = 'jobs')
SELECT upload_id, line_no, id_v AS id, dep_v AS department_id, job_v AS job_id, text
FROM outcomes
WHERE entity = 'hired_employees' AND outcome = 'orphan'
  AND dep_v IN (SELECT id FROM dep_after WHERE id IS NOT NULL)
  AND job_v IN (SELECT id FROM job_after WHERE id IS NOT NULL)"""

PARENT_DEMAND_SQL = CLASSIFIED_SQL + """,
demand AS (
  SELECT 'departments' AS parent, dep_v AS key, id_v AS id, upload_id FROM outcomes
  WHERE entity = 'hired_employees' AND outcome = 'orphan' AND dep_bad
  UNION ALL
  SELECT 'jobs' AS parent, job_v AS key, id_v AS id, upload_id FROM outcomes
  WHERE entity = 'hired_employees' AND outcome = 'orphan' AND job_bad
)
SELECT parent, key, count(*) AS lines, count(DISTINCT id) AS ids,
       min(upload_id) AS first_upload, max(upload_id) AS last_upload
FROM demand GROUP BY parent, key"""

SENDER_QUALITY_SQL = CLASSIFIED_SQL + """,
per_run AS (
  SELECT u.upload_id, u.sender, u.entity,
    count(o.line_no) AS lines,
    count(o.line_no) FILTER (WHERE o.outcome = 'accepted') AS accepted,
    count(o.line_no) FILTER (WHERE o.outcome = 'malformed') AS malformed,
    count(o.line_no) FILTER (WHERE o.outcome = 'null_field') AS null_field,
    count(o.line_no) FILTER (WHERE o.outcome = 'bad_timestamp') AS bad_timestamp,
    count(o.line_no) FILTER (WHERE o.outcome = 'bad_type') AS bad_type,
    count(o.line_no) FILTER (WHERE o.outcome = 'orphan') AS orphan
  FROM uploads u LEFT JOIN outcomes o ON o.upload_id = u.upload_id
  WHERE u.entity IN ('hired_employees', 'jobs', 'departments')
  GROUP BY u.upload_id, u.sender, u.entity
)
SELECT sender, entity, count(*) AS uploads,
  CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(accepted) AS BIGINT) AS accepted,
  CAST(sum(malformed) AS BIGINT) AS malformed, CAST(sum(null_field) AS BIGINT) AS null_field,
  CAST(sum(bad_timestamp) AS BIGINT) AS bad_timestamp, CAST(sum(bad_type) AS BIGINT) AS bad_type,
  CAST(sum(orphan) AS BIGINT) AS orphan
FROM per_run GROUP BY sender, entity"""
