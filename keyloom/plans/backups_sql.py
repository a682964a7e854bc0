"""Backup and restore results stated as plain SQL over ``hired_employees``,
``jobs``, ``departments``, ``employee_backups``, ``runs`` and the uploads.

When copies of an id tie on every ordering column, the greater values win
column by column, nulls losing, as in the Spark jobs."""

from keyloom.plans.validation_sql import CLASSIFIED_SQL

BACKUP_HIRED_EMPLOYEES_SQL = """
SELECT id, name, datetime, department_id, job_id, run FROM hired_employees"""

BACKUP_DIMENSIONS_SQL = """
SELECT 'jobs' AS entity, id, job AS label, run FROM jobs
UNION ALL
SELECT 'departments' AS entity, id, department AS label, run FROM departments"""

RESTORE_RUN_SQL = """
WITH r AS (SELECT run FROM employee_backups GROUP BY run ORDER BY count(*) DESC, run ASC LIMIT 1),
picked AS (
  SELECT * FROM employee_backups WHERE run = (SELECT run FROM r)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, name DESC NULLS LAST, datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) = 1
)
SELECT id, name, datetime, department_id, job_id, run FROM hired_employees WHERE id NOT IN (SELECT id FROM picked)
UNION ALL
SELECT id, name, datetime, department_id, job_id, run FROM picked"""

RESTORE_ALL_RUNS_SQL = """
WITH t AS (SELECT run_id AS run, min(timestamp) AS run_time FROM runs GROUP BY run_id),
b AS (SELECT b.*, t.run_time FROM employee_backups b LEFT JOIN t USING (run))
SELECT id, name, datetime, department_id, job_id, run FROM b
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY (run_time IS NULL) DESC, run_time DESC, run DESC, written_at DESC, name DESC NULLS LAST,
           datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) = 1"""

POINT_IN_TIME_TABLE_SQL = """
WITH t AS (
  SELECT run_id AS run, min(timestamp) AS run_time FROM runs GROUP BY run_id
  HAVING min(timestamp) <= TIMESTAMP '2024-01-01 00:00:00'
),
b AS (SELECT b.*, t.run_time FROM employee_backups b JOIN t USING (run))
SELECT id, name, datetime, department_id, job_id, run FROM b
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY run_time DESC, run DESC, written_at DESC, name DESC NULLS LAST,
           datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) = 1"""

BACKUP_RUN_INVENTORY_SQL = """
SELECT backup_id, run, count(*) AS rows, count(DISTINCT id) AS ids,
  count(*) - count(DISTINCT (id, name, datetime, department_id, job_id, run, backup_id, written_at)) AS exact_repeats,
  min(written_at) AS first_written, max(written_at) AS last_written
FROM employee_backups GROUP BY backup_id, run"""

BACKUP_DRIFT_SQL = """
WITH old AS (
  SELECT * FROM employee_backups WHERE backup_id = (SELECT max(backup_id) FROM employee_backups)
  QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY written_at DESC, run DESC, name DESC NULLS LAST, datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) = 1
),
j AS (
  SELECT coalesce(n.id, o.id) AS id, n.id IS NOT NULL AS in_table, o.id IS NOT NULL AS in_backup,
    concat_ws(',',
      CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
      CASE WHEN n.datetime IS DISTINCT FROM o.datetime THEN 'datetime' END,
      CASE WHEN n.department_id IS DISTINCT FROM o.department_id THEN 'department_id' END,
      CASE WHEN n.job_id IS DISTINCT FROM o.job_id THEN 'job_id' END,
      CASE WHEN n.run IS DISTINCT FROM o.run THEN 'run' END) AS diff
  FROM hired_employees n FULL OUTER JOIN old o ON n.id = o.id
)
SELECT id,
  CASE WHEN NOT in_backup THEN 'added' WHEN NOT in_table THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_backup AND in_table THEN diff END AS changed_columns
FROM j WHERE NOT in_backup OR NOT in_table OR diff <> ''"""

RESTORE_DIMENSION_RUN_SQL = CLASSIFIED_SQL + """,
r AS (SELECT run FROM jobs GROUP BY run ORDER BY count(*) DESC, run ASC LIMIT 1),
after_uploads AS (
  SELECT id, job, run FROM jobs WHERE id NOT IN (SELECT id FROM newest_dims WHERE entity = 'jobs')
  UNION ALL SELECT id, label AS job, run FROM newest_dims WHERE entity = 'jobs'
),
restored AS (SELECT id, job, run FROM jobs WHERE run = (SELECT run FROM r))
SELECT id, job, run FROM after_uploads WHERE id NOT IN (SELECT id FROM restored)
UNION ALL SELECT id, job, run FROM restored"""

COMPACT_BACKUPS_SQL = """
SELECT id, name, datetime, department_id, job_id, run, backup_id, written_at FROM employee_backups
QUALIFY row_number() OVER (
  PARTITION BY run, id ORDER BY written_at DESC, name DESC NULLS LAST, datetime DESC NULLS LAST,
           department_id DESC NULLS LAST, job_id DESC NULLS LAST, backup_id DESC) = 1"""
