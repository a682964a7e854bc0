"""What the database jobs leave in the tables, stated as plain SQL over the
input tables."""

from keyloom.plans.ingest_sql import INGEST_BACKLOG_SQL, INGEST_HIRED_EMPLOYEES_SQL, all_tables_sql

DATABASE_INGEST_SQL = all_tables_sql(INGEST_BACKLOG_SQL)

DATABASE_RESTORE_SQL = f"""
WITH largest AS (SELECT run FROM hired_employees GROUP BY run ORDER BY count(*) DESC, run LIMIT 1),
restored AS (SELECT * FROM hired_employees WHERE run = (SELECT run FROM largest))
SELECT id, name, datetime, department_id, job_id, run FROM restored
UNION ALL
SELECT id, name, datetime, department_id, job_id, run FROM ({INGEST_HIRED_EMPLOYEES_SQL})
WHERE id NOT IN (SELECT id FROM restored)"""
