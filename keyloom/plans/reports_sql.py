"""Reports over the stored tables as plain SQL."""

from keyloom.plans.validation_sql import CLASSIFIED_SQL

HIRES_BY_QUARTER_SQL = """
WITH h AS (
  SELECT department_id, job_id, make_timestamp(epoch_us(datetime)) AS hired FROM hired_employees WHERE datetime IS NOT NULL
)
SELECT h.department_id, h.job_id, year(hired) AS year, d.department, j.job,
  count(*) FILTER (WHERE quarter(hired) = 1) AS q1, count(*) FILTER (WHERE quarter(hired) = 2) AS q2,
  count(*) FILTER (WHERE quarter(hired) = 3) AS q3, count(*) FILTER (WHERE quarter(hired) = 4) AS q4
FROM h JOIN departments d ON d.id = h.department_id JOIN jobs j ON j.id = h.job_id
GROUP BY h.department_id, h.job_id, year(hired), d.department, j.job"""

DEPARTMENTS_ABOVE_MEAN_SQL = f"""
WITH q AS ({HIRES_BY_QUARTER_SQL}),
h AS (SELECT year, department_id, department, CAST(sum(q1 + q2 + q3 + q4) AS BIGINT) AS hired FROM q GROUP BY ALL),
m AS (SELECT year, sum(hired) / (SELECT count(*) FROM departments) AS mean_hired FROM h GROUP BY year)
SELECT year, department_id, department, hired, mean_hired FROM h JOIN m USING (year) WHERE hired > mean_hired"""

INGEST_LAG_SQL = """
WITH r AS (SELECT run_id AS run, min(timestamp) AS logged FROM upload_runs GROUP BY run_id),
m AS (
  SELECT r.*, CASE WHEN run IN (SELECT upload_id FROM uploads) THEN run ELSE regexp_replace(run, '-[0-9]{9}$', '') END AS upload_id
  FROM r
)
SELECT m.run, m.upload_id, u.received_at, m.logged AS logged_at,
  (epoch_us(m.logged) - epoch_us(u.received_at)) / 1e6 AS lag_seconds
FROM m JOIN uploads u USING (upload_id)"""

EMPLOYEE_HISTORY_SQL = CLASSIFIED_SQL + """,
t AS (SELECT run_id AS run, min(timestamp) AS run_time FROM runs GROUP BY run_id),
saved AS (
  SELECT b.*, make_timestamp(epoch_us(t.run_time)) AS valid_from FROM employee_backups b JOIN t USING (run)
  QUALIFY row_number() OVER (
    PARTITION BY run, id ORDER BY written_at DESC, name DESC NULLS LAST, datetime DESC NULLS LAST,
             department_id DESC NULLS LAST, job_id DESC NULLS LAST) = 1
),
sent AS (
  SELECT a.*, make_timestamp(epoch_us(u.received_at)) AS valid_from FROM accepted a JOIN uploads u ON u.upload_id = a.run
  QUALIFY row_number() OVER (PARTITION BY a.run, a.id ORDER BY a.line_no DESC) = 1
),
versions AS (
  SELECT id, name, datetime, department_id, job_id, run, valid_from FROM saved
  UNION ALL SELECT id, name, datetime, department_id, job_id, run, valid_from FROM sent
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, run) AS valid_to FROM versions"""
