"""Reports over the stored tables: hires per quarter, how far ingest lags
behind arrivals, and every known version of each employee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyloom.functions import utc_date, utc_instant
from keyloom.operators.joins import bounded_broadcast
from keyloom.operators.merge import latest_per_key
from keyloom.plans.backups import restorable_rows, run_times
from keyloom.plans.validation import accepted_employee_lines, classified_from_folder
from keyloom.sources.tables import TableFolder
from keyloom.spec import HIRED_EMPLOYEES

EMPLOYEES = HIRED_EMPLOYEES


def hires_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Hires per department, job and year, by quarter (UTC).  Employees
    without a hire time, or whose department or job is unknown, don't count."""
    t = TableFolder(spark, root)
    day = utc_date("datetime")
    hires = t.hired_employees.where(F.col("datetime").isNotNull()).groupBy("department_id", "job_id", F.year(day).alias("year"))
    counts = hires.agg(*[F.count_if(F.quarter(day) == q).alias(f"q{q}") for q in range(1, 5)])
    departments = bounded_broadcast(t.departments.select(F.col("id").alias("department_id"), "department"))
    jobs = bounded_broadcast(t.jobs.select(F.col("id").alias("job_id"), "job"))
    named = counts.join(departments, "department_id").join(jobs, "job_id")
    return named.select("department_id", "job_id", "year", "department", "job", "q1", "q2", "q3", "q4")


def departments_above_mean(spark: SparkSession, root: str) -> DataFrame:
    """Departments that hired more employees in a year than the average
    department, those without hires included."""
    hires = hires_by_quarter(spark, root).groupBy("year", "department_id", "department")
    hired = hires.agg(F.sum(F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).alias("hired"))
    # A row per year and department: few enough to total within a year.
    total = F.sum("hired").over(Window.partitionBy("year"))
    departments = TableFolder(spark, root).departments.count()
    return hired.withColumn("mean_hired", total / F.lit(departments)).where(F.col("hired") > F.col("mean_hired"))


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run, the time from its upload's arrival to its first ledger
    row.  A run is an upload or one numbered chunk of it."""
    t = TableFolder(spark, root)
    logged = run_times(t.upload_runs).select("run", utc_instant("run_time").alias("logged_at"))
    uploads = bounded_broadcast(t.uploads.select("upload_id", "received_at"))
    whole = logged.join(uploads, F.col("run") == F.col("upload_id"), "left")
    found = whole.where(F.col("upload_id").isNotNull())
    chunks = whole.where(F.col("upload_id").isNull() & F.col("run").rlike("-[0-9]{9}$")).select("run", "logged_at")
    chunks = chunks.withColumn("upload_id", F.regexp_replace("run", "-[0-9]{9}$", "")).join(uploads, "upload_id")
    lag = (F.unix_micros("logged_at") - F.unix_micros("received_at")) / 1e6
    return found.unionByName(chunks).select("run", "upload_id", "received_at", "logged_at", lag.alias("lag_seconds"))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each employee that a run wrote, with the time it was
    valid: from backups (at the run's time in the ledger) and from accepted
    upload lines (at the upload's arrival)."""
    t = TableFolder(spark, root)
    times = bounded_broadcast(run_times(t.runs).select("run", utc_instant("run_time").alias("valid_from")))
    saved = restorable_rows(t.employee_backups, EMPLOYEES).join(times, "run")
    lines = accepted_employee_lines(classified_from_folder(spark, root, [EMPLOYEES.name])).drop("upload_id")
    arrivals = bounded_broadcast(t.uploads.select(F.col("upload_id").alias("run"), F.col("received_at").alias("valid_from")))
    sent = latest_per_key(lines, [EMPLOYEES.key, "run"], ["line_no"]).join(arrivals, "run")
    columns = [*EMPLOYEES.stored_columns, "valid_from"]
    versions = saved.select(*columns).unionByName(sent.select(*columns))
    # An id has at most one version per run.
    following = Window.partitionBy(EMPLOYEES.key).orderBy("valid_from", "run")
    return versions.withColumn("valid_to", F.lead("valid_from").over(following))
