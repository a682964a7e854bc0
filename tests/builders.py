"""Small input tables built by the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

SCHEMAS = {
    "uploads": "upload_id string, entity string, sender string, content_type string, line_end string, "
    "final_newline boolean, received_at timestamp",
    "upload_lines": "upload_id string, line_no bigint, text string",
    "hired_employees": "id bigint, name string, datetime timestamp, department_id bigint, job_id bigint, run string",
    "departments": "id bigint, department string, run string",
    "jobs": "id bigint, job string, run string",
    "runs": "run_id string, process string, timestamp timestamp_ntz",
    "upload_runs": "run_id string, process string, timestamp timestamp_ntz",
    "employee_backups": "id bigint, name string, datetime timestamp, department_id bigint, job_id bigint, run string, "
    "backup_id string, written_at timestamp",
}

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def upload(upload_id: str, entity: str | None, line_end: str = "LF", final_newline: bool = True):
    return (upload_id, entity, "test-client", "text/csv", line_end, final_newline, T0)


def lines_of(upload_id: str, texts: list[str]):
    return [(upload_id, i + 1, t) for i, t in enumerate(texts)]


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write every table named in ``SCHEMAS`` (missing ones empty) as
    ``<folder>/<name>.parquet`` and return ``folder``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
