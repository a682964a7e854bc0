"""The step-by-step operators accept exactly what ``classify`` accepts
(all rows are made up)."""

import os

from pyspark.sql import functions as F

from keyloom.operators import clean
from keyloom.plans import validation
from keyloom.sources.files import csv_scan
from keyloom.spec import HIRED_EMPLOYEES
from tests.test_validation import EMPLOYEE_LINES, golden_tables


def test_step_chain_accepts_what_classify_accepts(spark, scratch):
    root = golden_tables(spark, os.path.join(scratch, "in"))
    # Land the employee upload as a headered CSV file, as an upload route would.
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    with open(os.path.join(folder, "u1.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(HIRED_EMPLOYEES.field_names) + "\n")
        fh.write("\n".join(t for t, _, _ in EMPLOYEE_LINES) + "\n")
    raw = csv_scan(spark, folder, HIRED_EMPLOYEES)
    assert raw.count() == len(EMPLOYEE_LINES)
    assert raw.where(F.col("field_count") != 5).count() == 2
    rows = clean.tag_run(raw.where(F.col("field_count") == 5).drop("field_count", "file_path", "line_no"), "u1")
    rows = clean.empty_to_null_columns(rows)
    assert clean.any_null_rows(rows).count() == 3
    rows = clean.drop_null_rows(rows)
    rows = clean.drop_bad_timestamps(clean.parse_timestamps(rows, HIRED_EMPLOYEES), HIRED_EMPLOYEES)
    rows = clean.drop_null_rows(clean.cast_to_schema(rows, HIRED_EMPLOYEES), ["id"])
    jobs = clean.dimension_keys(spark.read.parquet(os.path.join(root, "jobs.parquet")), "id", "job_id")
    deps = clean.dimension_keys(spark.read.parquet(os.path.join(root, "departments.parquet")), "id", "department_id")
    orphans = clean.distinct_rows(
        clean.union_orphans(clean.rows_without_parent(rows, jobs, "job_id"), clean.rows_without_parent(rows, deps, "department_id"))
    )
    valid = clean.rows_with_parent(clean.rows_with_parent(rows, jobs, "job_id"), deps, "department_id")
    expected = validation.accepted_employee_lines(validation.classified_from_folder(spark, root, ["hired_employees"]))
    expected = expected.where(F.col("upload_id") == "u1").select(*HIRED_EMPLOYEES.stored_columns)
    assert sorted(valid.select(*HIRED_EMPLOYEES.stored_columns).collect()) == sorted(expected.collect())
    assert sorted(orphans.select("id").collect()) == sorted(
        validation.orphan_ids(spark, root).where(F.col("run") == "u1").select("id").collect()
    )
