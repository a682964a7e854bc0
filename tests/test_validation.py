"""Line validation on hand-written uploads (all rows are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from keyloom.plans import ingest, validation
from tests.builders import lines_of, upload, write_tables

UTC = dt.timezone.utc

EMPLOYEE_LINES = [
    ("1,Ada,2021-11-07T02:48:42Z,1,1", "accepted", None),
    ('2,"O\'Neil, ""Sam""",2021-11-07T02:48:42+05,2,2', "accepted", None),
    ("3, ,2021-11-07T02:48:42+0530,1,002", "accepted", None),
    ("4,,2021-11-07T02:48:42Z,1,1", "null_field", None),
    (",Bo,2021-11-07T02:48:42Z,1,1", "null_field", None),
    ('6,"",junk,9,9', "null_field", None),
    ("7,Cy,2021-02-30T00:00:00Z,1,1", "bad_timestamp", None),
    ("8,Di,2021-11-07T02:48:42,1,1", "bad_timestamp", None),
    ("9,Ed,2021-11-07T02:48:42+05:30,1,1", "bad_timestamp", None),
    ("x,Flo,2021-11-07T02:48:42Z,1,1", "bad_type", None),
    ("11,Gil,2021-11-07T02:48:42Z,1,9", "orphan", "job_id"),
    ("12,Hal,2021-11-07T02:48:42Z,9,1", "orphan", "department_id"),
    ("13,Io,2021-11-07T02:48:42Z,9,9", "orphan", "department_id,job_id"),
    ("14,Jo,2021-11-07T02:48:42Z,1,1.9", "orphan", "job_id"),
    ("15,Kit,2021-11-07T02:48:42Z,1", "malformed", None),
    ("16,Lu,2021-11-07T02:48:42Z,1,1,extra", "malformed", None),
    ("id,name,datetime,department_id,job_id", "bad_timestamp", None),
    ("1,Ada II,2022-01-01T00:00:00Z,2,1", "accepted", None),
    ("17,Ty,2021-11-07T02:48:42z,1,1", "bad_timestamp", None),
    ("18,Ul,2021-11-07T02:48:42-0800,1,1", "accepted", None),
    ("19,Vi,2021-11-07T02:48:42Z, 1,1", "orphan", "department_id"),
    ("007,Wu,2021-11-07T02:48:42Z,1,1", "accepted", None),
    ("99999999999999999999,Xi,2021-11-07T02:48:42Z,1,1", "bad_type", None),
]


def golden_tables(spark, folder):
    texts = [t for t, _, _ in EMPLOYEE_LINES]
    return write_tables(
        spark,
        folder,
        uploads=[upload("u1", "hired_employees"), upload("u2", "Hired_Employees"), upload("u3", "jobs")],
        upload_lines=lines_of("u1", texts[:10] + [""] + texts[10:]) + lines_of("u2", texts[:3]) + lines_of("u3", ["5,Cook", "6", ""]),
        jobs=[(1, "Engineer", "r0"), (2, "Analyst", "r0")],
        departments=[(1, "Sales", "r0"), (2, "Legal", "r0")],
    )


def test_outcomes_follow_the_first_failing_check(spark, scratch):
    root = golden_tables(spark, scratch)
    got = {(r.upload_id, r.line_no): (r.entity, r.outcome, r.failed_keys) for r in validation.classify_rows(spark, root).collect()}
    employee_rows = [v for k, v in sorted(got.items()) if k[0] == "u1"]
    assert employee_rows == [("hired_employees", o, f) for _, o, f in EMPLOYEE_LINES]
    # The blank line gets no outcome, the wrongly cased entity is refused.
    assert ("u1", 11) not in got
    assert not any(k[0] == "u2" for k in got)
    assert got[("u3", 1)] == ("jobs", "accepted", None)
    assert got[("u3", 2)] == ("jobs", "malformed", None)


def test_ingest_keeps_newest_accepted_row_per_id(spark, scratch):
    root = golden_tables(spark, scratch)
    table = {r.id: r for r in ingest.ingest_hired_employees(spark, root).collect()}
    assert sorted(table) == [1, 2, 3, 7, 18]
    assert table[1].name == "Ada II" and table[1].run == "u1"
    assert table[2].name == 'O\'Neil, "Sam"'
    assert table[2].datetime.replace(tzinfo=None) == dt.datetime(2021, 11, 6, 21, 48, 42)
    assert table[3].name == " " and table[3].job_id == 2
    assert table[18].datetime.replace(tzinfo=None) == dt.datetime(2021, 11, 7, 10, 48, 42)


def test_input_lines_equal_accepted_plus_rejected(spark, scratch):
    root = golden_tables(spark, scratch)
    result = ingest.ingest_uploads(spark, root, ["hired_employees"], parents_as_of_run=False)
    rejected = result.rejects.count()
    accepted = result.archive("hired_employees").count()
    assert rejected + accepted == len(EMPLOYEE_LINES)
    assert rejected == sum(1 for _, o, _ in EMPLOYEE_LINES if o != "accepted")
    reasons = {r.reason for r in result.rejects.collect()}
    assert reasons == {"null_field", "bad_timestamp", "bad_type", "orphan", "malformed"}


def test_reports_agree_with_classification(spark, scratch):
    root = golden_tables(spark, scratch)
    assert validation.null_row_ids(spark, root).count() == 3
    assert sorted(r.id for r in validation.null_row_ids(spark, root).collect() if r.id) == ["4", "6"]
    jobs = sorted(r.id for r in validation.orphan_job_rows(spark, root).collect())
    deps = sorted(r.id for r in validation.orphan_department_rows(spark, root).collect())
    assert jobs == [11, 13, 14] and deps == [12, 13, 19]
    merged = {r.id: r.failed_keys for r in validation.distinct_orphans(spark, root).collect()}
    assert merged == {11: "job_id", 12: "department_id", 13: "department_id,job_id", 14: "job_id", 19: "department_id"}
    summary = validation.validation_summary(spark, root).where(F.col("run") == "u1").first()
    assert summary.lines == len(EMPLOYEE_LINES)
    assert summary.accepted + summary.malformed + summary.null_field + summary.bad_timestamp + summary.bad_type + summary.orphan == summary.lines


def test_values_that_end_in_a_line_end_are_refused(spark, scratch):
    texts = ["1,Ann,2021-11-07T02:48:42Z,1,1\r", "2\r,Ben,2021-11-07T02:48:42Z,1,1", "3,Cy,2021-11-07T02:48:42Z\n,1,1", "4\n,Di,2021-11-07T02:48:42Z,1,1"]
    parents = {"jobs": [(1, "Clerk", "r0")], "departments": [(1, "Sales", "r0")]}
    root = write_tables(spark, scratch, uploads=[upload("u1", "hired_employees")], upload_lines=lines_of("u1", texts), **parents)
    outcomes = {r.line_no: (r.outcome, r.failed_keys) for r in validation.classify_rows(spark, root).collect()}
    assert outcomes == {1: ("orphan", "job_id"), 2: ("bad_type", None), 3: ("bad_timestamp", None), 4: ("bad_type", None)}


def test_reports_read_only_the_parents_they_need(spark, scratch):
    root = golden_tables(spark, scratch)
    reads = {job: validation_reads(job(spark, root)) for job in (validation.null_row_ids, validation.orphan_job_rows, validation.orphan_department_rows)}
    assert list(reads.values()) == [set(), {"jobs"}, {"departments"}]


def validation_reads(df) -> set[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString() + " ".join(df.inputFiles())
    return {name for name in ("jobs", "departments") if f"{name}.parquet" in plan}
