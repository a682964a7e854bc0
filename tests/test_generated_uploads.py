"""Generated dirty uploads: Spark and the SQL statement agree on every
line, and the running summary survives a restart (all rows are made up)."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.plans import validation, validation_sql
from keyloom.sources.tables import Workspace
from keyloom.streaming import ingest_stream
from tests.builders import lines_of, upload, write_tables
from tests.compare import assert_same

ids = st.sampled_from(["1", "2", "007", "-3", "x", "", " 4", "3.0", "99999999999999999999", "12"])
names = st.sampled_from(["Ann", "", " ", '"Doe, J"', '"Say ""hi"""', "Zoë", "読科", "a,b"])
stamps = st.sampled_from(
    [
        "2021-11-07T02:48:42Z",
        "2021-11-07T02:48:42+05",
        "2021-11-07T02:48:42-0800",
        "2021-11-07T02:48:42+05:30",
        "2021-02-30T00:00:00Z",
        "2021-11-07",
        "",
        "2021-11-07T02:48:42z",
    ]
)
keys = st.sampled_from(["1", "2", "9", "", "x", "1.5", "02"])
employee = st.builds(lambda *f: ",".join(f), ids, names, stamps, keys, keys)
odd_line = st.sampled_from(["", "id,name,datetime,department_id,job_id", "1,2,3", "1,A,2021-11-07T02:48:42Z,1,1,extra", " "])
dimension = st.builds(lambda i, n: f"{i},{n}", ids, names)


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.one_of(employee, employee, odd_line), min_size=1, max_size=40),
    st.lists(st.one_of(dimension, odd_line), min_size=0, max_size=10),
)
def test_spark_and_sql_agree_on_generated_lines(spark, tmp_path_factory, facts, dims):
    folder = str(tmp_path_factory.mktemp("gen"))
    root = write_tables(
        spark,
        folder,
        uploads=[upload("u1", "hired_employees"), upload("u2", "jobs"), upload("u3", "departments")],
        upload_lines=lines_of("u1", facts) + lines_of("u2", dims) + lines_of("u3", dims),
        jobs=[(1, "Clerk", "r0"), (2, "Cook", "r0")],
        departments=[(1, "Sales", "r0")],
    )
    assert_same(validation.classify_rows(spark, root), root, validation_sql.CLASSIFY_ROWS_SQL)
    assert_same(validation.last_write_wins(spark, root), root, validation_sql.LAST_WRITE_WINS_SQL)


def test_running_summary_survives_a_restart(spark, scratch):
    lines = ["1,A,2021-11-07T02:48:42Z,1,1", "2,B,bad,1,1", "3,C,2021-11-07T02:48:42Z,9,1", "", "4,D"]
    root = write_tables(
        spark,
        os.path.join(scratch, "in"),
        uploads=[upload("u1", "hired_employees"), upload("u2", "hired_employees"), upload("u3", "jobs")],
        upload_lines=lines_of("u1", lines) + lines_of("u2", lines[:2]) + lines_of("u3", ["5,Cook", "x,Bad"]),
        jobs=[(1, "Clerk", "r0")],
        departments=[(1, "Sales", "r0")],
    )
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    upload_lines = spark.read.parquet(os.path.join(root, "upload_lines.parquet"))
    departments = spark.read.parquet(os.path.join(root, "departments.parquet"))
    jobs = spark.read.parquet(os.path.join(root, "jobs.parquet"))
    ws = Workspace(spark, os.path.join(scratch, "ws"))
    landing = ws.path("landing")
    ingest_stream.land_upload_files(uploads.where(F.col("upload_id") == "u1"), upload_lines, landing)
    ingest_stream.run_summary(spark, landing, departments, jobs, ws)
    # Stop, land the rest, restart: the first file must not be counted twice.
    ingest_stream.land_upload_files(uploads.where(F.col("upload_id") != "u1"), upload_lines, landing)
    ingest_stream.run_summary(spark, landing, departments, jobs, ws)
    got = {(r.entity, r.outcome): r.lines for r in ingest_stream.run_summary(spark, landing, departments, jobs, ws).collect()}
    assert got == {
        ("hired_employees", "accepted"): 2,
        ("hired_employees", "bad_timestamp"): 2,
        ("hired_employees", "orphan"): 1,
        ("hired_employees", "malformed"): 1,
        ("jobs", "accepted"): 1,
        ("jobs", "bad_type"): 1,
    }
