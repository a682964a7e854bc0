"""Retries and reverts can be repeated, and instants ignore the session's zone."""

import datetime as dt

from pyspark.sql import functions as F

from keyloom.functions import utc_date, utc_instant
from keyloom.plans.corrections import first_fixes, revert_run
from keyloom.spec import JOBS


def test_revert_restores_other_runs_then_stored_rows_and_can_be_repeated(spark):
    before = spark.createDataFrame([(1, "old", "seed"), (2, "kept", "seed")], JOBS.stored_schema)
    rows = "line_no long, id long, job string, run string"
    archive = spark.createDataFrame(
        [(1, 1, "bad", "r2"), (2, 3, "bad", "r2"), (3, 4, "bad", "r2"), (1, 3, "first", "r1"), (2, 3, "second", "r1")], rows
    )
    table = spark.createDataFrame([(1, "bad", "r2"), (2, "kept", "seed"), (3, "bad", "r2"), (4, "bad", "r2")], JOBS.stored_schema)
    once = revert_run(table, before, archive, JOBS, "r2")
    want = {(1, "old", "seed"), (2, "kept", "seed"), (3, "second", "r1")}
    assert {tuple(r) for r in once.collect()} == want
    assert {tuple(r) for r in revert_run(once, before, archive, JOBS, "r2").collect()} == want


def test_first_fix_is_the_next_upload_that_was_accepted(spark):
    lines = spark.createDataFrame(
        [
            ("u1", 1, 7, "orphan"), ("u1", 2, 7, "orphan"), ("u1", 3, 7, "accepted"), ("u2", 1, 7, "bad_type"),
            ("u3", 1, 7, "accepted"), ("u4", 1, 7, "accepted"), ("u5", 1, 7, "orphan"), ("u1", 4, 8, "orphan"),
        ],
        "upload_id string, line_no long, id long, outcome string",
    )
    found = {(r.upload_id, r.line_no, r.fixed_by) for r in first_fixes(lines).collect()}
    assert found == {("u1", 1, "u3"), ("u1", 2, "u3"), ("u2", 1, "u3")}


def test_utc_helpers_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day.
        wall = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00.000001' AS at")
        row = wall.select(F.unix_micros(utc_instant("at")).alias("micros"), utc_date(utc_instant("at")).alias("day")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.micros == 1741487400000001
    assert row.day == dt.date(2025, 3, 9)
