"""Ingest, stream and database pipelines on hand-written uploads (all rows
are made up)."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keyloom.plans import ingest
from keyloom.plans.uploads import chunked_lines, land
from keyloom.sources.files import read_archive
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.spec import HIRED_EMPLOYEES
from keyloom.streaming import ingest_stream
from tests.builders import lines_of, upload, write_tables


def backlog_tables(spark, folder):
    return write_tables(
        spark,
        folder,
        uploads=[
            upload("2025-01-01-a", "hired_employees"),
            upload("2025-01-02-b", "jobs"),
            upload("2025-01-03-c", "hired_employees"),
            upload("2025-01-04-d", "departments"),
            upload("2025-01-05-e", "hired_employees"),
            upload("2025-01-06-f", "jobs"),
        ],
        upload_lines=(
            lines_of("2025-01-01-a", ["1,Ann,2021-01-01T00:00:00Z,1,50", "2,Ben,2021-01-01T00:00:00Z,1,1"])
            + lines_of("2025-01-02-b", ["50,Welder", "1,Renamed"])
            + lines_of("2025-01-03-c", ["1,Ann,2021-01-01T00:00:00Z,1,50", "3,Cy,2021-01-01T00:00:00Z,7,1", "2,Ben B,2021-01-01T00:00:00Z,1,1", ""])
            + lines_of("2025-01-04-d", ["7,Ops"])
            + lines_of("2025-01-05-e", ["3,Cy,2021-01-01T00:00:00Z,7,60", "4,Di,2021-01-01T00:00:00Z,7,1"])
            + lines_of("2025-01-06-f", ["60,Baker"])
        ),
        hired_employees=[(2, "Old Ben", None, 1, 1, "r0"), (9, None, None, None, None, "r0")],
        jobs=[(1, "Clerk", "r0")],
        departments=[(1, "Sales", "r0")],
        runs=[("r0", "upload_jobs", None)],
    )


def table(df):
    return sorted((r.id, r.name, r.department_id, r.job_id, r.run) for r in df.collect())


EXPECTED = [
    (1, "Ann", 1, 50, "2025-01-03-c"),
    (2, "Ben B", 1, 1, "2025-01-03-c"),
    (4, "Di", 7, 1, "2025-01-05-e"),
    (9, None, None, None, "r0"),
]


def test_backlog_checks_parents_as_they_stood(spark, scratch):
    root = backlog_tables(spark, scratch)
    # Job 50 arrives after upload a and before c; job 60 only after e.
    assert table(ingest.ingest_backlog(spark, root)) == EXPECTED


def test_rerun_changes_nothing(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    ws = Workspace(spark, os.path.join(scratch, "ws"))
    names = ["hired_employees", "jobs", "departments"]
    first = ingest.ingest_uploads(spark, root, names, True, workspace=ws)
    after_first = table(first.tables["hired_employees"])
    archive_rows = first.archive("hired_employees").count()
    # A second ingest of the same uploads on the same workspace skips every
    # logged run and starts from the tables the first one wrote.
    second = ingest.ingest_uploads(spark, root, names, True, workspace=ws)
    assert (first.batch, second.batch) == (0, 1)
    assert table(second.tables["hired_employees"]) == after_first == EXPECTED
    assert second.ledger.count() == 7
    assert read_archive(spark, ws.path("archive"), HIRED_EMPLOYEES).count() == archive_rows


def test_ledger_logs_each_run_once_even_without_accepted_lines(spark, scratch):
    root = backlog_tables(spark, scratch)
    ledger = ingest.run_ledger(spark, root).collect()
    assert sorted(r.run_id for r in ledger) == sorted(["r0", "2025-01-01-a", "2025-01-02-b", "2025-01-03-c", "2025-01-04-d", "2025-01-05-e", "2025-01-06-f"])
    assert {r.process for r in ledger if r.run_id == "2025-01-04-d"} == {"upload_departments"}


def test_archive_keeps_every_accepted_line_and_replays_to_newest(spark, scratch):
    root = backlog_tables(spark, scratch)
    # Checked against the dimensions as given, only employee 2 is accepted, twice.
    assert sorted((r.id, r.run) for r in ingest.processed_archive(spark, root).collect()) == [
        (2, "2025-01-01-a"),
        (2, "2025-01-03-c"),
    ]
    replay = sorted((r.id, r.name, r.run) for r in ingest.archive_replay(spark, root).collect())
    assert replay == [(2, "Ben B", "2025-01-03-c")]


def test_stream_restart_ends_where_the_batch_ends(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    state = ingest_stream.start_stream_ingest(spark, root, Workspace(spark, os.path.join(scratch, "ws")))
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    lines = spark.read.parquet(os.path.join(root, "upload_lines.parquet"))
    landing = state.ws.path("landing")
    early = uploads.where(F.col("upload_id") < "2025-01-04")
    late = uploads.where(F.col("upload_id") >= "2025-01-04")
    ingest_stream.land_upload_files(early, lines, landing)
    state.run(landing)
    # Stop, land the rest, restart from the same checkpoint.
    ingest_stream.land_upload_files(late, lines, landing)
    state.run(landing)
    state.run(landing)
    assert table(state.table("hired_employees")) == EXPECTED
    assert state.spark.read.parquet(state.ws.path("ledger")).count() == 7


@pytest.mark.parametrize("uploads_per_batch", [1, 4])
def test_stream_applies_uploads_in_order(spark, scratch, uploads_per_batch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    state = ingest_stream.start_stream_ingest(spark, root, Workspace(spark, os.path.join(scratch, "ws")))
    t = TableFolder(spark, root)
    state.run_in_order(t.uploads, t.upload_lines, uploads_per_batch)
    assert ingest.next_batch(state.ws) == -(-6 // uploads_per_batch)
    assert table(state.table("hired_employees")) == EXPECTED


def test_stream_refuses_an_upload_older_than_those_applied(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    state = ingest_stream.start_stream_ingest(spark, root, Workspace(spark, os.path.join(scratch, "ws")))
    t = TableFolder(spark, root)
    state.run_in_order(t.uploads.where("upload_id > '2025-01-02'"), t.upload_lines)
    with pytest.raises(StreamingQueryException, match="2025-01-01-a arrived after run 2025-01-06-f"):
        state.run_in_order(t.uploads.where("upload_id < '2025-01-02'"), t.upload_lines)


def test_a_small_batch_writes_only_the_rows_it_changes(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    staff = spark.range(100, 1100).selectExpr("id", "'Eve' name", "timestamp'2021-01-01' datetime", "1L department_id", "1L job_id", "'r0' run")
    ws = Workspace(spark, os.path.join(scratch, "ws"))
    ingest.seed_ledger(TableFolder(spark, root).runs, ws)
    line = spark.createDataFrame([("u1", 1, "hired_employees", "100,Eva,2021-01-01T00:00:00Z,1,1")], "run string, line_no long, entity string, text string")
    seeds = {"hired_employees": staff, "jobs": TableFolder(spark, root).jobs, "departments": TableFolder(spark, root).departments}
    result = ingest.ingest(line, None, ["hired_employees"], seeds, ws)
    assert spark.read.option("recursiveFileLookup", "true").parquet(ws.path("changes")).count() == 1
    assert result.tables["hired_employees"].where("name = 'Eve'").count() == 999


def test_landed_chunks_end_like_the_backlog(spark, scratch):
    root = backlog_tables(spark, scratch)
    got = table(ingest.ingest_landed_chunks(spark, root))
    assert got == [(i, n, d, j, r if r == "r0" else r + "-000000001") for i, n, d, j, r in EXPECTED]


def test_chunk_files_are_headered_and_verbatim(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    lines = spark.read.parquet(os.path.join(root, "upload_lines.parquet"))
    landing = os.path.join(scratch, "landing")
    land(chunked_lines(uploads, lines), landing).count()
    folder = os.path.join(landing, "entity=hired_employees", "run=2025-01-03-c-000000001")
    [name] = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:4] == [
            "id,name,datetime,department_id,job_id",
            "1,Ann,2021-01-01T00:00:00Z,1,50",
            "3,Cy,2021-01-01T00:00:00Z,7,1",
            "2,Ben B,2021-01-01T00:00:00Z,1,1",
        ]
