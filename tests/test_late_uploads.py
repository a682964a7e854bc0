"""Uploads and employees that come too late or too early (all rows are made up)."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from keyloom.plans import ingest
from keyloom.plans.corrections import retry_orphans
from keyloom.sources.files import read_archive
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.spec import ENTITIES, HIRED_EMPLOYEES
from keyloom.streaming import ingest_stream
from tests.test_pipelines import backlog_tables, table

# All employees have their department and job once every upload is in.
COMPLETE = [
    (1, "Ann", 1, 50, "2025-01-03-c"),
    (2, "Ben B", 1, 1, "2025-01-03-c"),
    (3, "Cy", 7, 60, "2025-01-05-e"),
    (4, "Di", 7, 1, "2025-01-05-e"),
    (9, None, None, None, "r0"),
]
ARCHIVED = [("2025-01-01-a", 1), ("2025-01-01-a", 2), ("2025-01-03-c", 1), ("2025-01-03-c", 2), ("2025-01-03-c", 3), ("2025-01-05-e", 1), ("2025-01-05-e", 2)]


def archived(ws):
    return sorted((r.run, r.line_no) for r in read_archive(ws.spark, ws.path("archive"), HIRED_EMPLOYEES).collect())


@pytest.mark.parametrize("order", ["fedcba", "cafbed"])
def test_any_order_of_arrival_ends_in_the_same_tables(spark, scratch, order):
    root, ws = backlog_tables(spark, os.path.join(scratch, "in")), Workspace(spark, os.path.join(scratch, "ws"))
    t, waited = TableFolder(spark, root), []
    for part in (order[:2], order[2:4], order[4:]):
        # Every part is taken up by a stream that knows only the workspace.
        state = ingest_stream.start_stream_ingest(spark, root, ws, late_uploads=True)
        here = t.uploads.where(F.substring("upload_id", -1, 1).isin(list(part)))
        ingest_stream.land_upload_files(here, t.upload_lines, ws.path("landing"))
        state.run(ws.path("landing"))
        waited.append(state.waiting().count())
    assert table(state.table("hired_employees")) == COMPLETE
    assert {(r.id, r.job, r.run) for r in state.table("jobs").collect()} == {(1, "Renamed", "2025-01-02-b"), (50, "Welder", "2025-01-02-b"), (60, "Baker", "2025-01-06-f")}
    assert archived(ws) == ARCHIVED
    assert waited[0] > 0 and waited[-1] == 0
    assert sorted(r.run_id for r in spark.read.parquet(ws.path("ledger")).collect()) == sorted(["r0", *[r.upload_id for r in t.uploads.collect()]])


def test_folded_changes_read_the_same(spark, scratch):
    root, ws = backlog_tables(spark, os.path.join(scratch, "in")), Workspace(spark, os.path.join(scratch, "ws"))
    seed = TableFolder(spark, root).jobs

    def rows(batch):
        return sorted(map(str, ingest.current_table(ws, "jobs", seed, batch).collect()))

    ingest.ingest_uploads(spark, root, ["jobs"], True, ws, before="2025-01-05")
    first = rows(1)
    ingest.fold_changes(ws, ["jobs"])
    assert rows(1) == first != rows(0)
    ingest.ingest_uploads(spark, root, ["jobs"], True, ws)
    both = rows(2)
    ingest.fold_changes(ws, ["jobs"])
    ingest.fold_changes(ws, ["jobs"])
    # Tables of earlier batches stay readable too.
    assert (rows(1), rows(2)) == (first, both) and both != first
    files = ingest.newest_changes(ws, ENTITIES["jobs"], 2).inputFiles()
    assert files and all("/folds/" in f for f in files)


def test_later_batches_keep_retried_employees(spark, scratch):
    root, ws = backlog_tables(spark, os.path.join(scratch, "in")), Workspace(spark, os.path.join(scratch, "ws"))
    result = ingest.ingest_uploads(spark, root, ENTITIES, True, workspace=ws)
    retried, waiting = retry_orphans(result, HIRED_EMPLOYEES)
    assert table(retried) == COMPLETE and waiting.count() == 0
    assert archived(ws) == ARCHIVED
    # Retrying again, and ingesting again, changes nothing.
    assert table(retry_orphans(result, HIRED_EMPLOYEES)[0]) == COMPLETE
    later = ingest.ingest_uploads(spark, root, ENTITIES, True, workspace=ws)
    assert later.batch == 3 and table(later.tables["hired_employees"]) == COMPLETE
    assert archived(ws) == ARCHIVED


def test_retried_employees_join_the_archive_beside_what_is_there(spark, scratch, monkeypatch):
    root, ws = backlog_tables(spark, os.path.join(scratch, "in")), Workspace(spark, os.path.join(scratch, "ws"))
    result = ingest.ingest_uploads(spark, root, ENTITIES, True, workspace=ws)
    files = set(glob.glob(ws.path("archive", "hired_employees", "run=*", "part-*")))

    def fail(*args):
        raise RuntimeError("disk full")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(ingest, "newest_rows", fail)
        retry_orphans(result, HIRED_EMPLOYEES)
    assert archived(ws) == ARCHIVED
    # The retry is taken up after the lines have joined: they do not join twice.
    assert table(retry_orphans(result, HIRED_EMPLOYEES)[0]) == COMPLETE
    assert archived(ws) == ARCHIVED
    assert files < set(glob.glob(ws.path("archive", "hired_employees", "run=*", "part-*")))
