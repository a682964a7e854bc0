"""Uploads without a single reject, and workspaces used again."""

import pytest
from pyspark.testing import assertDataFrameEqual

from keyloom.plans import ingest, validation
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.streaming.ingest_stream import land_upload_files, start_stream_ingest
from tests.builders import lines_of, upload, write_tables

JOBS, STAFF = "20250101T000000000001", "20250102T000000000002"


@pytest.fixture
def clean(spark, scratch):
    return write_tables(
        spark,
        scratch,
        uploads=[upload(JOBS, "jobs"), upload(STAFF, "hired_employees")],
        upload_lines=lines_of(JOBS, ["1,Nurse"]) + lines_of(STAFF, ["7,Ann,2024-01-01T00:00:00Z,3,1"]),
        departments=[(3, "Care", "r0")],
        runs=[],
    )


def test_uploads_without_rejects_are_applied(spark, clean):
    result = ingest.ingest_uploads(spark, clean, ["jobs", "hired_employees"], True)
    assert result.rejects.count() == 0
    assert [r.id for r in result.tables["hired_employees"].collect()] == [7]
    assert result.ledger.count() == 2


def test_second_call_on_a_workspace_changes_nothing(spark, clean):
    ws = Workspace.fresh(spark, "twice")
    first = ingest.ingest_uploads(spark, clean, ["jobs", "hired_employees"], True, workspace=ws)
    ledger, table = first.ledger.collect(), first.tables["hired_employees"].collect()
    second = ingest.ingest_uploads(spark, clean, ["jobs", "hired_employees"], True, workspace=ws)
    assertDataFrameEqual(second.ledger, ledger)
    assertDataFrameEqual(second.tables["hired_employees"], table)


def test_restarted_stream_keeps_its_ledger(spark, clean):
    t, ws = TableFolder(spark, clean), Workspace.fresh(spark, "restart")
    for upload_id in (JOBS, STAFF):
        state = start_stream_ingest(spark, clean, ws)
        land_upload_files(t.uploads.where(f"upload_id = '{upload_id}'"), t.upload_lines, ws.path("landing"))
        state.run(ws.path("landing"))
    assert sorted(r.run_id for r in spark.read.parquet(ws.path("ledger")).collect()) == [JOBS, STAFF]
    assert state.table("hired_employees").count() == 1


def test_distinct_estimates_stay_close_for_small_uploads(spark, scratch):
    ids = [f"2025010{1 + k // 500}T{k:012d}" for k in range(1500)]
    rows = [line for k, x in enumerate(ids) for line in lines_of(x, [f"{k * 100 + i},x" for i in range(19)])]
    folder = write_tables(spark, scratch, uploads=[upload(x, "hired_employees") for x in ids], upload_lines=rows)
    found = validation.approx_distinct_ids_per_upload(spark, folder).collect()
    assert all(abs(r.approx_ids - 19) <= 0.05 * 19 for r in found)
