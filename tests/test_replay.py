"""Failures between steps and replayed micro-batches (all rows are made up)."""

import os

import pytest
from pyspark.sql import functions as F

import keyloom.plans.ingest as ingest_module
from keyloom.sources.files import read_archive
from keyloom.sources.tables import Workspace
from keyloom.spec import HIRED_EMPLOYEES
from keyloom.streaming import ingest_stream
from tests.test_pipelines import EXPECTED, backlog_tables, table


class Crash(RuntimeError):
    pass


def test_rerun_after_a_crash_before_the_ledger(spark, scratch, monkeypatch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    ws = Workspace(spark, os.path.join(scratch, "ws"))
    names = ["hired_employees", "jobs", "departments"]

    def crash(runs):
        raise Crash("lost before the ledger was written")

    with monkeypatch.context() as m:
        m.setattr(ingest_module, "ledger_rows", crash)
        with pytest.raises(Crash):
            ingest_module.ingest_uploads(spark, root, names, True, workspace=ws)
    # Nothing was logged, so the rerun applies every run again.
    assert spark.read.parquet(ws.path("ledger")).count() == 1
    result = ingest_module.ingest_uploads(spark, root, names, True, workspace=ws)
    assert table(result.tables["hired_employees"]) == EXPECTED
    ledger = result.ledger.groupBy("run_id").count()
    assert ledger.count() == 7 and ledger.where(F.col("count") > 1).count() == 0
    archive = read_archive(spark, ws.path("archive"), HIRED_EMPLOYEES)
    assert archive.count() == archive.dropDuplicates(["run", "line_no"]).count() == 4


def test_replayed_micro_batch_changes_nothing(spark, scratch):
    root = backlog_tables(spark, os.path.join(scratch, "in"))
    state = ingest_stream.start_stream_ingest(spark, root, Workspace(spark, os.path.join(scratch, "ws")))
    landing = state.ws.path("landing")
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    lines = spark.read.parquet(os.path.join(root, "upload_lines.parquet"))
    ingest_stream.land_upload_files(uploads, lines, landing)
    raw = spark.read.option("recursiveFileLookup", "true").text(landing).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    state.apply_batch(raw, 0)
    first = table(state.table("hired_employees"))
    state.apply_batch(raw, 0)
    assert table(state.table("hired_employees")) == first == EXPECTED
    assert spark.read.parquet(state.ws.path("ledger")).count() == 7
