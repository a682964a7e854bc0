"""Applying all uploads in one job equals applying them one at a time
(all rows are made up)."""

import os

from pyspark.sql import functions as F

from keyloom.plans import ingest
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.sources.uploads import entity_lines
from keyloom.spec import ENTITIES
from tests.test_pipelines import backlog_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def one_at_a_time_equals_one_job(spark, root, scratch):
    t = TableFolder(spark, root)
    together = ingest.ingest_uploads(spark, root, list(ENTITIES), True, workspace=Workspace(spark, os.path.join(scratch, "one")))

    ws = Workspace(spark, os.path.join(scratch, "each"))
    ingest.seed_ledger(t.runs, ws)
    seeds = {n: getattr(t, n) for n in ENTITIES}
    lines = entity_lines(t.uploads, t.upload_lines).withColumnRenamed("upload_id", "run")
    runs = t.uploads.select(F.col("upload_id").alias("run"), "entity")
    last = None
    for (upload,) in sorted(t.uploads.select("upload_id").collect()):
        last = ingest.ingest(
            lines.where(F.col("run") == upload), runs.where(F.col("run") == upload), list(ENTITIES), seeds, ws, True
        )
    assert last.batch == t.uploads.count() - 1
    for name in ENTITIES:
        assert rows(last.tables[name]) == rows(together.tables[name]), name
    assert rows(last.ledger.select("run_id", "process")) == rows(together.ledger.select("run_id", "process"))


def test_hand_written_uploads(spark, scratch):
    one_at_a_time_equals_one_job(spark, backlog_tables(spark, os.path.join(scratch, "in")), scratch)


def test_smallest_stored_tables(spark, data_root, scratch):
    one_at_a_time_equals_one_job(spark, os.path.join(data_root, "sf0.001"), scratch)
