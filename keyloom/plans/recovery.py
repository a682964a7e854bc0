"""Rebuilding lost tables from a backup and the archive of later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.plans.backups import backup, new_backup_id
from keyloom.plans.ingest import entity_rows, ingest_uploads, replay_archive
from keyloom.sources.files import read_archive, read_backup
from keyloom.sources.tables import Workspace
from keyloom.spec import ENTITIES, TableSpec

#: Uploads from this id on arrive after the backup.
BACKUP_BEFORE = "2026"


def recover_table(spark: SparkSession, store: str, backup_id: str, archive: str, spec: TableSpec, since: str) -> DataFrame:
    """The table of ``spec`` from its rows in one backup and the archived runs
    from ``since`` on, applied in ascending order.

    Archived lines were accepted once and are not checked again.  Only the
    folders of that backup and of those runs are read.
    """
    saved = read_backup(spark, store, spec.name, spec.stored_schema).where(F.col("backup_id") == backup_id).select(*spec.stored_columns)
    later = read_archive(spark, archive, spec).where(F.col(spec.lineage_column) >= since)
    return replay_archive(later, spec, target=saved)


def recover_tables(spark: SparkSession, root: str, moment: str = BACKUP_BEFORE) -> DataFrame:
    """Apply the uploads before ``moment``, back up all tables, apply the
    rest, then rebuild the tables from the backup and the archive alone."""
    ws = Workspace.fresh(spark, "recovery")
    store, backup_id = ws.path("store"), new_backup_id()
    saved = ingest_uploads(spark, root, ENTITIES, True, ws, before=moment)
    for name, spec in ENTITIES.items():
        backup(saved.tables[name], store, spec, backup_id)
    ingest_uploads(spark, root, ENTITIES, True, ws)
    return entity_rows({name: recover_table(spark, store, backup_id, ws.path("archive"), spec, moment) for name, spec in ENTITIES.items()})
