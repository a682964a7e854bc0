"""Putting uploads right after the fact: which rejects were sent again, which
corrections a resent line undid, loading orphans once their parents exist, and
undoing a bad upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyloom.functions import field_at, strict_bigint
from keyloom.operators.joins import bounded_broadcast
from keyloom.operators.merge import latest_per_key
from keyloom.plans.backups import largest_run
from keyloom.plans.ingest import IngestResult, ingest, ingest_uploads
from keyloom.plans.validation import accepted_employee_lines, classified_from_folder
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.sources.uploads import known_uploads
from keyloom.spec import ENTITIES, HIRED_EMPLOYEES, TableSpec

EMPLOYEES = HIRED_EMPLOYEES


def first_fixes(lines: DataFrame) -> DataFrame:
    """``lines(upload_id, line_no, id, outcome)`` that were rejected and whose
    id a later upload got accepted, with the first such upload as ``fixed_by``.

    Lines are first reduced to one row per id and upload, so the window over
    an id holds at most a row per upload, however often a line repeats.
    """
    accepted = F.col("outcome") == "accepted"
    sent = lines.groupBy("id", "upload_id").agg(F.bool_or(accepted).alias("fixes"), F.bool_or(~accepted).alias("waits"))
    later = Window.partitionBy("id").orderBy(F.desc("upload_id")).rowsBetween(Window.unboundedPreceding, -1)
    fixes = sent.withColumn("fixed_by", F.min(F.when(F.col("fixes"), F.col("upload_id"))).over(later))
    fixes = fixes.where(F.col("waits") & F.col("fixed_by").isNotNull()).select("id", "upload_id", "fixed_by")
    return lines.where(~accepted).join(fixes, ["id", "upload_id"])


def reject_resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Rejected employee lines that a later upload fixed, and how long it took."""
    classified = classified_from_folder(spark, root, [EMPLOYEES.name])
    path = Workspace.fresh(spark, "resubmissions").path("lines")
    lines = classified.select("upload_id", "line_no", strict_bigint(field_at("fields", 1)).alias("id"), "outcome")
    lines.where(F.col("id").isNotNull()).write.parquet(path)
    received = TableFolder(spark, root).uploads.select("upload_id", F.unix_micros("received_at").alias("received"))
    received = bounded_broadcast(received)
    fixed_at = received.select(F.col("upload_id").alias("fixed_by"), F.col("received").alias("fixed"))
    fixed = first_fixes(spark.read.parquet(path)).join(received, "upload_id").join(fixed_at, "fixed_by")
    wait = (F.col("fixed") - F.col("received")) / 1e6
    return fixed.select("upload_id", "line_no", "id", F.col("outcome").alias("reason"), "fixed_by", wait.alias("wait_seconds"))


def lost_versions(lines: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Keys of ``lines(upload_id, line_no, key, values)`` whose newest change
    was undone by a line with older values.

    Gives the lost values, ``undone_run`` that sent them last, ``first_run``
    that first sent the values in force, and ``current_run`` that sent them
    last.  Lines are reduced to a row per key and version first, so a key that
    is sent over and over costs little.
    """
    place = F.struct("upload_id", "line_no")
    versions = lines.groupBy(key, *values).agg(F.max(place).alias("last"), F.min(place).alias("first"))
    current = versions.groupBy(key).agg(F.max(F.struct("last", "first")).alias("current"), F.count("*").alias("versions"))
    current = current.where("versions > 1").drop("versions")
    others = versions.join(current, key).where(F.col("last") < F.col("current.last"))
    lost = others.groupBy(key, "current").agg(F.max(F.struct("last", *values)).alias("lost")).where(F.col("current.first") < F.col("lost.last"))
    return lost.select(
        key,
        *[F.col(f"lost.{c}").alias(c) for c in values],
        F.col("lost.last.upload_id").alias("undone_run"),
        F.col("current.first.upload_id").alias("first_run"),
        F.col("current.last.upload_id").alias("current_run"),
    )


def undone_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Employees whose newest correction was undone by a resent older line,
    with the values that were lost."""
    lines = accepted_employee_lines(classified_from_folder(spark, root, [EMPLOYEES.name]))
    return lost_versions(lines, EMPLOYEES.key, [c for c in EMPLOYEES.field_names if c != EMPLOYEES.key])


def retry_orphans(result: IngestResult, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Check the orphans an ingest rejected against the tables it left.

    Returns the table of ``spec`` with the lines that now have their parents,
    and the lines that still wait.  A retried line keeps its run and its place
    in source order, so it never replaces a row that a later line wrote.  The
    retry is a batch of its own in the workspace: later batches build on it,
    and after a failure it is taken up where it stopped.
    """
    waiting = result.rejects.where((F.col("entity") == spec.name) & (F.col("reason") == "orphan"))
    waiting = waiting.select("run", "line_no", "entity", "text").dropDuplicates(["run", "line_no"])
    retried = ingest(waiting.limit(0), None, [spec.name], result.seeds, result.workspace, waiting=waiting)
    still = retried.rejects.where(F.col("batch") == retried.batch).select("run", "line_no", "failed_keys", "text")
    return retried.tables[spec.name].select(*spec.stored_columns), still


def orphan_retry(spark: SparkSession, root: str) -> DataFrame:
    """The employee table after all uploads, with the employees that arrived
    before their department or job."""
    result = ingest_uploads(spark, root, ENTITIES, parents_as_of_run=True)
    return retry_orphans(result, EMPLOYEES)[0]


def revert_run(table: DataFrame, before: DataFrame, archive: DataFrame, spec: TableSpec, run: str) -> DataFrame:
    """``table`` as if ``run`` had never been applied.

    Keys that ``run`` wrote last get the newest row that another run
    archived, else their row of ``before``, the table before any upload;
    keys found in neither go.
    """
    columns = spec.stored_columns
    reverted = F.coalesce(F.col(spec.lineage_column) == F.lit(run), F.lit(False))
    keys = bounded_broadcast(table.where(reverted).select(spec.key))
    stored = before.select(F.lit("").alias("sent"), F.lit(0).cast("bigint").alias("line_no"), *columns)
    sent = archive.where(~reverted).select(F.col(spec.lineage_column).alias("sent"), "line_no", *columns)
    older = stored.unionByName(sent).join(keys, spec.key, "left_semi")
    older = latest_per_key(older, spec.key, ["sent", "line_no"]).select(*columns)
    return table.where(~reverted).select(*columns).unionByName(older)


def revert_upload(spark: SparkSession, root: str) -> DataFrame:
    """Apply every employee upload, then undo the largest one."""
    t = TableFolder(spark, root)
    uploads = bounded_broadcast(known_uploads(t.uploads, [EMPLOYEES.name]).select("upload_id"))
    largest = largest_run(t.upload_lines.join(uploads, "upload_id", "left_semi"), "upload_id")
    result = ingest_uploads(spark, root, [EMPLOYEES.name], parents_as_of_run=False)
    return revert_run(result.tables[EMPLOYEES.name], t.hired_employees, result.archive(EMPLOYEES.name), EMPLOYEES, largest)
