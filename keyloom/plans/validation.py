"""Validation reports over the upload lines.

Every report here starts from one classification of the lines of known
entities against the stored dimension tables (see
``keyloom.operators.classify``), so they agree with each other and with
what the ingest jobs accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import csv_fields, field_at
from keyloom.operators.classify import REJECT_REASONS, accepted_rows, classify, parent_keys
from keyloom.operators.integrity import distinct_orphans as merge_orphans
from keyloom.operators.integrity import orphan_rows
from keyloom.operators.merge import latest_per_key
from keyloom.sources.tables import TableFolder
from keyloom.sources.uploads import entity_lines, known_uploads
from keyloom.spec import HIRED_EMPLOYEES

EMPLOYEES = HIRED_EMPLOYEES


def static_parents(departments: DataFrame, jobs: DataFrame) -> dict[str, DataFrame]:
    return {"departments": parent_keys(departments), "jobs": parent_keys(jobs)}


def classified_lines(uploads, upload_lines, departments, jobs, names=None) -> DataFrame:
    """Non-blank lines of known entities with their outcome."""
    lines = entity_lines(uploads, upload_lines, names)
    return classify(lines, static_parents(departments, jobs))


def classified_from_folder(spark: SparkSession, root: str, names=None) -> DataFrame:
    """Classified lines of the tables under ``root``, against its dimensions."""
    t = TableFolder(spark, root)
    return classified_lines(t.uploads, t.upload_lines, t.departments, t.jobs, names)


def accepted_employee_lines(classified: DataFrame) -> DataFrame:
    """Typed accepted employee lines, before any per-id reduction."""
    return accepted_rows(classified, EMPLOYEES, keep=("upload_id", "line_no"))


def employee_lines(spark: SparkSession, root: str, *parents: str) -> DataFrame:
    """Classified employee lines, checked against these parent tables only, so
    that no other is read."""
    t = TableFolder(spark, root)
    lines = entity_lines(t.uploads, t.upload_lines, [EMPLOYEES.name])
    return classify(lines, {name: parent_keys(getattr(t, name)) for name in parents}, [EMPLOYEES], partial=True)


# ---------------------------------------------------------------- jobs


def classify_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every non-blank line of every known entity."""
    return classified_from_folder(spark, root).select("upload_id", "line_no", "entity", "outcome", "failed_keys")


def headerless_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Employee lines bound to the entity's field names by position, as text."""
    t = TableFolder(spark, root)
    lines = entity_lines(t.uploads, t.upload_lines, [EMPLOYEES.name]).withColumn("fields", csv_fields("text"))
    return lines.select(
        "upload_id",
        "line_no",
        F.size("fields").cast("int").alias("field_count"),
        *[field_at("fields", i + 1).alias(c) for i, c in enumerate(EMPLOYEES.field_names)],
    )


def reject_report_of(classified: DataFrame, spec=EMPLOYEES) -> DataFrame:
    """Rejected lines of one entity with reason and raw text, for resubmission."""
    rejected = classified.where((F.col("entity") == spec.name) & (F.col("outcome") != "accepted"))
    return rejected.select(
        "upload_id",
        "line_no",
        F.col("upload_id").alias("run"),
        F.col("outcome").alias("reason"),
        "failed_keys",
        "text",
    )


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected employee line, so it can be fixed and sent again."""
    return reject_report_of(classified_from_folder(spark, root, [EMPLOYEES.name]))


def summary_by_run(classified: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per run of a known entity: non-blank lines and the count per outcome."""
    counts = classified.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("accepted",) + REJECT_REASONS],
    )
    heads = known_uploads(uploads).select("upload_id", "entity")
    out = heads.join(counts, "upload_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("upload_id").alias("run"),
        "entity",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("lines", "accepted") + REJECT_REASONS],
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected line counts, per reason, for every run."""
    t = TableFolder(spark, root)
    classified = classified_lines(t.uploads, t.upload_lines, t.departments, t.jobs)
    return summary_by_run(classified, t.uploads)


def null_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of employee lines of the right width with an empty field."""
    nulls = employee_lines(spark, root).where(F.col("outcome") == "null_field")
    return nulls.select(
        "upload_id",
        "line_no",
        F.col("upload_id").alias("run"),
        F.when(field_at("fields", 1) != "", field_at("fields", 1)).alias("id"),
    )


def orphan_job_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows naming an unknown job."""
    return orphan_rows(employee_lines(spark, root, "jobs"), EMPLOYEES, "job_id")


def orphan_department_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employee rows naming an unknown department."""
    return orphan_rows(employee_lines(spark, root, "departments"), EMPLOYEES, "department_id")


def distinct_orphans(spark: SparkSession, root: str) -> DataFrame:
    """The orphan report: each distinct orphan row once, with the keys it failed."""
    return merge_orphans(classified_from_folder(spark, root, [EMPLOYEES.name]), EMPLOYEES)


def orphan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Run and id of every distinct orphan row."""
    return distinct_orphans(spark, root).select("run", "id")


def preview(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """The first accepted employee lines by (id, upload_id, line_no)."""
    accepted = accepted_employee_lines(classified_from_folder(spark, root, [EMPLOYEES.name]))
    first = accepted.orderBy("id", "upload_id", "line_no").limit(rows)
    return first.select("run", *EMPLOYEES.field_names)


def newest_accepted(classified: DataFrame, spec=EMPLOYEES) -> DataFrame:
    """Per id, the accepted line an upsert applies: greatest upload_id, then line_no."""
    accepted = accepted_rows(classified, spec, keep=("upload_id", "line_no"))
    newest = latest_per_key(accepted, spec.key, ["upload_id", "line_no"])
    return newest.select(*spec.stored_columns)


def last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """One accepted employee row per id: the newest in source order."""
    return newest_accepted(classified_from_folder(spark, root, [EMPLOYEES.name]))


def conflicting_updates(spark: SparkSession, root: str) -> DataFrame:
    """Ids sent with differing values among accepted lines, and the winning run."""
    accepted = accepted_employee_lines(classified_from_folder(spark, root, [EMPLOYEES.name]))
    values = F.struct(*[F.col(c) for c in EMPLOYEES.field_names if c != EMPLOYEES.key])
    per_id = accepted.groupBy("id").agg(
        F.count_distinct(values).alias("versions"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("upload_id").alias("uploads"),
        F.max(F.struct("upload_id", "line_no")).alias("_winner"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "id", "versions", "lines", "uploads", F.col("_winner.upload_id").alias("winning_run")
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines sent more than once, byte for byte, per entity."""
    t = TableFolder(spark, root)
    lines = entity_lines(t.uploads, t.upload_lines)
    grouped = lines.groupBy("entity", "text").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("upload_id").alias("uploads"),
        F.min("upload_id").alias("first_upload"),
        F.max("upload_id").alias("last_upload"),
    )
    return grouped.where(F.col("occurrences") >= 2)


def approx_distinct_ids_per_upload(spark: SparkSession, root: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct ids per employee upload, from the raw first field."""
    t = TableFolder(spark, root)
    lines = entity_lines(t.uploads, t.upload_lines, [EMPLOYEES.name])
    first = F.substring_index("text", ",", 1)
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(first != "", first), log_buckets)).cast("double").alias("approx_ids"),
    )
