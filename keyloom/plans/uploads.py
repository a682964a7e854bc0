"""Jobs about uploads themselves: line counts, refusals, pending runs,
chunk numbering and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import chunk_run_id, entity_from_path, run_from_path
from keyloom.operators.chunks import DEFAULT_CHUNK_LINES, assign_chunks, chunk_summary, number_lines
from keyloom.operators.joins import bounded_broadcast
from keyloom.sources.files import write_chunks
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.sources.uploads import entity_lines, is_known_entity, known_uploads
from keyloom.spec import ENTITIES


def line_counts(upload_lines: DataFrame) -> DataFrame:
    """Per upload id: non-blank and blank line rows (a line of spaces is not blank)."""
    return upload_lines.groupBy("upload_id").agg(
        F.count_if(F.col("text") != "").alias("lines"),
        F.count_if(F.col("text") == "").alias("blank_lines"),
    )


def upload_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Data and blank lines of every upload, known entity or not."""
    t = TableFolder(spark, root)
    counts = line_counts(t.upload_lines)
    zero = F.lit(0).cast("bigint")
    return t.uploads.select("upload_id", "entity").join(counts, "upload_id", "left").select(
        "upload_id",
        "entity",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("blank_lines", zero).alias("blank_lines"),
    )


def refused_uploads(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Uploads naming no registered entity, with every line row counted."""
    refused = uploads.where(~F.coalesce(is_known_entity(), F.lit(False))).select("upload_id", "entity")
    ids = bounded_broadcast(refused.select("upload_id"))
    counts = upload_lines.join(ids, "upload_id", "left_semi").groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
    reason = F.when(F.col("entity").isNull() | (F.col("entity") == ""), F.lit("missing")).otherwise(F.lit("unknown"))
    return refused.join(counts, "upload_id", "left").select(
        "upload_id", "entity", reason.alias("reason"), F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines")
    )


def unknown_entity_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads every entry point must refuse, and why."""
    t = TableFolder(spark, root)
    return refused_uploads(t.uploads, t.upload_lines)


def pending_runs(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of known entities whose run the ledger has not logged."""
    t = TableFolder(spark, root)
    logged = bounded_broadcast(t.runs.select(F.col("run_id").alias("upload_id")).where(F.col("upload_id").isNotNull()).distinct())
    pending = known_uploads(t.uploads).join(logged, "upload_id", "left_anti")
    return pending.select(F.col("upload_id").alias("run"), "entity", "received_at")


def chunked_lines(uploads: DataFrame, upload_lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Non-blank lines of known entities with ordinal, chunk and chunk run."""
    lines = entity_lines(uploads, upload_lines)
    chunked = assign_chunks(number_lines(lines), chunk_lines)
    return chunked.withColumn("run", chunk_run_id("upload_id", "chunk"))


def assign_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal and chunk of every non-blank line of known entities."""
    t = TableFolder(spark, root)
    return chunked_lines(t.uploads, t.upload_lines).select("upload_id", "line_no", "ordinal", "chunk")


def land(chunked: DataFrame, landing_root: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Write every chunk as its own headered file and describe the chunks."""
    write_chunks(chunked, landing_root, ENTITIES, chunk_lines)
    summary = chunk_summary(chunked).withColumn("run", chunk_run_id("upload_id", "chunk"))
    return summary.select("entity", "upload_id", "chunk", "run", "first_line", "last_line", "lines")


def land_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Split uploads into chunks of at most 1000 data lines and land them."""
    t = TableFolder(spark, root)
    ws = Workspace.fresh(spark, "land")
    return land(chunked_lines(t.uploads, t.upload_lines), ws.path("landing"))


def lineage_of_paths(paths: DataFrame) -> DataFrame:
    """Entity and run of landed files, from their relative ``path``."""
    return paths.select("path", entity_from_path("path").alias("entity"), run_from_path("path").alias("run"))
