"""Ingest uploads as their files land.

Each upload arrives as one headerless CSV file under
``<landing>/entity=<entity>/run=<run>/``.  A Structured Streaming file
source reads new files with a fixed text schema.  Unless late uploads
are allowed, uploads land in ascending ranges, each of them one micro-batch,
since the source itself orders files by their age and not by their run.  Every micro-batch is
applied with ``keyloom.plans.ingest.ingest``, which checks each fact line
against the dimensions as they stood when its run was applied (earlier
micro-batches included).

Restart safety: the stream's checkpoint records which files each
micro-batch took, and micro-batch ``n`` is ingest batch ``n`` (see
``keyloom.plans.ingest``): it records its runs before touching a table,
reads only what earlier micro-batches changed and writes its own changes
as ``changes/<entity>/batch=<n>``.  Replaying a micro-batch therefore
rewrites the same changes; rejects and the archive replace their own
runs and the ledger only gains runs it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions import entity_from_path, run_from_path
from keyloom.operators.chunks import number_file_lines
from keyloom.operators.classify import classify, parent_keys
from keyloom.plans.ingest import current_table, entity_rows, ingest, next_batch, seed_ledger, waiting_lines
from keyloom.sources.files import replacing_folders, spread
from keyloom.sources.tables import TableFolder, Workspace, many_folders
from keyloom.sources.uploads import entity_lines, known_uploads
from keyloom.spec import ENTITIES, get_spec

#: Lines landed and applied together, about, when uploads are applied in order.
#: A micro-batch takes some 15 s however few they are.
LINES_PER_BATCH = 10_000_000
#: Parts in which ``stream_late_uploads`` lets the uploads arrive.
ARRIVALS = 3


def land_upload_files(uploads: DataFrame, upload_lines: DataFrame, landing: str) -> None:
    """Write every upload of a known entity as one file, lines in order.

    One file per upload means one writer per upload; lines stream through
    it in order and are never gathered in memory.
    """
    lines = entity_lines(uploads, upload_lines, keep_blank=True).withColumnRenamed("upload_id", "run")
    files = spread(lines, "entity", "run").sortWithinPartitions("entity", "run", "line_no")
    replacing_folders(files.select("entity", "run", "text")).partitionBy("entity", "run").text(landing)


def landed_stream(spark: SparkSession, landing: str) -> DataFrame:
    """New landed files as a stream of raw lines with their file path."""
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    return reader.text(landing).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def lines_of_files(raw: DataFrame) -> DataFrame:
    """Number the lines of each file of one micro-batch and take entity and
    run from its path."""
    numbered = number_file_lines(raw, entity_from_path("file_path").alias("entity"), run_from_path("file_path").alias("run"))
    return numbered.select("entity", "run", F.col("ordinal").alias("line_no"), "text")


class StreamIngest:
    """The state of one streaming ingest: seed tables and workspace.

    Micro-batch ``n`` is ingest batch ``n`` of the workspace: it records the
    runs it applies before touching a table and starts from the tables
    left by earlier micro-batches, so a replayed micro-batch repeats
    exactly the same work.

    By default, uploads must arrive in order.  With ``late_uploads`` they may
    arrive in any: a row is only replaced by lines of later uploads, and
    employees wait for their department and job, over restarts too.
    """

    def __init__(self, spark: SparkSession, seed: dict[str, DataFrame], workspace: Workspace, late_uploads: bool = False):
        self.spark = spark
        self.seed = seed
        self.ws = workspace
        self.late_uploads = late_uploads

    def apply_batch(self, raw: DataFrame, batch_id: int) -> None:
        # Blank lines stay in, so a file holding only blank lines is still
        # a run to log; the ingest drops them before classifying.
        lines = lines_of_files(raw)
        waiting = waiting_lines(self.ws, batch_id) if self.late_uploads else None
        in_order = not self.late_uploads
        ingest(lines, None, ENTITIES, self.seed, self.ws, batch=batch_id, stage_lines=True, in_order=in_order, waiting=waiting)

    def run(self, landing: str) -> None:
        """Process every landed file not yet processed as one micro-batch, then stop."""
        with many_folders(self.spark):
            query = (
                landed_stream(self.spark, landing)
                .writeStream.foreachBatch(self.apply_batch)
                .option("checkpointLocation", self.ws.path("checkpoint"))
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()

    def run_in_order(
        self, uploads: DataFrame, upload_lines: DataFrame, uploads_per_batch: int | None = None, newest_first: bool = False
    ) -> None:
        """Land ``uploads`` in ascending (or descending) ranges and process each
        range before the next one lands.  By default, ranges hold so many
        uploads that the average one has ``LINES_PER_BATCH`` lines."""
        landing = self.ws.path("landing")
        rest = known_uploads(uploads).where(F.col("upload_id").isNotNull())
        if uploads_per_batch is None:
            uploads_per_batch = max(1, uploads.count() * LINES_PER_BATCH // max(1, upload_lines.count()))
        order = F.desc("upload_id") if newest_first else F.asc("upload_id")
        while True:
            ids = rest.select("upload_id").distinct().orderBy(order).limit(uploads_per_batch)
            first, last = ids.agg(F.min("upload_id"), F.max("upload_id")).first()
            if last is None:
                return
            here = F.col("upload_id").between(first, last)
            land_upload_files(rest.where(here), upload_lines.where(here), landing)
            self.run(landing)
            rest = rest.where(F.col("upload_id") < first if newest_first else F.col("upload_id") > last)

    def waiting(self) -> DataFrame:
        """Lines that still lack a department or job."""
        return waiting_lines(self.ws, next_batch(self.ws))

    def table(self, name: str) -> DataFrame:
        """The table after every micro-batch so far."""
        return current_table(self.ws, name, self.seed[name], next_batch(self.ws))


def start_stream_ingest(spark: SparkSession, root: str, workspace: Workspace | None = None, late_uploads: bool = False) -> StreamIngest:
    """A streaming ingest seeded with the tables and ledger under ``root``."""
    t = TableFolder(spark, root)
    ws = workspace or Workspace.fresh(spark, "stream")
    seed_ledger(t.runs, ws)
    return StreamIngest(spark, {n: getattr(t, n) for n in ENTITIES}, ws, late_uploads)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every upload as a file, ingest the files as a stream and return
    the employee table once every file is processed."""
    t = TableFolder(spark, root)
    state = start_stream_ingest(spark, root)
    state.run_in_order(t.uploads, t.upload_lines)
    return state.table("hired_employees").select(*get_spec("hired_employees").stored_columns)


def stream_late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Let the newest uploads arrive first, ingest them as a stream that
    restarts in between, and return all three tables."""
    t = TableFolder(spark, root)
    state = start_stream_ingest(spark, root, late_uploads=True)
    state.run_in_order(t.uploads, t.upload_lines, t.uploads.count() // ARRIVALS + 1, newest_first=True)
    return entity_rows({name: state.table(name) for name in ENTITIES})


# ------------------------------------------------------ running summary


def summary_stream(spark: SparkSession, landing: str, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Running line counts per (entity, outcome) over landed files, as a
    streaming aggregation whose state lives in the query's checkpoint."""
    raw = spark.readStream.schema("value string").option("recursiveFileLookup", "true").text(landing)
    path = F.col("_metadata.file_path")
    lines = raw.select(entity_from_path(path).alias("entity"), F.col("value").alias("text"))
    lines = lines.where(F.col("entity").isin(list(ENTITIES)) & (F.col("text") != ""))
    parents = {"departments": parent_keys(departments), "jobs": parent_keys(jobs)}
    return classify(lines, parents).groupBy("entity", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def run_summary(spark: SparkSession, landing: str, departments: DataFrame, jobs: DataFrame, workspace: Workspace) -> DataFrame:
    """Bring the running summary up to date with every landed file and
    return it; the counts are kept in ``workspace`` across restarts."""
    out = workspace.path("summary")

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(out)

    with many_folders(spark):
        query = (
            summary_stream(spark, landing, departments, jobs)
            .writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", workspace.path("summary_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(out)


def stream_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Running accepted and rejected line counts per entity and reason."""
    t = TableFolder(spark, root)
    ws = Workspace.fresh(spark, "stream-summary")
    landing = ws.path("landing")
    land_upload_files(t.uploads, t.upload_lines, landing)
    return run_summary(spark, landing, t.departments, t.jobs, ws)
