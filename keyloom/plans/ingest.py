"""Ingest: validate upload lines, upsert the newest accepted row per key,
archive accepted rows, keep rejects and log every run.

Many runs are applied in one Spark job rather than one job per run.  The
result equals applying the runs one after another in ascending run order:

* per key, the accepted row of the greatest run (then the greatest line)
  is the one left in the table, so one ``latest_per_key`` and one upsert
  give the final table;
* a fact line must find its parents as they stood when its run was
  applied.  Parents are only ever upserted, so a parent key exists for a
  run exactly when it was in the table before the batch or was accepted
  in an earlier run of the batch; ``parent_keys_over_time`` records that
  first run and the classifier compares it with the line's run.

Every ingest is a numbered batch of a workspace.  Before touching any
table it records which runs it applies (the runs the ledger does not hold
yet) and then only ever reads what earlier batches changed.  It writes the
newest row of every key it touches as ``changes/<entity>/batch=<n>``, never
a whole table: reading a table merges the changes into the seed.  Rejects
replace only the batch's own part and the archive only its own runs, and the
ledger, written last, only gains runs it lacks; a marker then closes the batch.
If anything fails, running the ingest again resumes the unfinished batch
with the same runs and the same starting tables, so it ends exactly where
an uninterrupted run would have, with no run lost or doubled.  Once a
batch is closed, the next one skips every logged run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyloom.functions import csv_fields
from keyloom.operators.classify import accepted_rows, classify, parent_keys, parent_keys_over_time
from keyloom.operators.joins import bounded_broadcast
from keyloom.operators.merge import latest_per_key, upsert
from keyloom.sources import versions
from keyloom.sources.bodies import read_upload_records
from keyloom.sources.files import read_archive, read_landed_lines, write_archive
from keyloom.sources.tables import TableFolder, Workspace
from keyloom.plans.uploads import chunked_lines, land
from keyloom.sources.uploads import entity_lines, known_uploads
from keyloom.spec import DIMENSIONS, ENTITIES, LEDGER_SCHEMA, TableSpec, get_spec

PLANNED = "planned"
DONE = "done"
REJECTS = "run string, line_no long, reason string, failed_keys string, text string, entity string, batch int"


@dataclass
class IngestResult:
    seeds: Mapping[str, DataFrame]
    classified: DataFrame
    rejects: DataFrame
    ledger: DataFrame
    workspace: Workspace
    batch: int

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The tables after this batch."""
        return {n: current_table(self.workspace, n, seed, self.batch + 1) for n, seed in self.seeds.items()}

    def archive(self, entity: str) -> DataFrame:
        return read_archive(self.workspace.spark, self.workspace.path("archive"), get_spec(entity))


def _ledger_runs(ledger: DataFrame) -> DataFrame:
    return ledger.select(F.col("run_id").alias("run")).where(F.col("run").isNotNull()).distinct()


def ledger_rows(runs: DataFrame) -> DataFrame:
    """Ledger rows for ``runs`` (``run, entity``), stamped with the UTC wall clock."""
    now = F.expr("convert_timezone('UTC', current_timestamp())")
    return runs.select(
        F.col("run").alias("run_id"),
        F.concat(F.lit("upload_"), F.col("entity")).alias("process"),
        now.cast("timestamp_ntz").alias("timestamp"),
    )


def keep_classified(classified: DataFrame, path: str) -> DataFrame:
    """Write classified lines once and read them back, cutting the lineage.

    Only the raw text is stored, not its split fields: splitting again is
    cheap JVM work, and storing both would double the largest write.
    """
    classified.drop("fields", "field_count").write.mode("overwrite").parquet(path)
    return classified.sparkSession.read.parquet(path).withColumn("fields", csv_fields("text"))


def classify_runs(
    lines: DataFrame,
    entities: Iterable[str],
    before: Mapping[str, DataFrame],
    folder: str,
    parents_as_of_run: bool = True,
    any_parents: bool = False,
) -> DataFrame:
    """Classify the non-blank ``lines`` (``run, line_no, entity, text``) of
    ``entities`` and keep the outcome in ``folder``.

    ``before`` holds the parent tables before any of the runs.  Facts are
    checked against these or, with ``parents_as_of_run``, as they stood when
    the line's run was applied.  With ``any_parents``, a parent counts as well
    if a later run among the lines adds it.
    """
    # Dimensions have no parents: classify them first, then facts.
    dim_names = [n for n in DIMENSIONS if n in entities]
    fact_names = [n for n in entities if n not in DIMENSIONS]
    dim_lines = classify(lines.where(F.col("entity").isin(dim_names)), specs=[get_spec(n) for n in dim_names])
    dim_lines = keep_classified(dim_lines, f"{folder}/dimensions")
    parents: dict[str, DataFrame] = {}
    for name, table in before.items() if fact_names else ():
        if (parents_as_of_run or any_parents) and name in dim_names:
            parents[name] = parent_keys_over_time(table, accepted_rows(dim_lines, get_spec(name), run="run"))
        else:
            parents[name] = parent_keys(table)
    fact_lines = classify(
        lines.where(F.col("entity").isin(fact_names)),
        parents,
        specs=[get_spec(n) for n in fact_names],
        as_of="run" if parents_as_of_run and not any_parents else None,
    )
    return dim_lines.unionByName(keep_classified(fact_lines, f"{folder}/facts"))


def newest_rows(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the accepted row that the runs leave in the table of ``spec``,
    with its ``line_no``."""
    accepted = accepted_rows(classified, spec, run="run", keep=("line_no",))
    return latest_per_key(accepted, spec.key, [spec.lineage_column, "line_no"])


def next_batch(workspace: Workspace) -> int:
    """The unfinished batch of the workspace if there is one, else a new number."""
    batches = workspace.path("batches")
    planned, _ = versions.last_marker(workspace.spark, batches, PLANNED)
    finished, _ = versions.last_marker(workspace.spark, batches, DONE)
    return planned if planned > finished else finished + 1


def newest_changes(workspace: Workspace, spec: TableSpec, batch: int) -> DataFrame | None:
    """Per key, the newest row that batches before ``batch`` wrote, newest by
    run and line and not by the batch that happened to bring it; ``None`` if
    no batch wrote any.  Starts from the latest fold (see ``fold_changes``)."""
    spark, path = workspace.spark, workspace.path("changes", spec.name)
    if not versions.readable(spark, path):
        return None
    stored = StructType([*spec.stored_schema.fields, StructField("line_no", LongType()), StructField("batch", LongType())])
    changes = spark.read.schema(stored).parquet(path).where(F.col("batch") < batch)
    folds = workspace.path("folds", spec.name)
    folded, _ = versions.last_marker(spark, folds, DONE, before=batch + 1)
    if folded >= 0:
        changes = changes.where(F.col("batch") >= folded).drop("batch")
        changes = changes.unionByName(spark.read.parquet(f"{versions.version_path(folds, folded)}/rows"))
    return latest_per_key(changes.select(*spec.stored_columns, "line_no"), spec.key, [spec.lineage_column, "line_no"])


def current_table(workspace: Workspace, name: str, seed: DataFrame, batch: int) -> DataFrame:
    """The table as it stood before ``batch``: ``seed`` with the newest row
    per key that earlier batches wrote."""
    spec = get_spec(name)
    seed = seed.select(*spec.stored_columns)
    newest = newest_changes(workspace, spec, batch)
    return seed if newest is None else upsert(seed, newest.select(*spec.stored_columns), spec.key)


def fold_changes(workspace: Workspace, names: Iterable[str]) -> None:
    """Fold the changes of all finished batches into one row per key.

    Tables read the same afterwards, but from the fold and the batches after
    it, however many came before.  Run it now and then beside a long stream;
    it changes nothing that a running batch reads, and can be repeated.
    """
    batch = versions.last_marker(workspace.spark, workspace.path("batches"), DONE)[0] + 1
    for name in names:
        newest, folds = newest_changes(workspace, get_spec(name), batch), workspace.path("folds", name)
        if newest is None or versions.last_marker(workspace.spark, folds, DONE)[0] == batch:
            continue
        newest.write.mode("overwrite").parquet(f"{versions.version_path(folds, batch)}/rows")
        versions.write_marker(workspace.spark, folds, batch, DONE)


def read_rejects(workspace: Workspace) -> DataFrame:
    """Rejected lines with the batch that rejected them."""
    return workspace.spark.read.schema(REJECTS).parquet(workspace.path("rejects"))


def waiting_lines(workspace: Workspace, batch: int) -> DataFrame:
    """The lines that still lacked a parent after the batch before ``batch``."""
    if batch == 0:
        return workspace.spark.createDataFrame([], "run string, line_no long, entity string, text string")
    waiting = read_rejects(workspace).where((F.col("batch") == batch - 1) & (F.col("reason") == "orphan"))
    return waiting.select("run", "line_no", "entity", "text")


def join_archive(late: DataFrame, workspace: Workspace, spec: TableSpec) -> None:
    """Add accepted lines to the archive of runs applied earlier.  A line is
    known by its run and number, so doing it again doubles nothing."""
    line, archive = [spec.lineage_column, "line_no"], workspace.path("archive")
    archived = read_archive(workspace.spark, archive, spec).select(*line)
    write_archive(late.dropDuplicates(line).join(archived, line, "left_anti"), archive, spec, add=True)


def ingest(
    lines: DataFrame,
    runs: DataFrame | None,
    entities: Iterable[str],
    seeds: Mapping[str, DataFrame],
    workspace: Workspace,
    parents_as_of_run: bool = True,
    batch: int | None = None,
    stage_lines: bool = False,
    in_order: bool = False,
    waiting: DataFrame | None = None,
) -> IngestResult:
    """Apply ``lines`` (``run, line_no, entity, text``) of ``entities``.

    ``runs`` (``run, entity``) lists every run to apply and log, including
    runs without a single non-blank line; ``None`` means the runs of
    ``lines``, blank lines included.  Blank lines are never classified.
    ``seeds`` maps every entity applied, and every parent of one, to its
    rows before the workspace's first batch; later batches add the changes
    the workspace holds.  ``batch`` names the batch (a stream passes
    its micro-batch id); by default an unfinished batch is resumed or a new
    one started.  With ``stage_lines``, lines derived by an expensive plan
    are written to the workspace once and read back.  With
    ``parents_as_of_run`` false, facts are checked against the parent
    tables as they stood before the batch, ignoring dimension lines of the
    same batch.  With ``in_order``, a run older than one an earlier batch
    applied is an error.

    ``waiting`` holds lines of earlier runs that lacked a parent.  They are
    tried again, keep their run and place in source order, and join their
    run's archive once accepted; those that still lack one are rejected again
    by this batch.  Facts then only need parents that are known after the
    batch, whatever their run.  The ledger is the Parquet dataset at
    ``workspace.path("ledger")`` (see ``seed_ledger``).
    """
    spark = lines.sparkSession
    batch = next_batch(workspace) if batch is None else batch
    marker = versions.version_path(workspace.path("batches"), batch)
    ledger_path = workspace.path("ledger")
    entities = sorted({get_spec(n).name for n in entities})

    lines = lines.select("run", "line_no", "entity", "text").where(F.col("entity").isin(entities))
    if stage_lines:
        lines.write.mode("overwrite").parquet(workspace.path("lines", f"batch={batch}"))
        lines = spark.read.parquet(workspace.path("lines", f"batch={batch}"))
    if runs is None:
        runs = lines.select("run", "entity").distinct()
    runs = runs.select("run", "entity").where(F.col("entity").isin(entities))

    # Record once which runs this batch applies; a resumed batch reuses it.
    plan_path = f"{marker}/runs"
    batches = workspace.path("batches")
    if not versions.readable(spark, f"{marker}/{PLANNED}"):
        logged = bounded_broadcast(_ledger_runs(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)))
        runs.join(logged, "run", "left_anti").distinct().write.mode("overwrite").parquet(plan_path)
        versions.write_marker(spark, batches, batch, PLANNED)
    runs = spark.read.parquet(plan_path)
    _, newest_run = versions.last_marker(spark, batches, DONE, before=batch)
    span = runs.agg(F.min("run").alias("first"), F.max("run").alias("last")).first()
    if in_order and newest_run and span.first and span.first < newest_run:
        raise ValueError(f"run {span.first} arrived after run {newest_run} was applied")
    applied = bounded_broadcast(runs.select("run"))
    lines = lines.where(F.col("text") != "").join(applied, "run", "left_semi")
    if waiting is not None:
        lines = lines.unionByName(waiting)
    before = {n: current_table(workspace, n, seeds[n], batch) for n in DIMENSIONS if n in seeds}
    classified_path = workspace.path("classified", f"batch={batch}")
    classified = classify_runs(lines, entities, before, classified_path, parents_as_of_run, any_parents=waiting is not None)

    # Rejects are kept per entity and batch: a resumed batch replaces its
    # own part, and the folder count grows with batches, not with runs.
    rejects = classified.where(F.col("outcome") != "accepted").select(
        "entity", F.lit(batch).alias("batch"), "run", "line_no", F.col("outcome").alias("reason"), "failed_keys", "text"
    )
    rejects = rejects.hint("rebalance", "entity").sortWithinPartitions("entity", "run", "line_no")
    rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("entity", "batch").parquet(
        workspace.path("rejects")
    )

    for name in entities:
        spec = get_spec(name)
        accepted = accepted_rows(classified, spec, run="run", keep=("line_no",))
        if waiting is None:
            write_archive(accepted, workspace.path("archive"), spec)
        else:
            write_archive(accepted.join(applied, "run", "left_semi"), workspace.path("archive"), spec)
            join_archive(accepted.join(applied, "run", "left_anti"), workspace, spec)
        newest_rows(classified, spec).write.mode("overwrite").parquet(versions.version_path(workspace.path("changes", name), batch))

    # The ledger is written last: a run is logged only once its data is in.
    # A resumed batch only adds the runs its first attempt did not log.
    # Appending while the same query reads the ledger is safe: the files
    # to read are listed before any is written.
    logged = bounded_broadcast(_ledger_runs(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)))
    ledger_rows(runs.join(logged, "run", "left_anti")).write.mode("append").parquet(ledger_path)
    versions.write_marker(spark, batches, batch, DONE, max(filter(None, [newest_run, span.last]), default=None))
    return IngestResult(
        seeds=seeds,
        classified=classified,
        rejects=read_rejects(workspace),
        ledger=spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path),
        workspace=workspace,
        batch=batch,
    )


def entity_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keyed tables, by entity, in one: ``label`` is the text column of each,
    and what departments and jobs lack is null."""
    facts = get_spec("hired_employees").columns[2:]
    parts = []
    for name, table in tables.items():
        label = get_spec(name).label_column or "name"
        rest = [F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c) for c, kind in facts]
        parts.append(table.select(F.lit(name).alias("entity"), "id", F.col(label).alias("label"), *rest, "run"))
    return reduce(DataFrame.unionByName, parts)


def seed_ledger(ledger: DataFrame, workspace: Workspace) -> None:
    """Start the workspace's ledger as a copy of ``ledger``, unless it already
    has one: runs are only ever appended to that."""
    if versions.readable(workspace.spark, workspace.path("ledger")):
        return
    ledger.select(*LEDGER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(workspace.path("ledger"))


def ingest_uploads(
    spark: SparkSession,
    root: str,
    names: Iterable[str],
    parents_as_of_run: bool,
    workspace: Workspace | None = None,
    before: str | None = None,
) -> IngestResult:
    """Ingest every upload of ``names`` found in the tables under ``root``,
    one run per upload, against the tables and ledger stored there.

    The ledger of a new workspace starts as a copy of the stored one; calling
    this again on a workspace continues its own ledger and tables.  With
    ``before``, only uploads with a smaller id are applied."""
    t = TableFolder(spark, root)
    names = [get_spec(n).name for n in names]
    ws = workspace or Workspace.fresh(spark, "ingest")
    lines = entity_lines(t.uploads, t.upload_lines, names).withColumnRenamed("upload_id", "run")
    runs = known_uploads(t.uploads, names).select(F.col("upload_id").alias("run"), "entity")
    if before is not None:
        lines, runs = lines.where(F.col("run") < before), runs.where(F.col("run") < before)
    needed = set(names)
    for n in names:
        needed.update(fk.parent for fk in get_spec(n).foreign_keys)
    tables = {n: getattr(t, n) for n in sorted(needed)}
    seed_ledger(t.runs, ws)
    return ingest(lines, runs, names, tables, ws, parents_as_of_run)


def ingest_bodies(spark: SparkSession, folder: str, entity: str, tables: Mapping[str, DataFrame], workspace: Workspace) -> IngestResult:
    """Ingest upload bodies of ``entity``, one file per upload, by CSV record
    instead of by line, so that quoted values keep their line ends."""
    records = read_upload_records(spark, folder).select(F.col("upload_id").alias("run"), "line_no", F.lit(entity).alias("entity"), "text")
    return ingest(records, None, [entity], tables, workspace, parents_as_of_run=False, stage_lines=True)


# ---------------------------------------------------------------- jobs


def _entity_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    result = ingest_uploads(spark, root, [name], parents_as_of_run=False)
    return result.tables[name].select(*get_spec(name).stored_columns)


def ingest_hired_employees(spark: SparkSession, root: str) -> DataFrame:
    """Apply every employee upload to the employee table (parents as stored)."""
    return _entity_job(spark, root, "hired_employees")


def ingest_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Apply every jobs upload to the jobs table."""
    return _entity_job(spark, root, "jobs")


def ingest_departments(spark: SparkSession, root: str) -> DataFrame:
    """Apply every departments upload to the departments table."""
    return _entity_job(spark, root, "departments")


def ingest_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Apply all uploads of all entities in arrival order; facts are checked
    against the dimensions as they stood when their upload was applied."""
    result = ingest_uploads(spark, root, ENTITIES, parents_as_of_run=True)
    return result.tables["hired_employees"].select(*get_spec("hired_employees").stored_columns)


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after ingesting every upload of a known entity."""
    return ingest_uploads(spark, root, ENTITIES, parents_as_of_run=True).ledger


def processed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Accepted employee lines as archived by run (repeats and superseded
    rows included), read back from the CSV archive."""
    result = ingest_uploads(spark, root, ["hired_employees"], parents_as_of_run=False)
    spec = get_spec("hired_employees")
    return result.archive("hired_employees").select(*spec.stored_columns)


def replay_archive(archive: DataFrame, spec: TableSpec, target: DataFrame | None = None) -> DataFrame:
    """Apply archived runs in ascending run order, each upserting by key,
    the later source line winning within a run.  Equal to one reduction to
    the newest (run, line_no) per key, upserted once."""
    newest = latest_per_key(archive.select("line_no", *spec.stored_columns), spec.key, ["run", "line_no"])
    newest = newest.select(*spec.stored_columns)
    return newest if target is None else upsert(target, newest, spec.key)


def archive_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the uploaded employee rows from the processed archive alone."""
    result = ingest_uploads(spark, root, ["hired_employees"], parents_as_of_run=False)
    spec = get_spec("hired_employees")
    return replay_archive(result.archive("hired_employees"), spec)


def ingest_landed_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Land every upload as chunk files, then ingest each chunk file as its
    own run, in run order, ending in the employee table."""
    t = TableFolder(spark, root)
    ws = Workspace.fresh(spark, "chunks")
    landing = ws.path("landing")
    land(chunked_lines(t.uploads, t.upload_lines), landing)
    # Every chunk holds at least one line, so the runs are those of the lines.
    lines = read_landed_lines(spark, landing)
    tables = {n: getattr(t, n) for n in ENTITIES}
    seed_ledger(t.runs, ws)
    result = ingest(lines, None, ENTITIES, tables, ws, True, stage_lines=True)
    return result.tables["hired_employees"].select(*get_spec("hired_employees").stored_columns)
