"""Files the loader lands, archives and backs up.

* Landed chunks: text files at ``<root>/entity=<entity>/run=<run>/``, the
  entity's header line first and then the chunk's lines verbatim.
* Processed archive: accepted rows as headered CSV at
  ``<root>/<entity>/run=<run>/``, each row with its source line number so
  a replay can restore source order.
* Backup store: table rows as Avro at
  ``<root>/<entity>/run=<run>/backup_id=<backup>/``, appended and never cleared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyloom.functions import csv_fields, entity_from_path, field_at, run_from_path
from keyloom.operators.chunks import number_file_lines
from keyloom.sources.tables import many_folders
from keyloom.spec import TableSpec

# Spark's Avro source, addressed by class name so no alias registration is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}


#: How folders of many small runs are written.  On a local or mounted disk,
#: Hadoop starts a process for every folder, file and checksum file it creates,
#: which takes longer than writing a small run.  These leave the checksum files
#: out; other file systems are not affected.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: Lines of a run that go to one archive file; a longer run gets several.
LINES_PER_FILE = 1_000_000


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` dealt by ``keys`` over all shuffle partitions.

    Writing a folder per run takes time per folder, not per byte.  Adaptive
    execution would merge many small runs into a few tasks, which then create
    their folders one after another; a fixed number of partitions is left alone.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def replacing_folders(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces only the folders that ``df`` has rows for."""
    return df.write.mode("overwrite").options(**SMALL_FILES).option("partitionOverwriteMode", "dynamic")


# ------------------------------------------------------------ landed chunks


def write_chunks(chunked: DataFrame, root: str, specs: dict[str, TableSpec], chunk_lines: int) -> None:
    """Land every chunk as one text file: header, then its lines in order.

    ``chunked`` has ``entity, run, ordinal, text``.  The first line of each
    chunk also emits the entity's header, so the files are built in one
    pass.  A chunk is bounded (at most ``chunk_lines`` lines plus the
    header), so grouping by run keeps every task small.  Landing again
    replaces the same run directories.
    """
    header = F.lit(None).cast("string")
    for name, spec in specs.items():
        header = F.when(F.col("entity") == name, F.lit(",".join(spec.field_names))).otherwise(header)
    line = F.struct(F.col("ordinal"), F.col("text"))
    head = F.struct(F.lit(0).cast("bigint").alias("ordinal"), header.alias("text"))
    starts_chunk = (F.col("ordinal") - 1) % F.lit(chunk_lines) == 0
    rows = chunked.select(
        "entity", "run", F.explode(F.when(starts_chunk, F.array(head, line)).otherwise(F.array(line))).alias("row")
    ).select("entity", "run", "row.ordinal", "row.text")
    files = spread(rows, "entity", "run").sortWithinPartitions("entity", "run", "ordinal")
    replacing_folders(files.select("entity", "run", "text")).partitionBy("entity", "run").text(root)


def read_landed_lines(spark: SparkSession, root: str, header: bool = True) -> DataFrame:
    """Lines of landed files with ``entity``, ``run`` and ``line_no`` taken
    from each file (``line_no`` counts data lines from 1)."""
    with many_folders(spark):
        raw = spark.read.option("recursiveFileLookup", "true").text(root)
    raw = raw.select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    numbered = number_file_lines(raw, entity_from_path("file_path").alias("entity"), run_from_path("file_path").alias("run"))
    if header:
        numbered = numbered.where(F.col("ordinal") > 1).withColumn("ordinal", F.col("ordinal") - 1)
    return numbered.select("entity", "run", F.col("ordinal").alias("line_no"), "text", "file_path")


def csv_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Headered CSV files of ``spec``: one row per data line, fields bound
    to the spec's names by position, as text.

    The files are read as text and split by ``csv_fields`` rather than by
    Spark's CSV reader, whose column pruning stops it from flagging rows
    with a wrong field count.  ``field_count`` says how many fields a line
    had: a missing field is null, extra fields are dropped, an empty field
    is the empty string.  Each row keeps ``file_path`` and ``line_no`` (its
    data-line number within the file).
    """
    lines = read_landed_lines(spark, path, header=True).withColumn("fields", csv_fields("text"))
    return lines.select(
        "file_path",
        "line_no",
        F.size("fields").cast("int").alias("field_count"),
        *[field_at("fields", i + 1).alias(c) for i, c in enumerate(spec.field_names)],
    )


# ------------------------------------------------------- processed archive


def archive_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField("line_no", T.LongType(), True), *spec.stored_schema.fields])


def write_archive(rows: DataFrame, root: str, spec: TableSpec, add: bool = False) -> None:
    """Archive accepted rows of ``spec`` as CSV partitioned by run.

    Rewriting a run replaces only that run's directory; with ``add``, the
    rows join those already there.  A run is one file,
    or one per ``LINES_PER_FILE`` lines if it is longer.  Every row keeps
    its ``line_no``, so a run split over several files still replays in
    source order.
    """
    cols = ["line_no", *spec.field_names, spec.lineage_column]
    part = F.expr(f"line_no div {LINES_PER_FILE}")
    ordered = spread(rows.select(*cols), spec.lineage_column, part).sortWithinPartitions(spec.lineage_column, "line_no")
    writer = ordered.write.mode("append").options(**SMALL_FILES) if add else replacing_folders(ordered)
    writer.options(**CSV_OPTIONS).partitionBy(spec.lineage_column).csv(f"{root}/{spec.name}")


def read_archive(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Archived rows of ``spec``, with ``line_no`` and ``run``.  Values may hold
    line ends, so a file is read by one task; ``write_archive`` keeps files small."""
    with many_folders(spark):
        return spark.read.schema(archive_schema(spec)).options(**CSV_OPTIONS, multiLine=True).csv(f"{root}/{spec.name}")


# ------------------------------------------------------------ backup store


def write_backup(table: DataFrame, root: str, entity: str, backup_id: str) -> None:
    """Append every row of ``table`` to the backup store under its own run.

    The store is never cleared: earlier backups stay, so a run's directory
    keeps versions of rows that later runs overwrote.  The ``rebalance``
    hint lets adaptive execution split a run that holds most of the table
    and merge runs that hold few rows, limiting small files.  A backup is a
    folder of its own within each run, so reading one back skips the others.
    """
    tagged = table.withColumn("backup_id", F.lit(backup_id))
    tagged.hint("rebalance", "run").write.format(AVRO).mode("append").options(**SMALL_FILES).partitionBy("run", "backup_id").save(f"{root}/{entity}")


def backup_schema(stored: T.StructType) -> T.StructType:
    fields = [f for f in stored.fields if f.name != "run"]
    return T.StructType([*fields, T.StructField("backup_id", T.StringType(), True), T.StructField("run", T.StringType(), True)])


def write_compacted(rows: DataFrame, root: str, entity: str) -> DataFrame:
    """Write backup rows, ``backup_id`` and ``written_at`` included, to a new
    store and read them back."""
    rows.hint("rebalance", "run").write.format(AVRO).options(**SMALL_FILES).partitionBy("run").save(f"{root}/{entity}")
    with many_folders(rows.sparkSession):
        return rows.sparkSession.read.format(AVRO).schema(rows.schema).load(f"{root}/{entity}").select(*rows.columns)


def read_backup(spark: SparkSession, root: str, entity: str, stored: T.StructType, run: str | None = None) -> DataFrame:
    """Rows of the backup store with ``written_at``, the time their file was
    written.  With ``run``, only that run's directory is read."""
    with many_folders(spark):
        df = spark.read.format(AVRO).schema(backup_schema(stored)).load(f"{root}/{entity}")
    if run is not None:
        df = df.where(F.col("run") == F.lit(run))
    return df.withColumn("written_at", F.col("_metadata.file_modification_time"))
