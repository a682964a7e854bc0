"""Raw upload bodies stored as text files, one file per upload.

A body may end its lines with LF, CRLF or CR (even mixed); Spark's line
reader splits on all three, keeps empty lines inside the body and does
not report the empty remainder after a final terminator.  The upload id
is the name of the folder holding the file (an ``upload_id=`` prefix, as
a partitioned Spark sink writes it, is dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.chunks import number_file_lines, running_sum
from keyloom.sources.tables import many_folders

_FOLDER = r"(?:^|/)(?:upload_id=)?([^/]+)/[^/]+$"


def read_upload_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """``upload_id, line_no, text``: every line of every body file, numbered from 1."""
    with many_folders(spark):
        raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    raw = raw.select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    numbered = number_file_lines(raw, F.regexp_extract("file_path", _FOLDER, 1).alias("upload_id"))
    return numbered.select("upload_id", F.col("ordinal").alias("line_no"), "text")


def read_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """``upload_id, line_no, text``: every CSV record of every body file, with
    the number of its first line.

    A quoted field may hold line ends, which all become LF.  A line end lies
    inside quotes exactly when an odd number of quotes comes before it in the
    file, so records are put together without reading a file in one task, and
    only lines that belong to longer records are moved.  This needs quotes as
    CSV writers place them: around fields, and doubled inside.  A stray quote
    joins lines up to the next one.
    """
    lines = read_upload_bodies(spark, folder)
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    lines = running_sum(lines, quotes, "quotes", "upload_id", "line_no")
    ends = F.when(F.col("quotes") % 2 == 0, 1).otherwise(0)
    lines = running_sum(lines, ends, "ended", "upload_id", "line_no").withColumn("record", F.col("ended") - ends)
    opened = (F.col("quotes") - quotes) % 2 == 1
    whole = lines.where((ends == 1) & ~opened).select("upload_id", "line_no", "text")
    parts = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    torn = lines.where((ends == 0) | opened).groupBy("upload_id", "record").agg(F.min("line_no").alias("line_no"), parts.alias("parts"))
    return whole.unionByName(torn.select("upload_id", "line_no", F.array_join("parts.text", "\n").alias("text")))
