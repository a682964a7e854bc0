"""Markers that record the numbered batches of a workspace.

A batch writes the small dataset ``<batches>/batch=<n>/<name>`` for each
step it finishes, holding one value for the batches after it.  Markers are
ordinary Parquet datasets read with a glob, so this works on any storage and
session Spark can read and write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PREFIX = "batch="


def version_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{n}"


def write_marker(spark: SparkSession, batches: str, n: int, name: str, value: str | None = None) -> None:
    """Record that batch ``n`` finished step ``name``, with a value to hand on."""
    marker = spark.createDataFrame([(value,)], "value string").coalesce(1)
    marker.write.mode("overwrite").parquet(f"{version_path(batches, n)}/{name}")


def last_marker(spark: SparkSession, batches: str, name: str, before: int | None = None) -> tuple[int, str | None]:
    """The latest batch (before batch ``before``) that finished step ``name``,
    and its value; -1 and no value if none did."""
    try:
        df = spark.read.schema("value string").parquet(f"{batches.rstrip('/')}/{PREFIX}*/{name}")
    except AnalysisException:
        return -1, None
    number = F.regexp_extract(F.col("_metadata.file_path"), f"/{PREFIX}([0-9]+)/{name}/", 1).cast("bigint")
    found = df.select(number.alias("n"), "value")
    if before is not None:
        found = found.where(F.col("n") < before)
    last = found.agg(F.max(F.struct("n", "value")).alias("last")).first().last
    return (last.n, last.value) if last else (-1, None)


def readable(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet dataset."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
