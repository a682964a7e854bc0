"""Line ordinals and chunks.

An upload may be huge, so numbering its lines must not put the whole
upload into one task.  Lines are numbered inside fixed ranges of
``line_no`` (at most ``bucket_size`` lines each, since ``line_no`` is
unique within an upload); the count of earlier ranges, a small table,
is then added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.joins import bounded_broadcast

DEFAULT_CHUNK_LINES = 1000
DEFAULT_BUCKET_LINES = 100_000


def number_lines(
    lines: DataFrame,
    group: str | Sequence[str] = "upload_id",
    order: str | Sequence[str] = "line_no",
    bucket_size: int = DEFAULT_BUCKET_LINES,
) -> DataFrame:
    """Add ``ordinal``: 1-based position of each row within ``group`` by ``order``.

    The last ``order`` column must be a non-negative integer unique within
    the group and the other order columns; rows are numbered inside ranges
    of ``bucket_size`` of its values, so no task sorts more than that many
    rows of one group.
    """
    group = [group] if isinstance(group, str) else list(group)
    order = [order] if isinstance(order, str) else list(order)
    last = order[-1]
    ranges = group + order[:-1] + ["_bucket"]
    with_bucket = lines.withColumn("_bucket", F.expr(f"`{last}` div {int(bucket_size)}"))
    counts = with_bucket.groupBy(*ranges).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(*order[:-1], "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*ranges, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*ranges).orderBy(last)
    numbered = with_bucket.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(bounded_broadcast(offsets), ranges)
        .withColumn("ordinal", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_offset", "_local")
    )


def number_file_lines(raw: DataFrame, *facts: Column) -> DataFrame:
    """Add ``ordinal``, the 1-based place in its file of each line of
    ``raw(text, file_path, block)``, as a text source reads them, and ``facts``,
    columns that depend on the file alone.

    The lines of a file split are read one after another, so their increasing
    ids have no gaps: a line's place is the distance from its split's first id
    plus the lines of earlier splits.  Only a row per split is gathered; the
    lines themselves are neither moved nor sorted.
    """
    raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1
    splits = splits.select("file_path", "block", offset.alias("_offset"), *facts)
    numbered = raw.join(bounded_broadcast(splits), ["file_path", "block"])
    return numbered.withColumn("ordinal", F.col("_pos") + F.col("_offset")).drop("block", "_pos", "_offset")


def running_sum(
    rows: DataFrame, value: Column, name: str, group: str, order: str, bucket_size: int = DEFAULT_BUCKET_LINES
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` up to this
    one by ``order``, which numbers them.  Like line numbers, it is summed
    inside ranges of ``order`` first."""
    rows = rows.withColumn("_value", value).withColumn("_bucket", F.expr(f"`{order}` div {int(bucket_size)}"))
    sums = rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_local", F.sum("_value").over(local)).join(bounded_broadcast(offsets), [group, "_bucket"])
    return summed.withColumn(name, F.col("_offset") + F.col("_local")).drop("_value", "_bucket", "_offset", "_local")


def assign_chunks(numbered: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``chunk``: line ``k`` goes to chunk ``(k - 1) div n + 1``, so every
    line lands in exactly one chunk and only the last may be short."""
    if chunk_lines < 1:
        raise ValueError("chunk_lines must be positive")
    return numbered.withColumn("chunk", (F.expr(f"(ordinal - 1) div {int(chunk_lines)}") + 1).cast("int"))


def chunk_summary(chunked: DataFrame) -> DataFrame:
    """One row per (entity, upload_id, chunk) with its line span and count."""
    return chunked.groupBy("entity", "upload_id", "chunk").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.lit(1)).alias("lines"),
    )
