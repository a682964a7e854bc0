"""Step-by-step cleaning operators.

``classify`` evaluates every check in one projection.  These operators
express the same checks one DataFrame step at a time, for callers that
compose their own flow (drop nulls, parse timestamps, check parents, ...).
Over the same rows they accept exactly what ``classify`` accepts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import empty_to_null, parse_offset_timestamp, strict_bigint
from keyloom.operators.joins import bounded_broadcast
from keyloom.spec import TableSpec


def tag_run(df: DataFrame, run: str, column: str = "run") -> DataFrame:
    """Stamp every row with the run that loads it."""
    return df.withColumn(column, F.lit(run))


def _string_columns(df: DataFrame, columns: Iterable[str] | None) -> list[str]:
    names = list(columns) if columns is not None else df.columns
    kinds = dict(df.dtypes)
    return [c for c in names if kinds[c] == "string"]


def empty_to_null_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn the empty string into null in every (or the given) text column;
    a space stays a value."""
    text = set(_string_columns(df, columns))
    return df.select(*[empty_to_null(c).alias(c) if c in text else F.col(c) for c in df.columns])


def _any_null(df: DataFrame, columns: Iterable[str] | None) -> Column:
    cond = F.lit(False)
    for c in list(columns) if columns is not None else df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def any_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows with at least one null among ``columns`` (default: all)."""
    return df.where(_any_null(df, columns))


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The complement of ``any_null_rows``; unlike ``dropna`` it keeps NaN."""
    return df.where(~_any_null(df, columns))


def parse_timestamps(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Replace the text of every timestamp column of ``spec`` by the UTC
    instant it names, or null."""
    stamps = {c for c, t in spec.columns if t == "timestamp"}
    return df.select(
        *[
            parse_offset_timestamp(c, spec.timestamp_pattern, spec.timestamp_shape).alias(c) if c in stamps else F.col(c)
            for c in df.columns
        ]
    )


def drop_bad_timestamps(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose timestamp columns all parsed (run after ``parse_timestamps``)."""
    return drop_null_rows(df, [c for c, t in spec.columns if t == "timestamp"])


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text integer columns of ``spec`` strictly: text that is not a
    64-bit integer becomes null instead of being truncated or failing."""
    ints = {c for c, t in spec.columns if t == "bigint"}
    kinds = dict(df.dtypes)
    return df.select(
        *[strict_bigint(c).alias(c) if c in ints and kinds[c] == "string" else F.col(c) for c in df.columns]
    )


def dimension_keys(dimension: DataFrame, key: str, as_column: str) -> DataFrame:
    """A parent's distinct keys under the child's column name, nothing else."""
    return dimension.select(F.col(key).alias(as_column)).where(F.col(as_column).isNotNull()).distinct()


def rows_without_parent(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` names no key (null keys included)."""
    return df.join(bounded_broadcast(keys), column, "left_anti")


def rows_with_parent(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` names a key; no parent column is added."""
    return df.join(bounded_broadcast(keys), column, "left_semi")


def union_orphans(*frames: DataFrame) -> DataFrame:
    """Bag union of orphan frames by column name (a join can move the join
    column first, so a positional union would misalign)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: a row failing several checks is reported once."""
    return df.distinct()
