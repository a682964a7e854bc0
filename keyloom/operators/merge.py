"""Keyed merges: last write wins, upsert and change logs.

``latest_per_key`` is an aggregate, not a window: each task first keeps
the newest row per key among its own rows (partial aggregation), so a key
that repeats millions of times shuffles one row per task instead of all
of its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import bounded_broadcast


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key`` (a column or several): the row greatest by ``order``,
    compared left to right.

    ``order`` must identify a row within its key (for upload lines,
    ``upload_id`` then ``line_no``), so the result does not depend on how
    the input is partitioned.  Columns keep their order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    newest = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_newest.{c}").alias(c) for c in df.columns])


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Insert-or-replace ``batch`` into ``target`` by ``key``.

    ``batch`` must hold one row per key.  A batch row replaces the target
    row with its key in every column; target rows whose key the batch does
    not carry stay exactly as they are.  Applying the same batch twice
    gives the same table.
    """
    keys = bounded_broadcast(batch.select(key).where(F.col(key).isNotNull()))
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def differing_columns(columns: Sequence[str], old: str = "old", new: str = "new") -> Column:
    """Comma-joined names of ``columns`` whose values differ between the
    ``old`` and ``new`` structs (nulls equal to nulls); null when none."""
    parts = [F.when(~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def change_log(target: DataFrame, batch: DataFrame, key: str, compared: Sequence[str], run: str = "run") -> DataFrame:
    """Per key written by ``batch``: how the upsert changed ``target``.

    ``action`` is ``insert`` when the key was absent, ``update`` when one
    of ``compared`` differs, else ``restamp`` (only the run changed).
    """
    old = target.select(F.col(key), F.struct(*[F.col(c) for c in target.columns if c != key]).alias("old"))
    new = batch.select(F.col(key), F.struct(*[F.col(c) for c in batch.columns if c != key]).alias("new"))
    joined = new.join(old, key, "left")
    changed = differing_columns(compared)
    action = (
        F.when(F.col("old").isNull(), F.lit("insert"))
        .when(changed.isNotNull(), F.lit("update"))
        .otherwise(F.lit("restamp"))
    )
    return joined.select(
        F.col(key),
        action.alias("action"),
        F.col(f"old.{run}").alias("old_run"),
        F.col(f"new.{run}").alias("new_run"),
        F.when(F.col("old").isNotNull(), changed).alias("changed_columns"),
        F.col("old"),
        F.col("new"),
    )
