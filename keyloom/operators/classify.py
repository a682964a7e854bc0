"""Validation of upload lines in one pass.

Every non-blank line of an upload gets exactly one outcome.  Checks run in
a fixed order and the first failure wins:

``malformed``      the line does not split into the entity's field count
``null_field``     some field is exactly empty (a space is a value)
``bad_timestamp``  a timestamp field is not an offset timestamp of a real instant
``bad_type``       an integer field that is not a foreign key is not a 64-bit integer
``orphan``         a foreign key is not an integer or names no parent row
``accepted``       none of the above

All specs are evaluated in the same projection, so one scan of the lines
classifies every entity.  Foreign keys are looked up with left joins
against the parents' distinct keys; a parent may carry ``available_from``,
the first run that made the key exist, so that a line is checked against
its parents as they stood when its run was applied.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions import csv_fields, field_at, parse_offset_timestamp, strict_bigint
from keyloom.operators.joins import bounded_broadcast
from keyloom.spec import ENTITIES, TableSpec

ACCEPTED = "accepted"
REJECT_REASONS = ("malformed", "null_field", "bad_timestamp", "bad_type", "orphan")
OUTCOMES = (ACCEPTED,) + REJECT_REASONS


def parent_keys(table: DataFrame, key: str = "id") -> DataFrame:
    """Distinct keys of a parent table that exist from the start."""
    return (
        table.where(F.col(key).isNotNull())
        .select(F.col(key).alias("key"))
        .distinct()
        .withColumn("available_from", F.lit(None).cast("string"))
    )


def parent_keys_over_time(table: DataFrame, added: DataFrame, key: str = "id", run: str = "run") -> DataFrame:
    """Keys of a parent table plus keys added later by runs.

    ``table`` holds the keys present before any run; ``added`` holds the
    rows later runs wrote, with the run in column ``run``.  The result has
    one row per key with the first run that made it exist (null when it
    was there from the start).  Parents are upserted and never deleted, so
    a key stays present from that run on.
    """
    start = table.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.lit("").alias("available_from"))
    later = added.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(run).alias("available_from"))
    return (
        start.unionByName(later)
        .groupBy("key")
        .agg(F.min("available_from").alias("available_from"))
        .select("key", F.when(F.col("available_from") != "", F.col("available_from")).alias("available_from"))
    )


def _field(spec: TableSpec, name: str) -> Column:
    return field_at("fields", spec.field_names.index(name) + 1)


def _typed(spec: TableSpec, name: str) -> Column:
    kind = spec.type_of(name)
    value = _field(spec, name)
    if kind == "bigint":
        return strict_bigint(value)
    if kind == "timestamp":
        return parse_offset_timestamp(value, spec.timestamp_pattern, spec.timestamp_shape)
    return value


def classify(
    lines: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
    specs: Iterable[TableSpec] | None = None,
    as_of: str | None = None,
    partial: bool = False,
) -> DataFrame:
    """Add ``fields``, ``field_count``, ``outcome`` and ``failed_keys`` to ``lines``.

    ``lines`` needs ``entity`` and ``text``; other columns pass through.
    ``parents`` maps a parent table name to its keys as built by
    ``parent_keys`` or ``parent_keys_over_time``.  With ``as_of`` naming a
    column of ``lines``, a key only counts if it was available before the
    line's value of that column.  With ``partial``, foreign keys whose parents
    are not given count as found.  ``failed_keys`` lists the failing
    foreign-key columns of an orphan, in spec order, comma-joined.
    """
    specs = list(ENTITIES.values()) if specs is None else list(specs)
    parents = dict(parents or {})
    df = lines.withColumn("fields", csv_fields("text")).withColumn("field_count", F.size("fields"))

    found: dict[tuple[str, str], str] = {}
    for spec in specs:
        for fk in spec.foreign_keys:
            if fk.parent not in parents:
                if partial:
                    continue
                raise ValueError(f"{spec.name}.{fk.column} needs the keys of {fk.parent!r}")
            alias = f"_fk{len(found)}"
            value = F.when(
                (F.col("entity") == spec.name) & (F.col("field_count") == spec.width),
                strict_bigint(_field(spec, fk.column)),
            )
            keys = parents[fk.parent].select(
                F.col("key").alias(f"{alias}_key"), F.col("available_from").alias(f"{alias}_from")
            )
            df = df.withColumn(alias, value)
            df = df.join(bounded_broadcast(keys), F.col(alias) == F.col(f"{alias}_key"), "left")
            ok = F.col(f"{alias}_key").isNotNull()
            if as_of is not None:
                ok = ok & (F.col(f"{alias}_from").isNull() | (F.col(f"{alias}_from") < F.col(as_of)))
            df = df.withColumn(f"{alias}_ok", ok).drop(alias, f"{alias}_key", f"{alias}_from")
            found[(spec.name, fk.column)] = f"{alias}_ok"

    outcome: Column = F.lit(None).cast("string")
    failed: Column = F.lit(None).cast("string")
    for spec in reversed(specs):
        checks: list[tuple[Column, str]] = [
            (F.col("field_count") != spec.width, "malformed"),
            (F.array_contains("fields", ""), "null_field"),
        ]
        checks += [(_typed(spec, c).isNull(), "bad_timestamp") for c, t in spec.columns if t == "timestamp"]
        checks += [
            (_typed(spec, c).isNull(), "bad_type")
            for c, t in spec.columns
            if t == "bigint" and c not in spec.fk_columns
        ]
        fk_ok = [(fk.column, F.col(found[(spec.name, fk.column)])) for fk in spec.foreign_keys if (spec.name, fk.column) in found]
        if fk_ok:
            any_bad = F.lit(False)
            for _, ok in fk_ok:
                any_bad = any_bad | ~ok
            checks.append((any_bad, "orphan"))
        spec_outcome: Column = F.lit(ACCEPTED)
        for cond, label in reversed(checks):
            spec_outcome = F.when(cond, F.lit(label)).otherwise(spec_outcome)
        spec_failed = F.concat_ws(",", *[F.when(~ok, F.lit(c)) for c, ok in fk_ok]) if fk_ok else F.lit(None)
        is_spec = F.col("entity") == spec.name
        outcome = F.when(is_spec, spec_outcome).otherwise(outcome)
        failed = F.when(is_spec, spec_failed).otherwise(failed)

    df = df.withColumn("outcome", outcome)
    df = df.withColumn("failed_keys", F.when(F.col("outcome") == "orphan", failed).cast("string"))
    return df.drop(*found.values())


def typed_rows(classified: DataFrame, spec: TableSpec, run: str | Column = "upload_id", keep: Iterable[str] = ()) -> DataFrame:
    """Stored-type columns of ``spec`` taken from the split fields, plus ``run``.

    Text fields are kept verbatim; integers and timestamps that do not
    parse become null (accepted lines always parse).
    """
    run_col = F.col(run) if isinstance(run, str) else run
    cols = [F.col(k) for k in keep]
    cols += [_typed(spec, c).alias(c) for c in spec.field_names]
    cols.append(run_col.alias(spec.lineage_column))
    return classified.select(*cols)


def accepted_rows(classified: DataFrame, spec: TableSpec, run: str | Column = "upload_id", keep: Iterable[str] = ()) -> DataFrame:
    """Typed rows of the accepted lines of one entity."""
    rows = classified.where((F.col("entity") == spec.name) & (F.col("outcome") == ACCEPTED))
    return typed_rows(rows, spec, run, keep)
