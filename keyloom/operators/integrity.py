"""Foreign-key reports built on classified lines and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.classify import typed_rows
from keyloom.operators.joins import bounded_broadcast
from keyloom.spec import TableSpec


def orphan_rows(classified: DataFrame, spec: TableSpec, fk_column: str) -> DataFrame:
    """Lines that passed every check before the foreign keys and whose
    ``fk_column`` names no parent, whatever the other keys do."""
    failing = classified.where(
        (F.col("entity") == spec.name)
        & (F.col("outcome") == "orphan")
        & F.array_contains(F.split("failed_keys", ","), fk_column)
    )
    rows = typed_rows(failing, spec, keep=("upload_id", "line_no"))
    return rows.select(spec.lineage_column, *spec.field_names)


def distinct_orphans(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Orphan rows once per distinct value of all stored columns.

    Identical rows are merged; ``failed_keys`` lists every foreign key any
    merged row failed, in spec order.  The aggregation combines rows
    map-side, so repeated lines shuffle one row per task.
    """
    orphans = classified.where((F.col("entity") == spec.name) & (F.col("outcome") == "orphan"))
    rows = typed_rows(orphans, spec, keep=("failed_keys",))
    cols = [spec.lineage_column] + spec.field_names
    flags = [
        F.max(F.array_contains(F.split("failed_keys", ","), fk.column)).alias(f"_bad{i}")
        for i, fk in enumerate(spec.foreign_keys)
    ]
    merged = rows.groupBy(*cols).agg(*flags)
    failed = F.concat_ws(",", *[F.when(F.col(f"_bad{i}"), F.lit(fk.column)) for i, fk in enumerate(spec.foreign_keys)])
    return merged.select(*cols, failed.alias("failed_keys"))


def table_integrity(table: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose foreign keys are null or name no parent row."""
    df = table
    bad_cols = []
    for i, fk in enumerate(spec.foreign_keys):
        keys = parents[fk.parent].select(F.col(fk.parent_key).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull()).distinct()
        df = df.join(bounded_broadcast(keys), F.col(fk.column) == F.col(f"_pk{i}"), "left")
        bad_cols.append((fk.column, F.col(f"_pk{i}").isNull()))
    failed = F.concat_ws(",", *[F.when(bad, F.lit(c)) for c, bad in bad_cols])
    out = df.withColumn("failed_keys", failed).where(F.col("failed_keys") != "")
    return out.select(spec.key, *spec.fk_columns, "failed_keys")
