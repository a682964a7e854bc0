"""Column expressions used by the loader.  All of them are built-in Spark
SQL expressions, so they run inside whole-stage code generation."""

from keyloom.functions.csv_fields import csv_fields, field_at
from keyloom.functions.values import (
    empty_to_null,
    parse_offset_timestamp,
    strict_bigint,
    utc_date,
    utc_instant,
)
from keyloom.functions.lineage import chunk_run_id, entity_from_path, run_from_path

__all__ = [
    "csv_fields",
    "field_at",
    "empty_to_null",
    "parse_offset_timestamp",
    "strict_bigint",
    "utc_date",
    "utc_instant",
    "chunk_run_id",
    "entity_from_path",
    "run_from_path",
]
