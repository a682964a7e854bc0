"""Declarative table specs.

A ``TableSpec`` says everything the loader needs to know about one keyed
entity: the field order of its headerless CSV uploads, the stored type of
every column, the key that upserts match on and the foreign keys that
must point at rows of other tables.  Every entry point looks the entity
up here and refuses names it does not know.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Parse pattern for upload timestamps: ISO date and time to the second,
# followed by a zone offset written as Z, +HH, -HH, +HHMM or -HHMM.
TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
# The same shape as a regular expression, used to refuse text that the
# parser would otherwise accept leniently (a lower-case z, for instance).
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)\z"

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must name an existing ``parent_key`` of table ``parent``."""

    column: str
    parent: str
    parent_key: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: str = "id"
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    timestamp_pattern: str = TIMESTAMP_PATTERN
    timestamp_shape: str = TIMESTAMP_SHAPE
    lineage_column: str = "run"

    @property
    def field_names(self) -> list[str]:
        """Raw CSV field names, in upload order."""
        return [c for c, _ in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def process(self) -> str:
        """Process name written to the run ledger."""
        return f"upload_{self.name}"

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def fk_columns(self) -> list[str]:
        return [fk.column for fk in self.foreign_keys]

    @property
    def stored_schema(self) -> T.StructType:
        """Schema of the stored table: the typed fields plus the run column."""
        fields = [T.StructField(c, _TYPES[t], True) for c, t in self.columns]
        fields.append(T.StructField(self.lineage_column, T.StringType(), True))
        return T.StructType(fields)

    @property
    def stored_columns(self) -> list[str]:
        return self.field_names + [self.lineage_column]

    @property
    def label_column(self) -> str | None:
        """The single text column of a two-column dimension, if any."""
        text = [c for c, t in self.columns if t == "string"]
        return text[0] if len(self.columns) == 2 and len(text) == 1 else None


DEPARTMENTS = TableSpec("departments", (("id", "bigint"), ("department", "string")))
JOBS = TableSpec("jobs", (("id", "bigint"), ("job", "string")))
HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    (
        ("id", "bigint"),
        ("name", "string"),
        ("datetime", "timestamp"),
        ("department_id", "bigint"),
        ("job_id", "bigint"),
    ),
    foreign_keys=(
        ForeignKey("department_id", "departments"),
        ForeignKey("job_id", "jobs"),
    ),
)

# Registered entities, dimensions first so that a loader applying them in
# this order never checks a fact against a parent it has yet to load.
ENTITIES: dict[str, TableSpec] = {s.name: s for s in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}
DIMENSIONS = ("departments", "jobs")

# Ledger columns.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("process", T.StringType(), True),
        T.StructField("timestamp", T.TimestampNTZType(), True),
    ]
)


class UnknownEntityError(ValueError):
    pass


def get_spec(name: str) -> TableSpec:
    """Look an entity up by its exact name; case and spaces matter."""
    try:
        return ENTITIES[name]
    except KeyError:
        raise UnknownEntityError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
