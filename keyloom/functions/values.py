"""Typing rules for raw text fields.

Uploads carry every field as text.  These expressions decide which text is
a value of the stored type, without relying on ANSI casts (which throw) or
lenient casts (which turn ``7.9`` into 7).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.spec import TIMESTAMP_PATTERN, TIMESTAMP_SHAPE

# An integer key: an optional minus sign and ASCII digits, leading zeros allowed.
# The text must end there: "$" would also match before a final line end.
INTEGER_SHAPE = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """The empty string means null; a space is a value."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strict_bigint(c: Column | str) -> Column:
    """The 64-bit integer the text names, or null if it names none."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("bigint"))


def utc_instant(wall_clock: Column | str) -> Column:
    """The instant at which UTC clocks showed ``wall_clock``, a timestamp
    without zone, whatever the session's time zone."""
    return F.concat(_col(wall_clock).cast("string"), F.lit("Z")).cast("timestamp")


def utc_date(instant: Column | str) -> Column:
    """The date in UTC at ``instant``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86_400).cast("int"))


def parse_offset_timestamp(
    c: Column | str,
    pattern: str = TIMESTAMP_PATTERN,
    shape: str | None = TIMESTAMP_SHAPE,
) -> Column:
    """The UTC instant an offset timestamp names, or null.

    ``shape`` refuses text outside the documented form before the parser
    sees it; the parser then refuses dates and times that do not exist.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    return F.when(c.rlike(shape), parsed) if shape else parsed
