"""Joins against small lookup sides.

Dimension keys, upload metadata and per-bucket offsets are small next to
the upload lines they are joined with.  ``bounded_broadcast`` broadcasts
such a side only after checking that it really is small; beyond the bound
the join is left to Spark's shuffle joins (with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_CONF = "keyloom.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_row_limit(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(conf) if conf else DEFAULT_BROADCAST_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when
    the side turns out to be large.
    """
    limit = broadcast_row_limit(df) if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
