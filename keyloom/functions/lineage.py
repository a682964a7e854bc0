"""Lineage carried in storage paths and run ids.

Landed files live under ``<entity>/<run>/...`` or, when written by a
partitioned Spark sink, under ``<entity>/run=<run>/...``.  Both layouts
give back the entity and the run as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative path: entity directory, then a run directory in either layout.
# A partitioned Spark sink also names the entity directory ``entity=<entity>``.
_PATH_REGEX = r"(?:^|/)(?:entity=)?([^/]+)/(?:run=)?([^/]+)/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_from_path(path: Column | str) -> Column:
    """The directory two levels above the file, without any ``entity=`` prefix."""
    return F.regexp_extract(_col(path), _PATH_REGEX, 1)


def run_from_path(path: Column | str) -> Column:
    """The directory holding the file, without any ``run=`` prefix, as text."""
    return F.regexp_extract(_col(path), _PATH_REGEX, 2)


def chunk_run_id(upload_id: Column | str, chunk: Column | str) -> Column:
    """Run id of one chunk of an upload: ``<upload_id>-<chunk, nine digits>``.

    Upload ids sort in arrival order, so chunk runs sort in arrival order
    and then in chunk order.
    """
    return F.format_string("%s-%09d", _col(upload_id), _col(chunk))
