"""Upload requests and their lines.

``uploads`` holds one row per request with the entity it names;
``upload_lines`` holds one row per physical line of its body.  Only the
exact names of registered entities count: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.operators.joins import bounded_broadcast
from keyloom.spec import ENTITIES


def is_known_entity(entity: str = "entity", names: Iterable[str] | None = None):
    return F.col(entity).isin(list(names or ENTITIES))


def known_uploads(uploads: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    return uploads.where(is_known_entity("entity", names))


def entity_lines(
    uploads: DataFrame,
    upload_lines: DataFrame,
    names: Iterable[str] | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """``upload_id, line_no, entity, text`` for lines of uploads of known entities.

    Blank lines (empty text) are dropped unless ``keep_blank``; a line of
    spaces is not blank.
    """
    heads = bounded_broadcast(known_uploads(uploads, names).select("upload_id", "entity"))
    lines = upload_lines if keep_blank else upload_lines.where(F.col("text") != "")
    return lines.join(heads, "upload_id").select("upload_id", "line_no", "entity", "text")
