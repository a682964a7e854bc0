"""Split one line of headerless CSV into its fields.

The dialect is the one uploads use: comma separator, double-quote
quoting, a doubled quote inside quotes stands for one quote.  Quotes are
removed and nothing is trimmed.  The split is a regular expression over
the line, evaluated in the JVM, so it needs no Python worker and works on
lines of any length or field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field that ends at a comma or at the end of the line,
# or else everything up to the next comma.  The lookbehind anchors each
# field at the start of the line or just after a separator; possessive
# quantifiers keep long names from exhausting the regex stack.
FIELD_REGEX = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith(F.lit('"')) & x.endswith(F.lit('"'))
    inner = x.substr(F.lit(2), F.length(x) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def csv_fields(text: Column | str) -> Column:
    """``array<string>`` of the unquoted fields of a CSV line.

    A line without a quote character is split on commas directly (keeping
    trailing empty fields); only lines with quotes go through the regular
    expression.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = F.transform(F.regexp_extract_all(text, F.lit(FIELD_REGEX), 1), _unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def field_at(fields: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, or null when absent."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.get(fields, position - 1)
