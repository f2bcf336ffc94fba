"""Extract fields from individual, possibly malformed CSV lines.

``from_csv`` cannot distinguish a valid line from one with an extra empty trailing field, so fields are
matched by regex. A field that starts with a double quote may contain commas and doubled quotes, and an
unclosed quote extends to the end of the line. Quotes anywhere else are treated as literals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, replace, when

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'


def has_more_fields_than(line: Column, count: int) -> Column:
    """Check whether the line has more than ``count`` fields, including empty ones."""
    return line.rlike(rf"\A(?:{_FIELD},){{{count}}}")


def extract_field(line: Column, index: int) -> Column:
    """Return the unquoted field at the zero-based ``index``, or null if it is empty or missing."""
    raw_field = regexp_extract(line, rf"\A(?:{_FIELD},){{{index}}}({_FIELD})", 1)
    unescaped = replace(
        regexp_extract(raw_field, _QUOTED_FIELD, 1), lit('""'), lit('"')
    )
    unquoted = concat(unescaped, regexp_extract(raw_field, _QUOTED_FIELD, 2))
    return nullif(
        when(raw_field.startswith('"'), unquoted).otherwise(raw_field), lit("")
    )
