"""Date expressions at day granularity. No timestamps are involved, so results are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    lit,
    locate,
    replace,
    substring,
    substring_index,
    when,
)

# The date may be followed by a space or "T" and an arbitrary suffix, such as a time.
_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}(?![^ T])"
_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?![^ T])"


def parse_date(text: Column) -> Column:
    """Parse ``M/D/YYYY`` or ``YYYY-MM-DD``, returning null for other formats and invalid dates."""
    # Rearranging the string and casting it is faster than using a date formatter.
    year = substring(text, locate("/", text, 4) + 1, 4)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    return (
        when(text.rlike(_MONTH_DAY_YEAR), concat(year, lit("-"), month_and_day))
        .when(text.rlike(_YEAR_MONTH_DAY), substring(text, 1, 10))
        .try_cast("date")
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")
