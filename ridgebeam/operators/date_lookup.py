"""Bulk parsing of date strings using a broadcast lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col

from ridgebeam.functions.dates import parse_date

# Every date in a twenty-year range in the common formats: about 20,000 rows, regardless of input size.
_CALENDAR_SQL = """
SELECT _day, explode(array_distinct(array(
           concat_ws('/', lpad(month(_day), 2, '0'), lpad(day(_day), 2, '0'), year(_day)),
           concat_ws('/', month(_day), day(_day), year(_day)),
           string(_day)
       ))) AS _spelling
FROM (SELECT date_add(DATE '2010-01-01', int(id)) AS _day FROM range(0, 7305, 1, 1))"""


def parse_date_column(rows: DataFrame, name: str) -> DataFrame:
    """Convert a string column of a large table or stream to dates, with the same result as :func:`parse_date`.

    Nearly all rows contain one of a few thousand dates, and a lookup is much cheaper than parsing.
    Only strings missing from the calendar table are parsed. A date-typed column is left unchanged.
    """
    if (name, "date") in rows.dtypes:
        return rows
    raw_date = col(name)
    joined_df = rows.join(
        broadcast(rows.sparkSession.sql(_CALENDAR_SQL)),
        raw_date == col("_spelling"),
        "left",
    )
    return joined_df.withColumn(name, coalesce("_day", parse_date(raw_date))).drop(
        "_spelling", "_day"
    )
