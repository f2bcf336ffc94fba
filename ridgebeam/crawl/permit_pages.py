"""Parse the city's permit pages into full descriptions, status history and inspection requests.

All tables are derived from :func:`parse` with row-level transformations, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    flatten,
    get,
    posexplode,
    size,
    transform,
    when,
)

from ridgebeam.crawl.markup import Selector, select_elements
from ridgebeam.functions.permit_ids import permit_id_from_url
from ridgebeam.functions.text import has_text, strip_space
from ridgebeam.operators.ranking import last_per_key

STATUS_COLUMNS = ("action", "action_date", "person")
INSPECTION_COLUMNS = ("section_name", "request_date", "request_status", "inspector")
# The work description is the seventh entry in the page's definition list.
_DESCRIPTION_INDEX = 6

_CELL_SELECTOR = Selector(
    "tbody",
    children_only=True,
    take=Selector("tr", children_only=True, take=Selector("td", children_only=True)),
)
_DESCRIPTION_SELECTOR = Selector("dd", only=(_DESCRIPTION_INDEX,))
_SELECTORS = {
    "tables": Selector(
        "table",
        where=("class", "table table-details"),
        take=_CELL_SELECTOR,
        only=(0, -1),
    ),
    "fact_lists": Selector(
        "dl",
        where=("class", "dl-horizontal xs-datalist"),
        take=_DESCRIPTION_SELECTOR,
        only=(0,),
    ),
}


def parse(pages: DataFrame) -> DataFrame:
    """Parse each page into a row with its permit ID, ``outcome``, description, and status and inspection arrays.

    Statuses come from the first detail table and inspections from the last, if there are at least two.
    No content is extracted from a page whose URL has no permit ID.
    """
    elements_df = select_elements(pages, _SELECTORS).withColumn(
        "permit_id", permit_id_from_url(col("url"))
    )
    has_id = col("permit_id").isNotNull()
    table_count = size("tables")
    outcome = (
        when(~has_id, "bad_url")
        .when(table_count == 0, "no_table")
        .when(table_count == 1, "one_table")
        .otherwise("ok")
    )
    description = strip_space(get(get("fact_lists", 0), _DESCRIPTION_INDEX))
    return elements_df.select(
        "page_id",
        "fetched_at",
        "permit_id",
        outcome.alias("outcome"),
        when(has_id, description).alias("full_description"),
        _non_empty_cells(when(has_id, get("tables", 0))).alias("statuses"),
        _non_empty_cells(
            when(has_id & (table_count > 1), get("tables", table_count - 1))
        ).alias("inspections"),
    )


def extract_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per status history entry on each page."""
    return _explode_table_rows(parsed, "statuses", STATUS_COLUMNS)


def inspections(parsed: DataFrame, *carried: str) -> DataFrame:
    """Return one row per inspection request on each page, with the ``carried`` passthrough columns appended."""
    return _explode_table_rows(parsed, "inspections", INSPECTION_COLUMNS, *carried)


def descriptions(parsed: DataFrame) -> DataFrame:
    """Return the full work description of each page that has one, including empty strings."""
    return parsed.select("page_id", "permit_id", "full_description").dropna()


def summarize_parse_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each page's parse outcome and its status, inspection and description row counts."""
    return parsed.select(
        "page_id",
        "permit_id",
        "outcome",
        size("statuses").cast("bigint").alias("status_rows"),
        size("inspections").cast("bigint").alias("inspection_rows"),
        col("full_description").isNotNull().cast("bigint").alias("description_rows"),
    )


def get_latest_contents(parsed: DataFrame, *content_cols: str) -> DataFrame:
    """Return ``content_cols`` from each permit's most recently fetched complete page. Supports streaming input."""
    complete_df = parsed.where(col("outcome") == "ok").select(
        "permit_id", "page_id", "fetched_at", *content_cols
    )
    return last_per_key(complete_df, "permit_id", ("fetched_at", "page_id"))


def get_latest_descriptions(parsed: DataFrame) -> DataFrame:
    """Return each permit's most recently fetched non-empty description, regardless of parse outcome."""
    descriptions_df = parsed.select(
        "permit_id", "page_id", "fetched_at", "full_description"
    )
    return last_per_key(
        descriptions_df.where(has_text(col("full_description"))),
        "permit_id",
        ("fetched_at", "page_id"),
    )


def _non_empty_cells(table: Column) -> Column:
    """Trim each row's cells and drop empty ones, shifting later cells left. A null table returns an empty array."""
    rows = transform(
        flatten(table), lambda cells: array_remove(transform(cells, strip_space), "")
    )
    return coalesce(rows, array())


def _explode_table_rows(
    parsed: DataFrame, table_col: str, column_names: Sequence[str], *carried: str
) -> DataFrame:
    return parsed.select("*", posexplode(table_col).alias("index", "cells")).select(
        "page_id",
        (col("index") + 1).cast("bigint").alias("row_no"),
        "permit_id",
        *(get("cells", index).alias(name) for index, name in enumerate(column_names)),
        *carried,
    )
