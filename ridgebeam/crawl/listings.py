"""Parse directory listings from contractor cards on stored result pages and from saved CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    transform,
)

from ridgebeam.crawl.markup import Selector, select_elements
from ridgebeam.functions import csv_lines
from ridgebeam.functions.text import parse_integer, squeeze_space

LISTING_COLUMNS = ("name", "bz_score", "projects", "link")
NO_SCORE = -1
PROJECT_SUFFIX = " & "

_CARD_SELECTOR = Selector(
    has_class="contractor-details",
    take={
        "names": Selector("div", where=("itemprop", "name"), only=(0,)),
        "scores": Selector("div", has_class="bz-score-label", only=(0,)),
        "projects": Selector("div", has_class="project-stat-item-label"),
        "links": Selector(has_class="contractor-name-link", take="href", only=(0,)),
    },
)


def parse(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``cards`` array holding each card's raw text fields."""
    return select_elements(pages, {"cards": _CARD_SELECTOR})


def extract_cards(pages: DataFrame) -> DataFrame:
    """Return one row per contractor card, numbered from 1 within each page. Duplicates are preserved."""
    parsed_pages = parse(pages.select("page_id", "url", "html"))
    score_text = get(split(get("card.scores", 0), ":"), 1)
    projects = transform(
        "card.projects", lambda label: concat(squeeze_space(label), lit(PROJECT_SUFFIX))
    )
    return parsed_pages.select(
        "page_id", posexplode("cards").alias("index", "card")
    ).select(
        "page_id",
        (col("index") + 1).cast("bigint").alias("card_no"),
        squeeze_space(get("card.names", 0)).alias("name"),
        coalesce(parse_integer(squeeze_space(score_text)), lit(NO_SCORE)).alias(
            "bz_score"
        ),
        array_join(projects, "").alias("projects"),
        get("card.links", 0).alias("link"),
    )


def count_cards(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``cards``, the number of cards on each page."""
    return parse(pages).withColumn("cards", size("cards"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into listings. Pad missing fields; skip blank lines, headers and lines with extra fields."""
    record = col("record")
    records = lines.select("line_no", _strip_carriage_return().alias("record"))
    fields = {
        name: csv_lines.extract_field(record, index)
        for index, name in enumerate(LISTING_COLUMNS)
    }
    fields["bz_score"] = parse_integer(fields["bz_score"])
    valid_records = records.where(
        ~record.isin("", ",".join(LISTING_COLUMNS)) & ~_is_overlong(record)
    )
    return valid_records.withColumns(fields).drop("record")


def find_overlong_lines(lines: DataFrame) -> DataFrame:
    """Return lines with too many fields, usually due to an unquoted comma. Their ``link`` is unreliable."""
    return lines.where(_is_overlong(_strip_carriage_return()))


def _strip_carriage_return() -> Column:
    return regexp_replace("line_text", r"\r\z", "")


def _is_overlong(record: Column) -> Column:
    return csv_lines.has_more_fields_than(record, len(LISTING_COLUMNS))
