"""Parse contractor profile pages from the directory: information tables, ratings and bar charts.

All tables are derived from :func:`parse` with row-level transformations, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    flatten,
    get,
    inline,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ridgebeam.crawl.markup import Selector, select_elements
from ridgebeam.functions.text import parse_decimal, parse_digits, squeeze_space
from ridgebeam.operators.components import connected_components
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize
from ridgebeam.sources.schemas import PROFILES

LICENSE_LABEL = "License #"
NO_RATING = -1.0

_BAR_LABEL_SELECTOR = Selector(
    "td",
    children_only=True,
    only=(1,),
    take=Selector("span", has_class="bar-graph-right-text", only=(0,)),
)
_SELECTORS = {
    "info_tables": Selector(
        "table",
        has_class="bz-info-table",
        take=Selector("tr", take=Selector("td", children_only=True)),
    ),
    "badges": Selector(has_class="badge-text-value", only=(1,)),
    "review_counts": Selector(has_class="contractor-rating-review-count", only=(0,)),
    "ratings": Selector(
        "meta", where=("itemprop", "ratingValue"), take="content", only=(0,)
    ),
    "bar_tables": Selector(
        "table",
        has_class="bar-graph-set",
        take=Selector("tr", take=_BAR_LABEL_SELECTOR),
    ),
    "bar_values": Selector(has_class="bar-graph-fill-text"),
}


def parse(pages: DataFrame) -> DataFrame:
    """Replace each page's markup with the raw text columns used by the rest of this module."""
    return select_elements(pages, _SELECTORS)


def is_usable() -> Column:
    """Check whether a parsed page contains a profile rather than a failed fetch."""
    return size("info_tables") > 0


def attributes(parsed: DataFrame) -> DataFrame:
    """Return each page's label/value pairs, deduplicated by label and keeping the last occurrence."""
    indexed_pairs = transform(
        _attribute_pairs(),
        lambda pair, index: struct(
            pair.label.alias("label"), index, pair.value.alias("value")
        ),
    )
    sorted_pairs_df = parsed.select("page_id", sort_array(indexed_pairs).alias("pairs"))
    deduplicated_pairs = F.filter(
        "pairs",
        lambda pair, index: ~pair.label.eqNullSafe(get("pairs", index + 1).label),
    )
    return sorted_pairs_df.select("page_id", inline(deduplicated_pairs)).select(
        "page_id", "label", "value"
    )


def extract_activity(parsed: DataFrame) -> DataFrame:
    """Return one row per chart bar, numbered from 1 across all charts on a page."""
    bars_df = parsed.select("page_id", posexplode(_bar_pairs()).alias("index", "bar"))
    return bars_df.select(
        "page_id", (col("index") + 1).cast("bigint").alias("bar_no"), "bar.*"
    )


def extract_ratings(parsed: DataFrame) -> DataFrame:
    """Return the permit count badge, review count and rating of each usable page."""
    columns = _rating_columns()
    return parsed.where(is_usable()).withColumns(columns).select("page_id", *columns)


def records(parsed: DataFrame, *carried: str) -> DataFrame:
    """Return one wide profile row per usable page, plus ``carried`` columns. Duplicate labels keep the last value."""
    reversed_pairs_df = parsed.where(is_usable()).withColumn(
        "pairs", reverse(concat(_attribute_pairs(), _bar_pairs()))
    )
    label_values_df = reversed_pairs_df.withColumns(
        {"labels": col("pairs.label"), "values": col("pairs.value")}
    )

    def get_value(label: str) -> Column:
        return get("values", array_position("labels", label).cast("int") - 1)

    columns = {field.name: get_value(field.header) for field in PROFILES.fields}
    columns |= _rating_columns() | {
        "license_no": parse_digits(get_value(LICENSE_LABEL))
    }
    aliased_cols = (value.alias(name) for name, value in columns.items())
    return label_values_df.select(
        "page_id", col("url").alias("link"), *aliased_cols, *carried
    )


def group_licenses_by_address(parsed: DataFrame) -> DataFrame:
    """Group licenses that share a profile URL, directly or transitively, into connected components."""
    url_licenses_df = (
        parsed.select("url", inline(_attribute_pairs()))
        .where(col("label") == LICENSE_LABEL)
        .select("url", parse_digits(col("value")).alias("license_no"))
    )
    url_licenses_df = materialize(url_licenses_df.dropna())
    # An edge from each license to the minimum license for its URL connects them without generating all pairs.
    min_license_df = url_licenses_df.groupBy("url").agg(
        F.min("license_no").alias("lowest")
    )
    edges_df = join_lookup(url_licenses_df, min_license_df, "url").select(
        "license_no", "lowest"
    )
    return connected_components(edges_df).toDF(
        "license_no", "group_license", "group_size"
    )


def _label_value_struct(label: Column, value: Column) -> Column:
    return struct(
        squeeze_space(label).alias("label"), squeeze_space(value).alias("value")
    )


def _attribute_pairs() -> Column:
    rows = F.filter(flatten("info_tables"), lambda cells: size(cells) >= 2)
    return transform(rows, lambda cells: _label_value_struct(cells[0], cells[1]))


def _bar_pairs() -> Column:
    """Pair each bar's label, read from its second cell, with the page's bar value at the same index."""
    return transform(
        flatten("bar_tables"),
        lambda cells, index: _label_value_struct(
            get(get(cells, 1), 0), get("bar_values", index)
        ),
    )


def _rating_columns() -> dict[str, Column]:
    review_count = parse_digits(squeeze_space(get("review_counts", 0)))
    rating = parse_decimal(squeeze_space(get("ratings", 0)))
    is_rated = review_count.isNotNull() & rating.isNotNull()
    return {
        "numb_permits": squeeze_space(get("badges", 1)),
        "numb_revs": when(is_rated, review_count).otherwise(0),
        "rate": when(is_rated, rating).otherwise(NO_RATING),
    }
