"""Deduplicate directory profiles by license and extract their numeric features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridgebeam.functions.text import parse_project_count
from ridgebeam.operators.ranking import first_per_key

REVIEW_COLUMNS = ("numb_revs", "rate")
# Project counts, by project type and price band, included in the feature table.
COUNT_COLUMNS = (
    "home_additions",
    "new_constructions",
    "garage_constructions",
    "price_lt_5k",
    "price_5k_20k",
    "price_20k_50k",
    "price_50k_100k",
    "price_250k_500k",
)
SAVED_ORDER = ("shard", "row_no")
FETCH_ORDER = ("fetched_at", "page_id")


def deduplicate_by_shard_order(profiles: DataFrame) -> DataFrame:
    """Keep the first row per license in shard order. Shards overlap and may contain conflicting values."""
    return first_per_key(profiles, "license_no", SAVED_ORDER)


def deduplicate_by_fetch_order(records: DataFrame) -> DataFrame:
    """Deduplicate records extracted from stored pages, keeping the earliest fetch per license."""
    return first_per_key(records, "license_no", FETCH_ORDER)


def extract_numeric_features(
    profiles: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Select the license, reviews, parsed project counts and ``passthrough_columns``. Missing features become 0."""
    counts = (parse_project_count(col(name)).alias(name) for name in COUNT_COLUMNS)
    features = profiles.select(
        "license_no", *REVIEW_COLUMNS, *counts, *passthrough_columns
    )
    return features.fillna(0, [*REVIEW_COLUMNS, *COUNT_COLUMNS])


def get_first_profile_features(profiles: DataFrame) -> DataFrame:
    """Return the numeric features, shard and row number of each license's first profile. Supports streaming."""
    projected = profiles.select(
        "license_no", *REVIEW_COLUMNS, *COUNT_COLUMNS, *SAVED_ORDER
    )
    return extract_numeric_features(deduplicate_by_shard_order(projected), *SAVED_ORDER)
