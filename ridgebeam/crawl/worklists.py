"""Build worklists of pages for a crawler to fetch. This module does no fetching itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor

from ridgebeam.config import DEFAULT_CRAWL, DEFAULT_RULES, CrawlSettings, Rules
from ridgebeam.crawl import profile_pages
from ridgebeam.functions.permit_ids import has_page_url, build_page_url
from ridgebeam.functions.text import has_text
from ridgebeam.operators.joins import semi_join
from ridgebeam.operators.ranking import with_rank
from ridgebeam.permits import adu, scope


def select_candidates(permits_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter raw or streaming permits to eligible rows whose short description suggests an ADU."""
    return permits_df.where(scope.is_eligible(rules) & adu.is_candidate(rules))


def select_non_adu_permits_of_adu_builders(tagged_df: DataFrame) -> DataFrame:
    """Return the non-ADU permits of contractors who also have an ADU permit. Scans ``tagged_df`` twice."""
    return semi_join(
        tagged_df.where(~col("is_adu")), tagged_df.where("is_adu"), "license_no"
    )


def find_permits_without_url(permits_df: DataFrame) -> DataFrame:
    """Return rows whose permit ID cannot be converted to a page URL."""
    return permits_df.where(~has_page_url(col("permit_id")))


def build_permit_urls(
    permits_df: DataFrame, crawl: CrawlSettings = DEFAULT_CRAWL
) -> DataFrame:
    """Return distinct permit IDs with their page ``url``, skipping IDs without one. Supports streaming input."""
    permit_id = col("permit_id")
    distinct_ids_df = (
        permits_df.where(has_page_url(permit_id))
        .select(permit_id)
        .dropDuplicates(["permit_id"])
    )
    return distinct_ids_df.withColumn(
        "url", build_page_url(permit_id, crawl.permit_page_url)
    )


def assign_batches(
    urls_df: DataFrame, crawl: CrawlSettings = DEFAULT_CRAWL
) -> DataFrame:
    """Add a zero-based ``batch`` number in permit ID order. Only the last batch may be partial."""
    ranked_df = with_rank(urls_df, ["permit_id"])
    return ranked_df.withColumn(
        "batch", floor((col("rank") - 1) / crawl.batch_size)
    ).drop("rank")


def find_pending_permits(
    urls_df: DataFrame, descriptions_df: DataFrame, parsed_pages_df: DataFrame
) -> DataFrame:
    """Return listed permits with no description from either crawl, along with their fetch attempt counts."""
    has_description = has_text(col("full_description"))
    described_ids_df = (
        descriptions_df.where(has_description).select("permit_id").distinct()
    )
    return _find_pending(
        urls_df.join(described_ids_df, "permit_id", "left_anti"),
        parsed_pages_df,
        "permit_id",
        has_description,
    )


def find_pending_profiles(
    listings_df: DataFrame, parsed_pages_df: DataFrame
) -> DataFrame:
    """Return listed profile links with no usable stored page, along with their fetch attempt counts."""
    links_df = (
        listings_df.where(col("link").isNotNull())
        .groupBy("link")
        .agg(count("*").alias("times_listed"))
    )
    return _find_pending(
        links_df,
        parsed_pages_df.withColumnRenamed("url", "link"),
        "link",
        profile_pages.is_usable(),
    )


def find_pending_result_pages(card_counts_df: DataFrame) -> DataFrame:
    """Return result page URLs for which no fetch found a card, along with their fetch attempt counts."""
    return (
        _aggregate_attempts(card_counts_df, "url", col("cards") > 0)
        .where(~col("_done"))
        .drop("_done")
    )


def _find_pending(
    worklist_df: DataFrame, pages_df: DataFrame, join_key: str, succeeded: Column
) -> DataFrame:
    pending_df = worklist_df.join(
        _aggregate_attempts(pages_df, join_key, succeeded), join_key, "left"
    ).where(~col("_done").eqNullSafe(True))
    return pending_df.drop("_done").fillna(0, ["attempts"])


def _aggregate_attempts(
    pages_df: DataFrame, group_key: str, succeeded: Column
) -> DataFrame:
    return pages_df.groupBy(group_key).agg(
        count("*").alias("attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
        bool_or(succeeded).alias("_done"),
    )
