"""Inspections from the public feed and from crawled permit pages, which fill gaps in that feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.functions.permit_ids import normalize_permit_id
from ridgebeam.operators.date_lookup import parse_date_column
from ridgebeam.operators.joins import semi_join
from ridgebeam.operators.ranking import first_per_key

PUBLIC, SCRAPED = "public", "scraped"


def conform_public(public_df: DataFrame) -> DataFrame:
    """Conform the public feed to the common schema: hyphenated ids, parsed dates and a ``feed`` column."""
    return parse_date_column(_rename_public(public_df), "inspection_date")


def conform_scraped(requests_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform crawled inspection requests to the common schema, followed by any ``passthrough_cols``."""
    return parse_date_column(
        _rename_scraped(requests_df, *passthrough_cols), "inspection_date"
    )


def union_feeds(public_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Union both feeds into one table or stream with the common schema, without deduplicating."""
    return parse_date_column(
        _rename_public(public_df).unionByName(_rename_scraped(requests_df)),
        "inspection_date",
    )


def get_first_inspections(inspections_df: DataFrame) -> DataFrame:
    """Return each permit's earliest inspection of any result. Break ties by feed (public first), type and result."""
    sort_cols = ("inspection_date", "feed", "inspection_type", "inspection_result")
    nulls_last_order = [
        expr for name in sort_cols for expr in (isnull(name), col(name))
    ]
    earliest_df = first_per_key(
        inspections_df.where(isnotnull("permit_id")), "permit_id", nulls_last_order
    )
    return earliest_df.withColumnsRenamed(
        {name: f"first_{name}" for name in sort_cols if name != "feed"}
    )


def summarize(inspections_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each permit's first inspection date, approved inspection count (``insp_count``) and row count."""
    summary_df = inspections_df.groupBy("permit_id").agg(
        F.min("inspection_date").alias("first_inspection_date"),
        count_if(_is_approved(rules)).alias("insp_count"),
        count("permit_id").alias("inspection_rows"),
    )
    # Drop the null id. A filter on the id itself would be pushed down to the scan and normalize each id twice.
    return summary_df.where("inspection_rows > 0")


def merge_summaries(
    left_df: DataFrame, right_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge two inspection summaries by permit, also computing any ``extra_aggs``."""
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .groupBy("permit_id")
        .agg(
            F.min("first_inspection_date").alias("first_inspection_date"),
            F.sum("insp_count").alias("insp_count"),
            F.sum("inspection_rows").alias("inspection_rows"),
            *extra_aggs,
        )
    )


def compute_feed_overlap(
    inspections_df: DataFrame, crawled_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each crawled permit, count the inspections in both feeds and those missing from the public feed.

    Inspections with the same date, type and result are matched by count rather than pairwise.
    Few permits are crawled, so a semi join on the ids in ``crawled_df`` filters out the rest first.
    With a shuffle hash join, each task holds only its partition of those ids and streams the feeds,
    whereas a sort-merge join would sort the feeds in full.
    """
    feed_counts_df = (
        semi_join(inspections_df, crawled_df.hint("shuffle_hash"), "permit_id")
        .groupBy("permit_id", "inspection_date", "inspection_type", "inspection_result")
        .agg(*(count_if(col("feed") == feed).alias(feed) for feed in (PUBLIC, SCRAPED)))
    )
    shared_count = least(PUBLIC, SCRAPED)
    return (
        feed_counts_df.groupBy("permit_id")
        .agg(
            F.sum(PUBLIC).alias("public_rows"),
            F.sum(SCRAPED).alias("scraped_rows"),
            F.sum(shared_count).alias("shared_rows"),
            F.sum(when(_is_approved(rules), shared_count).otherwise(0)).alias(
                "shared_approved"
            ),
        )
        .withColumn("missing_in_public", col("scraped_rows") - col("shared_rows"))
    )


def _rename_public(public_df: DataFrame) -> DataFrame:
    return public_df.select(
        normalize_permit_id(col("permit")).alias("permit_id"),
        "inspection_date",
        "inspection_type",
        "inspection_result",
        lit(PUBLIC).alias("feed"),
    )


def _rename_scraped(requests_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    return requests_df.selectExpr(
        "permit_id",
        "request_date AS inspection_date",
        "section_name AS inspection_type",
        "request_status AS inspection_result",
        f"'{SCRAPED}' AS feed",
        *passthrough_cols,
    )


def _is_approved(rules: Rules) -> Column:
    return col("inspection_result") == rules.approved_result
