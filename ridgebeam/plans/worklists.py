"""Jobs that build the crawler's worklists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgebeam.config import DEFAULT_CRAWL, DEFAULT_RULES, CrawlSettings, Rules
from ridgebeam.crawl import listings, worklists
from ridgebeam.functions.permit_ids import URL_PARAMETERS, split_permit_id
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.schemas import (
    FULL_DESCRIPTIONS,
    LISTING_LINES,
    LISTING_PAGES,
    PERMITS,
)


def permit_page_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    crawl: CrawlSettings = DEFAULT_CRAWL,
) -> DataFrame:
    """Build a batched worklist of page URLs for all candidate ADU permits.

    Writes ``permit_page_worklist.parquet``, partitioned by ``batch``. Candidates whose ID cannot be
    converted to a URL are written to ``unaddressable_candidates.parquet``.
    """
    output = OutputFolder(spark, output_dir)
    permits = Inputs(spark, input_dir).read(PERMITS)
    # Filter on the ID first so this pass runs the keyword filter on only a few rows.
    output.save_table(
        "unaddressable_candidates",
        worklists.select_candidates(worklists.find_permits_without_url(permits), rules),
    )
    batched_urls = worklists.assign_batches(
        worklists.build_permit_urls(worklists.select_candidates(permits, rules), crawl),
        crawl,
    )
    worklist = batched_urls.withColumns(split_permit_id(col("permit_id"))).select(
        "permit_id", *URL_PARAMETERS, "url", "batch"
    )
    return output.save_table("permit_page_worklist", worklist, partition_by="batch")


def builder_permit_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    crawl: CrawlSettings = DEFAULT_CRAWL,
) -> DataFrame:
    """Build a worklist of ADU builders' non-ADU permits, needed to complete their inspection history.

    Writes ``builder_permit_worklist.parquet``, partitioned by ``batch``.
    """
    tagged_permits = materialize(
        Inputs(spark, input_dir, rules).tagged.select(
            "permit_id", "license_no", "is_adu"
        )
    )
    worklist = worklists.assign_batches(
        worklists.build_permit_urls(
            worklists.select_non_adu_permits_of_adu_builders(tagged_permits), crawl
        ),
        crawl,
    )
    return OutputFolder(spark, output_dir).save_table(
        "builder_permit_worklist", worklist, partition_by="batch"
    )


def pending_permit_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    crawl: CrawlSettings = DEFAULT_CRAWL,
) -> DataFrame:
    """List the candidate ADU permits that have no crawled description yet.

    Writes ``pending_permit_pages.parquet``.
    """
    inputs = Inputs(spark, input_dir)
    urls = worklists.build_permit_urls(
        worklists.select_candidates(inputs.read(PERMITS), rules), crawl
    )
    pending = worklists.find_pending_permits(
        urls, inputs.read(FULL_DESCRIPTIONS), inputs.parsed_permit_pages
    )
    return OutputFolder(spark, output_dir).save_table("pending_permit_pages", pending)


def pending_listing_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the directory result pages whose contractors are missing because every fetch failed.

    Writes ``pending_listing_pages.parquet``.
    """
    card_counts = listings.count_cards(
        Inputs(spark, input_dir).read_pages(LISTING_PAGES)
    )
    return OutputFolder(spark, output_dir).save_table(
        "pending_listing_pages", worklists.find_pending_result_pages(card_counts)
    )


def listing_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the profile link from each line of a malformed listings file.

    Writes lines with too many fields, and their line numbers, to ``skipped_listing_lines.parquet``.
    """
    lines = Inputs(spark, input_dir).read(LISTING_LINES)
    OutputFolder(spark, output_dir).save_table(
        "skipped_listing_lines", listings.find_overlong_lines(lines)
    )
    return listings.parse_lines(lines).select("line_no", "link")


def pending_profile_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the profile links that have not been fetched successfully yet.

    Writes ``pending_profile_links.parquet``.
    """
    inputs = Inputs(spark, input_dir)
    pending = worklists.find_pending_profiles(
        listings.parse_lines(inputs.read(LISTING_LINES)), inputs.parsed_profile_pages
    )
    return OutputFolder(spark, output_dir).save_table("pending_profile_links", pending)
