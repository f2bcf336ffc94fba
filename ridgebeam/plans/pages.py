"""Jobs that extract tables from stored pages. Unparseable pages yield no rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from ridgebeam.config import DEFAULT_CRAWL, DEFAULT_RULES, CrawlSettings, Rules
from ridgebeam.contractors import measures, profiles
from ridgebeam.crawl import listings, permit_pages, profile_pages, shards
from ridgebeam.functions.permit_ids import has_adu_code
from ridgebeam.operators.joins import semi_join
from ridgebeam.permits import adu, inspections, projects
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources.folders import OutputFolder, exists, materialize
from ridgebeam.sources.schemas import (
    FULL_DESCRIPTIONS,
    INSPECTION_REQUESTS,
    LISTING_PAGES,
    PERMIT_RECRAWL_PAGES,
    PROFILE_PAGES,
    PROFILES,
    Table,
)
from ridgebeam.sources.tables import append_to_table


def listing_cards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract contractor cards from the directory's listing pages.

    Writes ``listing_cards.parquet`` and ``listings.csv``. The CSV is sorted in page order.
    """
    output = OutputFolder(spark, output_dir)
    pages = Inputs(spark, input_dir).read_pages(LISTING_PAGES)
    cards = output.save_table("listing_cards", listings.extract_cards(pages))
    output.save_csv(
        "listings",
        cards.orderBy("page_id", "card_no").select(*listings.LISTING_COLUMNS),
    )
    return cards


def profile_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract label-value pairs from the information tables on profile pages."""
    return profile_pages.attributes(Inputs(spark, input_dir).parsed_profile_pages)


def profile_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the permit badge, review count and rating from each profile page."""
    return profile_pages.extract_ratings(Inputs(spark, input_dir).parsed_profile_pages)


def profile_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the project bar chart data from profile pages."""
    return profile_pages.extract_activity(Inputs(spark, input_dir).parsed_profile_pages)


def profile_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one wide record from each usable profile page.

    Writes ``profile_records.parquet`` and ``profile_records.csv``.
    """
    output = OutputFolder(spark, output_dir)
    records = output.save_table(
        "profile_records",
        profile_pages.records(Inputs(spark, input_dir).parsed_profile_pages),
    )
    output.save_csv("profile_records", records)
    return records


def directory_profile_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one row of numeric features per license from the profiles linked on listing pages.

    Writes the outputs of :func:`listing_cards`, plus ``listed_profile_records.parquet`` and
    ``directory_profile_counts.parquet``.
    """
    output = OutputFolder(spark, output_dir)
    # Join on link after parsing, because a parsed record is much smaller than its raw page.
    records = profile_pages.records(
        Inputs(spark, input_dir).parsed_profile_pages, "fetched_at"
    )
    cards = listing_cards(spark, input_dir, output.root)
    listed = output.save_table(
        "listed_profile_records", semi_join(records, cards, "link")
    )
    features = profiles.deduplicate_by_fetch_order(
        profiles.extract_numeric_features(listed, "link", *profiles.FETCH_ORDER)
    )
    counts = features.select(
        "license_no", "link", *profiles.REVIEW_COLUMNS, *profiles.COUNT_COLUMNS
    )
    return output.save_table("directory_profile_counts", counts)


def profile_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crawl: CrawlSettings = DEFAULT_CRAWL,
) -> DataFrame:
    """Build new shards of the ``profiles`` table from stored profile pages and return their rows.

    Rows are in fetch order, and shard numbering continues from the highest in the input folder. Writes
    ``delivery/profiles.parquet``. Deduplication across shards keeps the first profile per license, so these
    shards only add new licenses; ``features_after_directory_crawl`` also updates existing ones.
    """
    inputs = Inputs(spark, input_dir)
    records = materialize(
        profile_pages.records(inputs.parsed_profile_pages, "fetched_at")
    )
    shard_rows = shards.build_profile_shards(
        records, shards.get_next_shard_number(inputs.read(PROFILES)), crawl
    )
    return OutputFolder(spark, output_dir).save_table(
        f"delivery/{PROFILES.name}", shard_rows
    )


def linked_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group licenses that belong to the same business according to their profile pages."""
    return profile_pages.group_licenses_by_address(
        Inputs(spark, input_dir).parsed_profile_pages
    )


def unreadable_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """List directory pages that yield no rows because unclosed tags would cause unbounded text duplication.

    Permit pages are unaffected because only a few of their elements are parsed.
    """
    inputs = Inputs(spark, input_dir)

    def find_unreadable(
        table: Table, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        failed = parse(inputs.read_pages(table)).where("NOT is_readable")
        return failed.select(
            lit(table.name).alias("table_name"), "page_id", "url", "fetched_at"
        )

    return find_unreadable(LISTING_PAGES, listings.parse).union(
        find_unreadable(PROFILE_PAGES, profile_pages.parse)
    )


def permit_page_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the status history from each permit page."""
    return permit_pages.extract_statuses(Inputs(spark, input_dir).parsed_permit_pages)


def permit_page_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the inspection requests from each permit page."""
    return permit_pages.inspections(Inputs(spark, input_dir).parsed_permit_pages)


def permit_page_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the full work description from each permit page."""
    return permit_pages.descriptions(Inputs(spark, input_dir).parsed_permit_pages)


def permit_page_harvest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all three tables in a single scan of the permit pages and return each page's parse outcome.

    Writes ``permit_page_statuses.parquet``, ``permit_page_inspections.parquet`` and
    ``permit_page_descriptions.parquet``.
    """
    output = OutputFolder(spark, output_dir)
    parsed = materialize(Inputs(spark, input_dir).parsed_permit_pages)
    output.save_table("permit_page_statuses", permit_pages.extract_statuses(parsed))
    output.save_table("permit_page_inspections", permit_pages.inspections(parsed))
    output.save_table("permit_page_descriptions", permit_pages.descriptions(parsed))
    return permit_pages.summarize_parse_outcomes(parsed)


def crawl_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crawl: CrawlSettings = DEFAULT_CRAWL,
    pages_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Build new description and inspection shards from stored permit pages and return counts per shard.

    Reads ``permit_pages`` and, if present, ``permit_recrawl_pages`` from ``pages_dir`` (default: the input
    folder). Takes each permit's latest description and the inspections from its latest complete page,
    excluding rows already in earlier shards. This prevents double counting and makes the job safe to
    rerun, even after an interruption. Shard numbering continues from the highest existing shard.

    Writes ``full_descriptions.parquet`` and ``inspection_requests.parquet`` to the ``delivery`` folder.
    With ``append``, also appends the shards to the input folder, which must have been created by the load jobs.
    """
    inputs = Inputs(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    page_inputs = Inputs(spark, pages_dir or input_dir)
    parsed = page_inputs.parsed_permit_pages
    if exists(spark, f"{page_inputs.folder}/{PERMIT_RECRAWL_PAGES.name}.parquet"):
        parsed = parsed.union(
            permit_pages.parse(page_inputs.read_pages(PERMIT_RECRAWL_PAGES))
        )
    parsed = materialize(parsed.drop("statuses"))
    extracted = {
        FULL_DESCRIPTIONS: permit_pages.get_latest_descriptions(parsed),
        INSPECTION_REQUESTS: permit_pages.inspections(
            permit_pages.get_latest_contents(parsed, "inspections")
        ),
    }
    descriptions, requests = (
        materialize(shards.find_new_rows(df, inputs.read(table), table))
        for table, df in extracted.items()
    )
    first_shard = max(
        shards.get_next_shard_number(inputs.read(table)) for table in extracted
    )
    assignments = shards.assign_shards(
        descriptions.select("permit_id").union(requests.select("permit_id")),
        first_shard,
        crawl,
    )

    def write_shards(df: DataFrame, table: Table) -> DataFrame:
        stored = output.save_table(
            f"delivery/{table.name}", shards.build_shard_rows(df, assignments, table)
        )
        if append:
            append_to_table(stored, inputs.folder, table)
        return stored.select(
            "shard",
            "permit_id",
            lit(table is FULL_DESCRIPTIONS).alias("is_description"),
        )

    written = write_shards(descriptions, FULL_DESCRIPTIONS).union(
        write_shards(requests, INSPECTION_REQUESTS)
    )
    return written.groupBy("shard").agg(
        count_distinct("permit_id").alias("permits"),
        count_if("is_description").alias("description_rows"),
        count_if(~col("is_description")).alias("inspection_rows"),
    )


def adu_scores_after_crawl(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each ADU builder's project count and score before and after adding the stored permit pages."""
    inputs = Inputs(spark, input_dir, rules)
    may_be_adu = has_adu_code(col("permit_id"), rules)
    parsed = inputs.parsed_permit_pages.where(may_be_adu)

    # Scan the large inputs once for both the before and after scores, filtered to potential ADU permit IDs.
    eligible = materialize(inputs.adu_parts.eligible)
    summary = materialize(inputs.adu_parts.summary)
    crawled = materialize(
        permit_pages.get_latest_contents(parsed, "full_description", "inspections")
    )

    def compute_scores(
        suffix: str, descriptions: DataFrame, inspection_summary: DataFrame
    ) -> DataFrame:
        parts = projects.ProjectParts(
            eligible,
            adu.find_adu_permits(eligible, descriptions, rules),
            inspection_summary,
        )
        scores = measures.compute_adu_scores(projects.select_facts(parts, rules), rules)
        return scores.toDF("license_no", f"count_{suffix}", f"score_{suffix}")

    existing_descriptions = inputs.records.descriptions
    new_summary = inspections.summarize(
        inspections.conform_scraped(permit_pages.inspections(crawled)), rules
    )
    before = compute_scores("before", existing_descriptions, summary)
    after = compute_scores(
        "after",
        existing_descriptions.unionByName(
            permit_pages.descriptions(crawled), allowMissingColumns=True
        ),
        inspections.merge_summaries(summary, new_summary),
    )
    count_cols = ["count_before", "count_after"]
    comparison = before.join(after, "license_no", "full").fillna(0, count_cols)
    return comparison.select("license_no", *count_cols, "score_before", "score_after")
