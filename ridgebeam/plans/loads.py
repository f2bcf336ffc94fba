"""Jobs that load CSV exports into typed Parquet tables, overwriting the previous load.

Load all tables into the same ``output_dir`` to create an input folder for downstream jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.crawl import listings
from ridgebeam.operators.joins import join_lookup
from ridgebeam.operators.ranking import with_rank
from ridgebeam.permits import inspections, scope
from ridgebeam.sources import schemas
from ridgebeam.sources.csv_files import LINE_ORDER, read_csv_table, read_lines
from ridgebeam.sources.folders import OutputFolder


def load_permits_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the city's ``permits.csv``, with its dates parsed, into ``permits.parquet``."""
    permits = scope.with_parsed_dates(read_csv_table(spark, input_dir, schemas.PERMITS))
    return OutputFolder(spark, output_dir).save_table(schemas.PERMITS.name, permits)


def load_inspection_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load both inspection feeds into one table and return load statistics per feed and shard.

    Reads ``inspections.csv`` and ``inspection_requests<N>.csv``. Writes ``unified_inspections.parquet``
    for analysts, plus a raw table per feed. Downstream jobs read the raw tables, and crawls append to them.
    """
    output = OutputFolder(spark, output_dir)
    feeds = (schemas.INSPECTIONS, schemas.INSPECTION_REQUESTS)
    exports = {feed.name: read_csv_table(spark, input_dir, feed) for feed in feeds}
    public, requests = (output.save_table(name, df) for name, df in exports.items())
    scraped = inspections.conform_scraped(requests, "shard")
    unified = inspections.conform_public(public).unionByName(
        scraped, allowMissingColumns=True
    )
    loaded = output.save_table("unified_inspections", unified)
    return loaded.groupBy("feed", "shard").agg(
        count("*").alias("loaded_rows"),
        count_if(isnull("permit_id")).alias("missing_ids"),
        count_if(isnull("inspection_date")).alias("missing_dates"),
        count_if(col("inspection_result") == rules.approved_result).alias(
            "approved_rows"
        ),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
    )


def load_description_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every ``full_descriptions<N>.csv`` into ``full_descriptions.parquet``."""
    return _load_shards(spark, input_dir, output_dir, schemas.FULL_DESCRIPTIONS)


def load_profile_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every ``details<N>.csv``, repeats included, into ``profiles.parquet``."""
    return _load_shards(spark, input_dir, output_dir, schemas.PROFILES)


def load_license_registry(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``license_registry.csv`` into ``license_registry.parquet``, and count each license's entries.

    A ``license_rows`` above 1 means that the license appears that often in a ranking.
    """
    entries = read_csv_table(
        spark, input_dir, schemas.LICENSE_REGISTRY, pass_through=True
    )
    registry = OutputFolder(spark, output_dir).save_table(
        schemas.LICENSE_REGISTRY.name, entries
    )
    counts = registry.groupBy("license_no").agg(count("*").alias("license_rows"))
    return join_lookup(registry, counts, "license_no", "left")


def load_listings_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``listings.csv`` line by line, however damaged, and return the listings that can be read.

    Writes the raw lines, numbered from 1, to ``listing_lines.parquet``.
    """
    raw_lines = with_rank(
        read_lines(spark, [f"{input_dir}/listings.csv"]), LINE_ORDER, name="line_no"
    )
    table = schemas.LISTING_LINES
    return listings.parse_lines(
        OutputFolder(spark, output_dir).save_table(
            table.name, raw_lines.to(table.schema)
        )
    )


def _load_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None, table: schemas.Table
) -> DataFrame:
    df = read_csv_table(spark, input_dir, table).select(
        "shard", "row_no", *(field.name for field in table.fields)
    )
    return OutputFolder(spark, output_dir).save_table(table.name, df)
