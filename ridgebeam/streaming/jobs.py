"""Streaming jobs. Each uses the same transformations as its batch counterpart.

Parquet files arrive in ``<arrivals_dir>/<table>.parquet``, in any order. Each job returns its stored
result, which is independent of arrival order, micro-batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ridgebeam import updates
from ridgebeam.config import (
    DEFAULT_CRAWL,
    DEFAULT_RULES,
    DEFAULT_STREAM,
    CrawlSettings,
    Rules,
    StreamSettings,
)
from ridgebeam.contractors import profiles
from ridgebeam.crawl import permit_pages, profile_pages, worklists
from ridgebeam.functions.permit_ids import has_adu_code
from ridgebeam.model import forests
from ridgebeam.permits import adu, inspections, scope
from ridgebeam.sources import schemas
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.tables import read_table, stream_table
from ridgebeam.streaming.runner import append_rows, process_changes, upsert_rows

# Number of salt buckets that one permit id's duplicates are spread across before deduplication.
_DEDUP_SALT_BUCKETS = 64


def stream_profile_records(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Extract a record from each incoming profile page into ``streamed_profile_records.parquet``."""
    pages = stream_table(
        spark, arrivals_dir, schemas.PROFILE_PAGES, stream.files_per_chunk
    )
    records = profile_pages.records(profile_pages.parse(pages))
    return append_rows(
        records, OutputFolder(spark, output_dir), "streamed_profile_records", stream
    )


def stream_permit_pages(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Upsert the inspections from each permit's latest complete page into ``streamed_permit_pages``.

    They are stored as one array per permit, so a newer page replaces all of an older one's rows.
    """
    pages = stream_table(
        spark, arrivals_dir, schemas.PERMIT_PAGES, stream.files_per_chunk
    )
    latest = permit_pages.get_latest_contents(permit_pages.parse(pages), "inspections")
    stored = upsert_rows(
        latest,
        "permit_id",
        OutputFolder(spark, output_dir),
        "streamed_permit_pages",
        stream,
    )
    return permit_pages.inspections(stored).select(
        "permit_id", "row_no", "page_id", *permit_pages.INSPECTION_COLUMNS
    )


def stream_inspection_summary(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Aggregate both inspection feeds and upsert the summary into ``streamed_inspection_summary``."""
    summary = inspections.summarize(
        inspections.union_feeds(*_read_feed_streams(spark, arrivals_dir, stream)), rules
    )
    return upsert_rows(
        summary,
        "permit_id",
        OutputFolder(spark, output_dir),
        "streamed_inspection_summary",
        stream,
    )


def stream_first_profiles(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Upsert the numeric features of each license's first saved profile into ``streamed_first_profiles``."""
    features = profiles.get_first_profile_features(
        stream_table(spark, arrivals_dir, schemas.PROFILES, stream.files_per_chunk)
    )
    return upsert_rows(
        features,
        "license_no",
        OutputFolder(spark, output_dir),
        "streamed_first_profiles",
        stream,
    )


def stream_permit_worklist(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    crawl: CrawlSettings = DEFAULT_CRAWL,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Append the deduplicated page URLs of candidate ADU permits to ``permit_page_queue.parquet``."""
    permits = stream_table(spark, arrivals_dir, schemas.PERMITS, stream.files_per_chunk)
    # Streaming deduplication has no map-side combine, so deduplicate on a salted key first to limit hot-key skew.
    salt = (spark_partition_id() % _DEDUP_SALT_BUCKETS).alias("salt")
    salted_ids = (
        worklists.select_candidates(permits, rules)
        .select("permit_id", salt)
        .dropDuplicates()
    )
    queue = worklists.build_permit_urls(salted_ids, crawl)
    return append_rows(
        queue, OutputFolder(spark, output_dir), "permit_page_queue", stream
    )


def stream_adu_scores(
    spark: SparkSession,
    input_dir: str,
    arrivals_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Incrementally update ADU contractor scores in ``streamed_adu_scores`` as inspections arrive.

    Permits and descriptions are read from ``input_dir`` and assumed to be static. Each micro-batch
    updates the summaries of its permits, and only the contractors on those permits are rescored.
    """
    output = OutputFolder(spark, output_dir)
    eligible = scope.select_eligible(
        read_table(spark, input_dir, schemas.PERMITS), rules
    )
    tagged = adu.tag_adus(
        eligible, read_table(spark, input_dir, schemas.FULL_DESCRIPTIONS), rules
    )
    adu_permits = materialize(tagged.where("is_adu").drop("work_description"))

    candidate_feeds = (
        feed.where(has_adu_code(feed[0], rules))
        for feed in _read_feed_streams(spark, arrivals_dir, stream)
    )
    summary = inspections.summarize(inspections.union_feeds(*candidate_feeds), rules)
    summary_table = KeyedTable(
        spark, output.path("streamed_adu_inspections"), "permit_id", summary.schema
    )
    score_schema = updates.compute_contractor_scores(
        adu_permits, summary_table.read(), rules
    ).schema
    score_table = KeyedTable(
        spark, output.path("streamed_adu_scores"), "license_no", score_schema
    )

    def rescore_batch(batch_df: DataFrame) -> None:
        changed_ids = summary_table.merge(batch_df)
        updates.refresh_scores(
            score_table, adu_permits, summary_table.read(), changed_ids, rules
        )

    process_changes(summary, rescore_batch, output, "streamed_adu_scores", stream)
    return score_table.read()


def stream_contractor_scoring(
    spark: SparkSession,
    model_dir: str,
    arrivals_dir: str,
    output_dir: str,
    stream: StreamSettings = DEFAULT_STREAM,
) -> DataFrame:
    """Score the rows arriving in ``model_inputs.parquet`` into ``streamed_predictions.parquet``."""
    model = forests.load(spark, model_dir)
    feature_fields = (
        schemas.Field(name, schemas.DOUBLE) for name in forests.get_input_names(model)
    )
    table = schemas.Table(
        "model_inputs", (schemas.Field("license_no", schemas.LONG), *feature_fields)
    )
    scored = forests.predict(
        model, stream_table(spark, arrivals_dir, table, stream.files_per_chunk)
    )
    predictions = scored.select("license_no", forests.PREDICTION)
    return append_rows(
        predictions, OutputFolder(spark, output_dir), "streamed_predictions", stream
    )


def _read_feed_streams(
    spark: SparkSession, arrivals_dir: str, stream: StreamSettings
) -> list[DataFrame]:
    feeds = (schemas.INSPECTIONS, schemas.INSPECTION_REQUESTS)
    return [
        stream_table(spark, arrivals_dir, feed, stream.files_per_chunk)
        for feed in feeds
    ]
