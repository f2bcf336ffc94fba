"""Incremental jobs that merge crawl deliveries into a table in ``output_dir``.

The first run initializes the table from the data available before any delivery. The jobs are
idempotent: it is safe to rerun after an interruption at any point, or to apply a delivery twice.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgebeam import updates
from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.plans.feature_store import FeatureStore
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources import schemas
from ridgebeam.sources.folders import OutputFolder


def merge_crawled_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the crawled profile pages into ``current_profiles`` and return the table.

    The table is initialized from the saved profiles. Crawled licenses are updated or inserted, never deleted.
    """
    store = FeatureStore(OutputFolder(spark, output_dir))
    store.merge_profile_pages(Inputs(spark, input_dir))
    return store.profiles.read()


def upsert_inspection_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert new shards of crawled inspections into ``current_inspection_summary`` and return the table.

    The table is initialized from the public feed, which later runs do not read. Shards are read from
    ``delivery_dir``, which defaults to ``input_dir``; each shard number is applied only once.
    """
    requests = Inputs(spark, delivery_dir or input_dir).read(
        schemas.INSPECTION_REQUESTS
    )
    store = FeatureStore(OutputFolder(spark, output_dir), rules)
    if not store.summary.exists():
        store.start_summary(Inputs(spark, input_dir))
    updates.upsert_summary(store.summary, requests, rules)
    return store.summary.read()


def refresh_contractor_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh ``current_features`` for the contractors affected by new shards and return the table.

    The table is initialized from the public files. Each run processes the description and inspection
    shards added to ``input_dir`` since the previous run. It also maintains ``current_inspection_summary``,
    so the public feed is read only once. If the public files change, rebuild in a new output
    directory. ``was_stored`` indicates whether a license was present in the initial load.
    """
    inputs = Inputs(spark, input_dir, rules)
    store = FeatureStore(OutputFolder(spark, output_dir), rules)
    if not store.features.exists():
        store.start(inputs, with_shards=False)
    store.add_new_shards(inputs)
    initial_licenses = store.starting_licenses().selectExpr(
        "license_no", "true AS was_stored"
    )
    return (
        store.features.read()
        .join(initial_licenses, "license_no", "left")
        .fillna(False, ["was_stored"])
    )


def features_after_directory_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Propagate crawled profile updates to ``current_features`` and return the table.

    The pages are upserted as in ``merge_crawled_profiles``, then each contractor's reviews and project counts
    are refreshed from its merged profile. ``profile_action`` is that profile's ``merge_action``, or "none".
    The table is initialized from all inputs and can be shared with ``refresh_contractor_features``.
    """
    inputs = Inputs(spark, input_dir, rules)
    store = FeatureStore(OutputFolder(spark, output_dir), rules)
    if not store.features.exists():
        store.start(inputs)
    store.merge_profile_pages(inputs)
    updates.refresh_profile_numbers(store.features, store.profiles.read())
    merge_actions = store.profiles.read().selectExpr(
        "license_no", "merge_action AS profile_action"
    )
    return (
        store.features.read()
        .join(merge_actions, "license_no", "left")
        .fillna("none", ["profile_action"])
    )
