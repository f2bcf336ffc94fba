"""Incremental updates to stored tables. Each update is atomic and writes only the affected keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import features, measures, profiles
from ridgebeam.operators.joins import semi_join
from ridgebeam.permits import adu, inspections
from ridgebeam.permits.projects import ProjectParts, select_facts
from ridgebeam.sources.folders import materialized
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.schemas import PROFILES
from ridgebeam.sources.tables import create_small_table

# ``merge_action`` records a row's status relative to the table's initial load.
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
_PROFILE_COLUMNS = [field.name for field in PROFILES.fields]


class FeatureSources(NamedTuple):
    """Feature inputs: eligible permit rows, full descriptions, the inspection summary and profiles."""

    eligible: DataFrame
    descriptions: DataFrame
    summary: DataFrame
    profiles: DataFrame


def initialize_profiles(table: KeyedTable, saved_profiles: DataFrame) -> None:
    """Initialize the table with the first saved profile of each license."""
    first_profiles = profiles.deduplicate_by_shard_order(
        saved_profiles.where(col("license_no").isNotNull())
    )
    table.replace(
        first_profiles.select(*_PROFILE_COLUMNS, lit(KEPT).alias("merge_action"))
    )


def merge_profiles(table: KeyedTable, records: DataFrame) -> None:
    """Upsert each license's first record from a new crawl, fully replacing any existing profile."""
    incoming = profiles.deduplicate_by_fetch_order(
        records.where(col("license_no").isNotNull())
    ).select(*_PROFILE_COLUMNS)
    joined = incoming.join(
        table.read().select("license_no", "merge_action"), "license_no", "left"
    )
    table.merge(
        joined.withColumn(
            "merge_action", _get_merge_action(col("merge_action") != INSERTED)
        )
    )


def start_summary(
    table: KeyedTable, public_feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Initialize the inspection summary from the public feed, with an empty ledger of applied shards."""
    summary = inspections.summarize(inspections.conform_public(public_feed), rules)
    table.replace(
        summary.withColumn("merge_action", lit(KEPT)),
        ledger=create_small_table(table.spark, [], "shard bigint"),
    )


def upsert_summary(
    table: KeyedTable, requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> None:
    """Merge complete shards of crawled inspections into the summary, skipping shards already applied.

    The ledger of applied shards is committed atomically with the counts, so the two stay consistent.
    """
    new_rows, ledger = _find_unapplied_shards(table, requests)
    if new_rows.isEmpty():
        return
    increments = inspections.summarize(inspections.conform_scraped(new_rows), rules)
    action = _get_merge_action(bool_or(col("merge_action") != INSERTED)).alias(
        "merge_action"
    )
    merged = inspections.merge_summaries(
        semi_join(table.read(), new_rows, "permit_id"), increments, action
    )
    table.merge(merged, ledger=ledger)


def refresh_features(
    table: KeyedTable,
    sources: FeatureSources,
    crawled: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Recompute features for contractors with a permit in an unapplied shard.

    ``crawled`` holds the ``source``, ``shard`` and ``permit_id`` of all crawled rows, and ``sources``
    must already reflect all of them. Contractors with no remaining non-ADU facts are deleted.
    """
    new_rows, ledger = _find_unapplied_shards(table, crawled)
    if new_rows.isEmpty():
        return
    with materialized(
        get_affected_contractor_permits(sources.eligible, new_rows)
    ) as permits:
        table.merge(
            compute_contractor_features(permits, sources, rules),
            permits.select("license_no").distinct(),
            ledger,
        )


def refresh_scores(
    table: KeyedTable,
    adu_permits: DataFrame,
    summary: DataFrame,
    changed_ids: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Recompute ADU scores for contractors with a permit in ``changed_ids``.

    ``summary`` must already reflect the changes. Contractors with no remaining ADU facts are deleted.
    """
    with materialized(
        get_affected_contractor_permits(adu_permits, changed_ids)
    ) as permits:
        table.merge(
            compute_contractor_scores(permits, summary, rules),
            scope=permits.select("license_no").distinct(),
        )


def refresh_profile_numbers(table: KeyedTable, merged_profiles: DataFrame) -> None:
    """Update the stored numeric features from crawled profiles, writing only the rows that change."""
    incoming = profiles.extract_numeric_features(
        merged_profiles.where(col("merge_action") != KEPT)
    )
    stored = table.read()
    stale = stored.join(incoming, incoming.columns, "left_anti").drop(
        *incoming.drop("license_no").columns
    )
    table.merge(
        stale.join(incoming, "license_no").select(stored.columns),
        ledger=table.read_ledger(),
    )


def get_affected_contractor_permits(
    eligible: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return all eligible rows, without descriptions, for contractors with a permit in ``changed_ids``."""
    return semi_join(
        eligible.drop("work_description"),
        semi_join(eligible, changed_ids, "permit_id"),
        "license_no",
    )


def compute_contractor_features(
    permits: DataFrame, sources: FeatureSources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute features for the contractors in ``permits``, filtering out other keys before aggregation."""
    # Rows with the same permit id share the ADU tag, even across contractors.
    matching_permits, descriptions, summary = (
        semi_join(df, permits, "permit_id")
        for df in (sources.eligible, sources.descriptions, sources.summary)
    )
    facts = select_facts(
        ProjectParts(
            permits,
            adu.find_adu_permits(matching_permits, descriptions, rules),
            summary,
        ),
        rules,
    )
    return features.build_features(
        facts, semi_join(sources.profiles, permits, "license_no"), rules
    )


def compute_contractor_scores(
    adu_permits: DataFrame, summary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ADU scores for the contractors in ``adu_permits``."""
    parts = ProjectParts(
        adu_permits,
        adu_permits.select("permit_id").distinct(),
        semi_join(summary, adu_permits, "permit_id"),
    )
    return measures.compute_adu_scores(select_facts(parts, rules), rules)


def _find_unapplied_shards(
    table: KeyedTable, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows from shards missing from the table's ledger, and the ledger with those shards added."""
    applied = table.read_ledger()
    return (
        df.join(applied, applied.columns, "left_anti"),
        applied.union(df.select(*applied.columns)).distinct(),
    )


def _get_merge_action(in_initial_load: Column) -> Column:
    return when(in_initial_load, UPDATED).otherwise(INSERTED)
