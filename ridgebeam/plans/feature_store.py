"""Tables persisted in an output directory and updated incrementally after each crawl."""

from pyspark.sql import DataFrame

from ridgebeam import updates
from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors.features import build_features
from ridgebeam.crawl import profile_pages
from ridgebeam.permits.adu import find_adu_permits
from ridgebeam.permits.projects import ProjectParts, select_facts
from ridgebeam.plans.inputs import MERGED_PROFILES, Inputs
from ridgebeam.sources.folders import OutputFolder, materialize
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.schemas import (
    FULL_DESCRIPTIONS,
    INSPECTION_REQUESTS,
    INSPECTIONS,
    PROFILES,
)

_INITIAL_LICENSES = "starting_licenses"


class FeatureStore:
    """The contractor ``features`` table and its upstream inspection ``summary`` and merged ``profiles`` tables."""

    def __init__(self, output: OutputFolder, rules: Rules = DEFAULT_RULES):
        self.output = output
        self.rules = rules
        self.features = KeyedTable(
            output.spark, output.path("current_features"), "license_no"
        )
        self.summary = KeyedTable(
            output.spark, output.path("current_inspection_summary"), "permit_id"
        )
        self.profiles = KeyedTable(
            output.spark, output.path(MERGED_PROFILES), "license_no"
        )

    def start_summary(self, inputs: Inputs) -> None:
        """Build the inspection summary from scratch, using only the public feed."""
        updates.start_summary(self.summary, inputs.read(INSPECTIONS), self.rules)

    def start(self, inputs: Inputs, with_shards: bool = True) -> None:
        """Build the feature table from scratch, ignoring crawled permit shards if ``with_shards`` is false."""
        shards = inputs.read_all(FULL_DESCRIPTIONS, INSPECTION_REQUESTS)
        descriptions, requests = (
            shards if with_shards else (df.limit(0) for df in shards)
        )
        adu_permits = find_adu_permits(inputs.eligible, descriptions, self.rules)
        profiles = self._known_profiles(inputs)
        if not self.summary.exists():
            self.start_summary(inputs)
        updates.upsert_summary(self.summary, requests, self.rules)

        facts = select_facts(
            ProjectParts(inputs.eligible, adu_permits, self.summary.read()), self.rules
        )
        initial_features = materialize(build_features(facts, profiles, self.rules))
        # Write the licenses first: a failure between the writes leaves no feature table, so the next run starts over.
        self.output.save_table(_INITIAL_LICENSES, initial_features.select("license_no"))
        self.features.replace(
            initial_features,
            ledger=_union_crawled_permit_ids(descriptions, requests)
            .drop("permit_id")
            .distinct(),
        )

    def starting_licenses(self) -> DataFrame:
        """Return the licenses present in the initial load of the feature table."""
        return self.output.spark.read.parquet(
            self.output.path(f"{_INITIAL_LICENSES}.parquet")
        )

    def add_new_shards(self, inputs: Inputs) -> None:
        """Apply unprocessed description and inspection shards to the summary and feature tables."""
        descriptions, requests = inputs.read_all(FULL_DESCRIPTIONS, INSPECTION_REQUESTS)
        updates.upsert_summary(self.summary, requests, self.rules)
        summary = self.summary.read()
        profiles = self._known_profiles(inputs)
        sources = updates.FeatureSources(
            inputs.eligible, descriptions, summary, profiles
        )
        updates.refresh_features(
            self.features,
            sources,
            _union_crawled_permit_ids(descriptions, requests),
            self.rules,
        )

    def merge_profile_pages(self, inputs: Inputs) -> None:
        """Upsert crawled profile pages into the profiles table, initializing it from the saved shards if needed."""
        records = profile_pages.records(inputs.parsed_profile_pages, "fetched_at")
        if not self.profiles.exists():
            updates.initialize_profiles(self.profiles, inputs.read(PROFILES))
        updates.merge_profiles(self.profiles, records)

    def _known_profiles(self, inputs: Inputs) -> DataFrame:
        return inputs.read_profiles(
            self.output.root if self.profiles.exists() else None
        )


def _union_crawled_permit_ids(
    descriptions: DataFrame, requests: DataFrame
) -> DataFrame:
    return descriptions.selectExpr(
        "'descriptions' AS source", "shard", "permit_id"
    ).union(requests.selectExpr("'inspections'", "shard", "permit_id"))
