"""Source table readers and derived DataFrames shared by most jobs."""

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridgebeam.config import DEFAULT_RULES, Rules
from ridgebeam.contractors import cohorts
from ridgebeam.contractors.features import LABEL
from ridgebeam.contractors.profiles import SAVED_ORDER
from ridgebeam.crawl import permit_pages, profile_pages
from ridgebeam.functions.permit_ids import has_adu_code
from ridgebeam.operators.overlap import run_concurrently
from ridgebeam.permits import adu, inspections, projects, scope
from ridgebeam.sources import schemas
from ridgebeam.sources.folders import materialize
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.tables import read_table

MERGED_PROFILES = "current_profiles"

_INSPECTION_FEEDS = (schemas.INSPECTIONS, schemas.INSPECTION_REQUESTS)


class Inputs:
    """Lazy views over an input directory. Each table is opened and validated on first access."""

    def __init__(
        self, spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = str(input_dir)
        self.rules = rules
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: schemas.Table) -> DataFrame:
        """Read a source table, reusing the DataFrame on later calls."""
        if table.name not in self._opened:
            self._opened[table.name] = read_table(self.spark, self.folder, table)
        return self._opened[table.name]

    def read_all(self, *tables: schemas.Table) -> list[DataFrame]:
        """Read several source tables concurrently, since opening each one requires a file listing."""
        run_concurrently(
            self.spark,
            [
                partial(self.read, table)
                for table in tables
                if table.name not in self._opened
            ],
        )
        return [self.read(table) for table in tables]

    def read_pages(self, table: schemas.Table) -> DataFrame:
        """Read crawled pages. Parsing costs more than I/O, so small tables are repartitioned to use all cores."""
        pages = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            pages.repartition(parallelism, "page_id")
            if pages.rdd.getNumPartitions() * 2 <= parallelism
            else pages
        )

    def read_profiles(self, merged_dir: str | None = None) -> DataFrame:
        """Read the saved profile shards or, if ``merged_dir`` is set, its merged profiles table as a single shard."""
        if merged_dir is None:
            return self.read(schemas.PROFILES)
        merged = KeyedTable(
            self.spark, f"{merged_dir}/{MERGED_PROFILES}", "license_no"
        ).read()
        return merged.withColumns(dict.fromkeys(SAVED_ORDER, lit(0)))

    @cached_property
    def eligible(self) -> DataFrame:
        """The eligible permit rows."""
        return scope.select_eligible(self.read(schemas.PERMITS), self.rules)

    @cached_property
    def tagged(self) -> DataFrame:
        """The eligible permit rows with an ``is_adu`` flag."""
        return adu.tag_adus(
            self.eligible, self.read(schemas.FULL_DESCRIPTIONS), self.rules
        )

    @cached_property
    def inspections(self) -> DataFrame:
        """The union of the public and crawled inspection feeds."""
        return inspections.union_feeds(*self.read_all(*_INSPECTION_FEEDS))

    @cached_property
    def records(self) -> projects.PermitRecords:
        """The raw permits, full descriptions and unified inspections."""
        permits, descriptions, *_ = self.read_all(
            schemas.PERMITS, schemas.FULL_DESCRIPTIONS, *_INSPECTION_FEEDS
        )
        return projects.PermitRecords(permits, descriptions, self.inspections)

    @cached_property
    def parts(self) -> projects.ProjectParts:
        """The source records, filtered and pre-aggregated for joining."""
        return projects.reduce_records(self.records, self.rules)

    @cached_property
    def facts(self) -> DataFrame:
        """The measured projects with pace outliers removed."""
        return projects.select_facts(self.parts, self.rules)

    @cached_property
    def adu_parts(self) -> projects.ProjectParts:
        """Like ``parts``, but limited to permit IDs with ADU codes. Other IDs are filtered out at scan time."""
        tables = self.read_all(
            schemas.PERMITS, schemas.FULL_DESCRIPTIONS, *_INSPECTION_FEEDS
        )
        # The permit ID is each table's first column. The code check handles both space- and dash-separated IDs.
        permits, descriptions, *feeds = (
            df.where(has_adu_code(df[0], self.rules)) for df in tables
        )
        records = projects.PermitRecords(
            permits, descriptions, inspections.union_feeds(*feeds)
        )
        return projects.reduce_records(records, self.rules)

    @cached_property
    def adu_facts(self) -> DataFrame:
        """The fact rows for ADU projects."""
        return projects.select_facts(self.adu_parts, self.rules).where("is_adu")

    @cached_property
    def parsed_profile_pages(self) -> DataFrame:
        """The parse results for the crawled profile pages."""
        return profile_pages.parse(self.read_pages(schemas.PROFILE_PAGES))

    @cached_property
    def parsed_permit_pages(self) -> DataFrame:
        """The parse results for the crawled permit pages."""
        return permit_pages.parse(self.read_pages(schemas.PERMIT_PAGES))

    def store_training_cohort(self, feature_cols: Iterable[str]) -> DataFrame:
        """Materialize the training cohort's license number, label and given feature columns for reuse."""
        training_cohort = cohorts.build_model_inputs(self.facts, self.rules).where(
            "in_training"
        )
        return materialize(training_cohort.select("license_no", LABEL, *feature_cols))
