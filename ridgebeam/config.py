"""Business rules and model settings. Every job takes them as parameters with these defaults."""

from dataclasses import dataclass
from datetime import date

DEFAULT_SEED = 42


@dataclass(frozen=True)
class Rules:
    """Business rules for filtering permits, classifying ADUs and computing contractor measures.

    String comparisons are exact. Terms and patterns are matched against lowercased descriptions.
    Ranges are inclusive.
    """

    # Completed residential construction. Values match the spelling in the city's source data.
    permit_types: tuple[str, ...] = ("Bldg-New", "Bldg-Alter/Repair", "Bldg-Addition")
    permit_sub_type: str = "1 or 2 Family Dwelling"
    completed_statuses: tuple[str, ...] = (
        "Permit Finaled",
        "CofO Issued",
        "CofC Issued",
        "CofO on progress",
        "OK for Cofc",
    )

    # Keyword filter for short descriptions: ADU terms, common misspellings and state bill numbers.
    candidate_terms: tuple[str, ...] = (
        "adu",
        "accessory",
        "dwlling",
        "dewlling",
        "convert",
    )
    candidate_patterns: tuple[str, ...] = ("a.d.u", r"^ab\s*[0-9]", r"^sb\s*[0-9]")
    candidate_exclusions: tuple[str, ...] = ("fire", "sprinkler", "installation")

    # ADU classification: exclusion terms for full descriptions, plus qualifying dates and permit id codes.
    description_exclusions: tuple[str, ...] = ("supplemental", "sprinkler", "fire")
    adu_issued_after: date = date(2017, 1, 1)
    adu_application_years: tuple[str, ...] = ("17", "18", "19", "20")
    adu_work_codes: tuple[str, ...] = ("010", "014")
    adu_work_codes_unless_supplement: tuple[str, ...] = ("016",)
    # Normally only permits that pass the keyword filter are crawled, so having a full description
    # already indicates an ADU. Enable this if you have full descriptions for all permits.
    require_keyword_screen: bool = False

    # Criteria a project must meet for its pace to be reliable.
    approved_result: str = "Approved"
    min_inspections: int = 4
    construction_days: tuple[int, int] = (31, 999)
    days_per_inspection: tuple[float, float] = (8, 50)

    # Contractor features. A project's recency weight is the number of days from the origin to its issue date.
    adu_weight_origin: date = date(2017, 1, 1)
    non_adu_weight_origin: date = date(2013, 1, 1)
    experience_as_of: date = date(2020, 7, 1)
    years: tuple[int, ...] = (2020, 2019, 2018, 2017, 2016, 2015, 2014, 2013)
    include_jan_1: bool = False

    # Cohorts. By default a contractor with exactly one ADU is eligible for both training and scoring.
    training_min_adus: int = 1
    scoring_max_adus: int = 1
    scoring_min_other_projects: int = 2


@dataclass(frozen=True)
class CrawlSettings:
    """Base URL for permit pages and the crawler's batch size."""

    permit_page_url: str = "https://permits.example/detail"
    batch_size: int = 5_000


@dataclass(frozen=True)
class ForestSettings:
    """Regression forest hyperparameters. ``max_bins`` limits the candidate split thresholds per feature."""

    num_trees: int = 100
    max_depth: int = 7
    min_leaf_rows: int = 1
    max_bins: int = 32
    # Label quantization step in days (about 11 minutes). Sums of multiples of a power of two are exact,
    # here up to about 50 million rows, so task completion order cannot affect split selection.
    label_step: float = 1 / 128
    # MLlib trains on up to this many rows in a single task. Larger cohorts use ``model.growing``.
    rows_per_task: int = 2_500


@dataclass(frozen=True)
class HoldoutSettings:
    """Repeated holdout settings: train/test splits, top-k evaluation cutoff and number of concurrent fits."""

    splits: int = 100
    test_percent: int = 20
    seed: int = DEFAULT_SEED
    top_k: int = 10
    parallel_fits: int = 8

    def __post_init__(self) -> None:
        if min(self.splits, self.top_k, self.parallel_fits) < 1:
            raise ValueError("splits, top_k and parallel_fits must be at least 1")
        if not 0 < self.test_percent < 100:
            raise ValueError("test_percent must lie between 1 and 99")


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size, trigger and state settings for file streams.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    ``"5 minutes"``, it keeps running. ``state_partitions`` cannot change after the query's first
    start, so choose it for the expected state size; it defaults to the session's setting.
    """

    files_per_chunk: int = 1_000
    interval: str | None = None
    state_partitions: int | None = None


DEFAULT_RULES = Rules()
DEFAULT_STREAM = StreamSettings()
DEFAULT_CRAWL = CrawlSettings()
DEFAULT_FOREST = ForestSettings()
DEFAULT_HOLDOUT = HoldoutSettings()
