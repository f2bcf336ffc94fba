"""Heuristic baselines for ranking contractors, and the ground-truth ranking used to evaluate them and the model.

Each function takes the test rows of all splits at once, with ``rep`` identifying the split.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from ridgebeam.contractors.features import LABEL
from ridgebeam.operators.metrics import average_precision
from ridgebeam.operators.ranking import round_score, top_k, with_rank
from ridgebeam.sources.folders import materialize


class BaselineRanker(NamedTuple):
    """A heuristic that ranks contractors by a single feature."""

    name: str
    column: str
    highest_first: bool


RANKERS = (
    BaselineRanker("experience", "experience", highest_first=True),
    BaselineRanker("project_count", "non_adu_proj_count", highest_first=True),
    BaselineRanker("slowest_first", "avg_construction_time", highest_first=True),
    BaselineRanker("fastest_first", "avg_construction_time", highest_first=False),
    BaselineRanker("track_record", "w_avg_time_per_insp", highest_first=False),
)
_GROUND_TRUTH_RANKER = BaselineRanker("truth", LABEL, highest_first=False)


def get_actual_top_k(test_rows: DataFrame, k: int) -> DataFrame:
    """Return the ground-truth top ``k`` of each split: the contractors who built ADUs fastest."""
    return (
        compute_rankings(test_rows, k, (_GROUND_TRUTH_RANKER,))
        .drop("ranker")
        .withColumnRenamed("ranked_value", LABEL)
    )


def compute_rankings(
    test_rows: DataFrame, k: int, rankers: tuple[BaselineRanker, ...] = RANKERS
) -> DataFrame:
    """Return the top ``k`` contractors per split and ranker, with the value they were ranked by."""
    ranker_structs = (
        struct(
            lit(ranker.name).alias("ranker"),
            col(ranker.column).alias("ranked_value"),
            (round_score(ranker.column) * (-1 if ranker.highest_first else 1)).alias(
                "sort_value"
            ),
        )
        for ranker in rankers
    )
    candidates = test_rows.select("rep", "license_no", inline(array(*ranker_structs)))
    top_ranked = top_k(candidates, ["rep", "ranker"], ["sort_value", "license_no"], k)
    return top_ranked.select("rep", "ranker", "rank", "license_no", "ranked_value")


def compute_precision_at_k(
    test_rows: DataFrame, k: int, rankers: tuple[BaselineRanker, ...] = RANKERS
) -> DataFrame:
    """Compute hits and average precision at ``k`` per split and ranker."""
    # Treat the ground truth as an extra ranker so the test rows are read only once.
    rankings = materialize(
        compute_rankings(test_rows, k, (*rankers, _GROUND_TRUTH_RANKER))
    )
    is_ground_truth = col("ranker") == _GROUND_TRUTH_RANKER.name
    ground_truth = rankings.where(is_ground_truth).drop("ranker")
    return average_precision(
        rankings.where(~is_ground_truth),
        ground_truth,
        ["rep", "ranker"],
        "license_no",
        k,
    )


def rank_randomly(test_rows: DataFrame, seed: int) -> DataFrame:
    """Rank all test rows of each split in a random order that is deterministic for a given seed."""
    random_key = xxhash64(lit(seed).cast("bigint"), "rep", "license_no")
    return with_rank(
        test_rows.select("rep", "license_no"),
        [random_key, "license_no"],
        groups=["rep"],
    )
