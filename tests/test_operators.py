"""Tests that compare the generic operators with brute-force results."""

import hashlib
import math
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc

from ridgebeam.config import HoldoutSettings
from ridgebeam.operators.clipping import sigma_clip
from ridgebeam.operators.components import connected_components
from ridgebeam.operators.date_lookup import parse_date_column
from ridgebeam.operators.holdout import generate_splits
from ridgebeam.operators.joins import semi_join, join_lookup
from ridgebeam.operators.metrics import average_precision, holdout_errors
from ridgebeam.operators.overlap import run_concurrently
from ridgebeam.operators.ranking import first_per_key, last_per_key, top_k, with_rank
from ridgebeam.sources.tables import create_small_table
from tests.support import assert_same_rows, session_settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_does_not_match_null_join_keys(spark):
    df = create_small_table(
        spark, [("a", 1), ("a", 2), ("", 3), (None, 4)], "key string, value int"
    )
    lookup = create_small_table(
        spark, [("a", "A"), (None, "N")], "key string, name string"
    )
    assert_same_rows(join_lookup(df, lookup, "key"), [("a", 1, "A"), ("a", 2, "A")])
    assert_same_rows(
        join_lookup(df, lookup, "key", "left").where("name IS NULL"),
        [("", 3, None), (None, 4, None)],
    )
    assert_same_rows(semi_join(df, lookup.union(lookup), "key"), [("a", 1), ("a", 2)])


def test_date_lookup_is_correct_when_time_zone_skips_a_day(spark):
    days = [date(2009, 12, 1) + timedelta(offset) for offset in range(7400)]
    formats = ("{0:%m/%d/%Y}", "{0.month}/{0.day}/{0.year}", "{0}", "{0}T00:00:00.000")
    rows = [(fmt.format(day), day) for day in days for fmt in formats] + [
        ("2/30/2015", None),
        (None, None),
    ]
    # Samoa skipped 30 December 2011.
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        parsed = parse_date_column(
            create_small_table(spark, rows, "text string, day date"), "text"
        )
        assert_same_rows(parsed, [(day, day) for _, day in rows])


def test_concurrent_jobs_preserve_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    assert run_concurrently(
        spark, [spark.range(3).count, lambda: context.getLocalProperty("owner")]
    ) == [3, "nightly"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [(10, 1, "late"), (2, 1, None), (5, None, "x"), (6, None, "y")]
    df = create_small_table(spark, rows, "shard int, key int, value string")
    assert_same_rows(
        first_per_key(df, "key", ["shard"]), [(2, 1, None), (5, None, "x")]
    )
    assert_same_rows(
        last_per_key(df, "key", ["shard"]), [(10, 1, "late"), (6, None, "y")]
    )


def test_ranks_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (item, rng.choice([0, 0, 1, 2]), rng.choice([0.5, rng.random()]))
        for item in range(3000)
    ]
    df = create_small_table(spark, rows, "item int, team int, score double")
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    ranked_by_team = [
        (*row, rank)
        for team in range(3)
        for rank, row in enumerate((r for r in sorted_rows if r[1] == team), 1)
    ]
    order_by = [desc("score"), "item"]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            with_rank(df, order_by),
            [(*row, rank) for rank, row in enumerate(sorted_rows, 1)],
        )
        assert_same_rows(with_rank(df, order_by, groups=["team"]), ranked_by_team)
    assert_same_rows(
        top_k(df, ["team"], order_by, 4),
        [row for row in ranked_by_team if row[-1] <= 4],
    )


@pytest.mark.parametrize("last_edges", [0, 50, 100_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, last_edges):
    rng = random.Random(3)
    edges = (
        [(node, node + 1) for node in range(400)]
        + [(1500, leaf) for leaf in range(1000, 1300)]
        + [(9999, 9999)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    result = connected_components(
        create_small_table(spark, edges * 2, "a bigint, b bigint"), last_edges
    )
    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in component_by_node.items()
        ],
    )


def test_sigma_clip_matches_brute_force(spark):
    rng = random.Random(4)
    groups = {
        "long tail": [round(rng.lognormvariate(3, 0.8), 1) for _ in range(2000)],
        "constant": [0.1] * 7,
        "single": [5.0],
        "on the bound": [200.01] * 9 + [200.02],
    }
    expected = []
    for name, values in groups.items():
        inliers, iterations = values, 0
        while True:
            mean, threshold = (
                statistics.fmean(inliers),
                3 * statistics.pstdev(inliers) + 1e-9,
            )
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        expected.append(
            (
                name,
                len(values),
                len(inliers),
                iterations,
                mean,
                min(inliers),
                max(inliers),
            )
        )
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("single", value) for value in (None, math.nan, math.inf)]
    assert expected[0][3] > 3
    assert_same_rows(
        sigma_clip(
            create_small_table(spark, rows, "name string, x double"), ["name"], "x"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("size", "deviations"), [(0, 7), (1, 7), (2, 7), (15, 7), (5001, 7), (5001, 0.01)]
)
def test_splits_hold_out_keys_with_lowest_hashes(spark, size, deviations):
    df = spark.range(size)
    splits = generate_splits(df, "id", HoldoutSettings(splits=3, seed=9), deviations)
    expected = [
        (rep, key)
        for rep in range(3)
        for key in sorted(
            range(size), key=lambda key: hashlib.md5(f"9:{rep}:{key}".encode()).digest()
        )[: -(-size // 5)]
    ]
    assigned = splits.assign(df)
    assert assigned.count() == 3 * size
    assert_same_rows(assigned.where("is_test").drop("is_test"), expected)
    if size:
        assert_same_rows(
            df.where(splits.is_test(2)), [(key,) for rep, key in expected if rep == 2]
        )


def test_average_precision_ignores_duplicates_and_always_divides_by_k(spark):
    ten_items = list(range(1, 11))
    cases = {
        "all": (ten_items, ten_items[::-1], 10, 1.0),
        "gap": (ten_items, [1, 99, 2], 2, (1 + 2 / 3) / 10),
        "repeat": (ten_items, [1, 1, 2], 2, (1 + 2 / 3) / 10),
        "short": ([1, 2, 3, 3], [1, 2, 3], 3, 0.3),
        "too late": ([11], [*ten_items, 11], 0, 0.0),
    }
    ranked = [
        (name, rank, item)
        for name, case in cases.items()
        for rank, item in enumerate(case[1], 1)
    ]
    relevant = [(name, item) for name, case in cases.items() for item in case[0]]
    result = average_precision(
        create_small_table(spark, ranked, "name string, rank int, item int"),
        create_small_table(spark, relevant, "name string, item int"),
        ["name"],
        "item",
        k=10,
    )
    assert_same_rows(result, [(name, *case[2:]) for name, case in cases.items()])


def test_holdout_errors(spark):
    rows = [
        (0, False, 10.0, 11.0),
        (0, False, 20.0, 19.0),
        (0, True, 12.0, 15.0),
        (0, True, 19.0, 15.0),
    ]
    df = create_small_table(
        spark,
        [*rows, (1, True, 5.0, 5.0)],
        "rep int, is_test boolean, y double, guess double",
    )
    expected = (0, 2, 2, 15.0, math.sqrt(12.5), 1.0, math.sqrt(12.5))
    assert_same_rows(holdout_errors(df, ["rep"], "y", "guess"), [expected])
