"""End-to-end tests for the ranking and training jobs."""

import inspect
import math
from statistics import correlation, fmean

import pytest

from ridgebeam.config import ForestSettings, HoldoutSettings, Rules
from ridgebeam.contractors.cohorts import get_input_columns
from ridgebeam.contractors.features import LABEL
from ridgebeam.model import forests
from ridgebeam.model.forests import PREDICTION
from ridgebeam.plans import (
    baselines,
    baselines_sql,
    contractors,
    contractors_sql,
    ranking,
    training,
)
from ridgebeam.plans.dry_runs import DRY_RUN_HOLDOUT, rank_with_chosen_model
from ridgebeam.sources.schemas import InputError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_project,
    read_csv_parts,
    read_rows,
    collect_rows,
    run_sql,
    session_settings,
    merge_projects,
    write_tables,
)

SMALL_FOREST = ForestSettings(num_trees=10, max_depth=4)


def test_rank_contractors_end_to_end(spark, sample_dir, tmp_path):
    result = ranking.rank_contractors(spark, sample_dir, str(tmp_path))
    cohort_sql = f"SELECT * FROM ({contractors_sql.SCORING_COHORT_SQL}) LEFT JOIN license_registry USING (license_no)"
    assert_matches_sql(result.drop("rank", PREDICTION), sample_dir, cohort_sql)
    rows = collect_rows(result)
    ranked = sorted({(row[PREDICTION], row["license_no"], row["rank"]) for row in rows})
    assert [rank for _, _, rank in ranked] == list(range(1, len(ranked) + 1))
    assert (
        correlation(
            [row[PREDICTION] for row in rows],
            [row["w_avg_time_per_insp"] for row in rows],
        )
        > 0.5
    )

    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, shuffle_settings):
        rerun_rows = collect_rows(
            ranking.rank_contractors(spark, sample_dir, str(tmp_path))
        )
    assert (
        sorted(
            {(row[PREDICTION], row["license_no"], row["rank"]) for row in rerun_rows}
        )
        == ranked
    )

    written_ranks = [
        int(row["rank"]) for row in read_csv_parts(tmp_path / "ranked_contractors.csv")
    ]
    assert written_ranks == sorted(written_ranks) == [row["rank"] for row in rows]
    for name, sql in (
        ("training_cohort", contractors_sql.TRAINING_COHORT_EXPORT_SQL),
        ("builder_permit_detail", contractors_sql.BUILDER_PERMIT_DETAIL_SQL),
    ):
        assert len(read_csv_parts(tmp_path / f"{name}.csv")) == len(
            run_sql(sample_dir, sql)
        )


def test_missing_input_column_fails_before_writing_output(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    spark.range(1).toPandas().to_parquet(f"{input_dir}/license_registry.parquet")
    with pytest.raises(
        InputError, match="license_registry.parquet lacks .*'license_no'"
    ):
        ranking.rank_contractors(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_training_metrics_match_written_predictions(spark, sample_dir, tmp_path):
    result = training.train_performance_model(
        spark, sample_dir, str(tmp_path), holdout=HoldoutSettings(splits=8)
    )
    metrics = collect_rows(result)
    predictions = read_rows(str(tmp_path), "holdout_predictions")
    for split in metrics:
        train, test = (
            [
                r
                for r in predictions
                if (r["rep"], r["is_test"]) == (split["rep"], is_test)
            ]
            for is_test in (0, 1)
        )
        for name, rows in (("train_rmse", train), ("test_rmse", test)):
            assert split[name] == pytest.approx(
                math.sqrt(fmean((row["prediction"] - row[LABEL]) ** 2 for row in rows))
            )
        actual_top = sorted(
            test, key=lambda row: (round(row[LABEL], 6), row["license_no"])
        )[:10]
        predicted_top = sorted(
            test, key=lambda row: (row["prediction"], row["license_no"])
        )[:10]
        hit_ranks = [
            rank for rank, row in enumerate(predicted_top, 1) if row in actual_top
        ]
        assert split["ap_model"] == pytest.approx(
            sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / 10
        )

    rankers = ("experience", "project_count", "slowest_first")
    baseline_metrics_sql = f"""
        SELECT rep, n_train, n_test, baseline_rmse,
               {", ".join(f"max(ap) FILTER (ranker = '{name}') AS ap_{name}" for name in rankers)}
        FROM ({baselines_sql.MEAN_BASELINE_RMSE_SQL}) JOIN ({baselines_sql.BASELINE_AVERAGE_PRECISION_SQL}) USING (rep)
        WHERE rep < 8 GROUP BY ALL"""
    assert_matches_sql(
        result.drop("train_rmse", "test_rmse", "ap_model"),
        sample_dir,
        baseline_metrics_sql,
    )

    (summary,) = read_csv_parts(tmp_path / "training_summary.csv")
    assert float(summary["mean_ap_model"]) == pytest.approx(
        fmean(split["ap_model"] for split in metrics)
    )
    assert float(summary["mean_ap_model"]) > float(summary["mean_ap_slowest_first"])
    assert float(summary["mean_test_rmse"]) < 0.95 * float(
        summary["mean_baseline_rmse"]
    )
    importances = read_csv_parts(tmp_path / "feature_importances.csv")
    assert [int(row["position"]) for row in importances] == list(range(1, 25))
    assert (
        forests.get_input_names(forests.load(spark, str(tmp_path / "model")))
        == get_input_columns()
    )


def test_saves_last_split_model_when_refit_is_disabled(spark, awkward_dir, tmp_path):
    options = {
        "refit": False,
        "forest": SMALL_FOREST,
        "holdout": HoldoutSettings(splits=2),
    }
    training.train_performance_model(spark, awkward_dir, str(tmp_path), **options)
    last_split = [
        row
        for row in read_rows(str(tmp_path), "holdout_predictions")
        if row["rep"] == 1
    ]
    cohort = contractors.model_inputs(spark, awkward_dir).where("in_training")
    rescored = forests.predict(
        forests.load(spark, str(tmp_path / "model")), cohort
    ).select("license_no", PREDICTION)
    assert_same_rows(
        rescored, [(row["license_no"], row["prediction"]) for row in last_split]
    )


def test_avg_time_per_inspection_is_among_most_important_features(spark, sample_dir):
    positions = dict(
        training.forest_feature_importances(spark, sample_dir)
        .select("feature", "position")
        .collect()
    )
    assert positions.keys() == set(get_input_columns())
    assert positions["w_avg_time_per_insp"] >= 23


def test_only_held_out_contractors_get_a_test_rank(spark, awkward_dir):
    result = training.forest_holdout_predictions(
        spark, awkward_dir, forest=SMALL_FOREST
    )
    first_split_sql = f"SELECT license_no, is_test FROM ({baselines_sql.HOLDOUT_SPLITS_SQL}) WHERE rep = 0"
    assert_matches_sql(
        result.select("license_no", "is_test"), awkward_dir, first_split_sql
    )
    rows = sorted(result.collect(), key=lambda row: (row.prediction, row.license_no))
    ranks = [row.test_rank for row in rows if row.is_test]
    assert ranks == list(range(1, len(ranks) + 1))
    assert {row.test_rank for row in rows if not row.is_test} == {None}


def test_grid_search_saves_best_model_for_later_ranking(
    spark, sample_dir, tmp_path, monkeypatch
):
    grid = {
        "depths": (1, 4),
        "tree_counts": (2, 10),
        "leaf_sizes": (3,),
        "holdout": DRY_RUN_HOLDOUT,
    }
    report = sorted(
        training.forest_grid_search(spark, sample_dir, str(tmp_path), **grid).collect()
    )
    assert [row[:5] for row in report] == [
        (1, 1, 2, 3, 3),
        (2, 1, 10, 3, 3),
        (3, 4, 2, 3, 3),
        (4, 4, 10, 3, 3),
    ]
    metrics = read_rows(str(tmp_path), "grid_measures")
    for row in report:
        config_metrics = [
            split for split in metrics if split["config_no"] == row.config_no
        ]
        assert row.mean_ap == pytest.approx(
            fmean(split["ap_model"] for split in config_metrics)
        )
        assert row.mean_test_rmse == pytest.approx(
            fmean(split["test_rmse"] for split in config_metrics)
        )
        assert row.mean_baseline_rmse == pytest.approx(report[0].mean_baseline_rmse)
    (best,) = [row for row in report if row.is_best]
    assert best == max(report, key=lambda row: row.mean_ap)
    saved_forest = forests.load(spark, str(tmp_path / "model")).stages[1]
    assert (
        saved_forest.getMaxDepth(),
        saved_forest.getNumTrees,
        saved_forest.getMinInstancesPerNode(),
    ) == best[1:4]

    monkeypatch.delattr(forests, "fit")
    ranked = ranking.rank_with_chosen_model(
        spark, str(tmp_path / "model"), sample_dir, str(tmp_path)
    )
    assert_same_rows(ranked.select(ranked.columns[-6:]).distinct(), [best[:6]])
    cohort = contractors.model_inputs(spark, sample_dir).where("in_scoring")
    scored = forests.predict(forests.load(spark, str(tmp_path / "model")), cohort)
    assert_same_rows(
        ranked.select("license_no", PREDICTION).distinct(),
        scored.select("license_no", PREDICTION),
    )
    written_ranks = [
        int(row["rank"]) for row in read_csv_parts(tmp_path / "ranked_contractors.csv")
    ]
    assert written_ranks == sorted(row.rank for row in ranked.collect())
    full_run_result = ranking.rank_contractors(
        spark, sample_dir, model_dir=str(tmp_path / "model")
    )
    assert_same_rows(full_run_result, ranked.select(full_run_result.columns))
    with pytest.raises(InputError, match="'proj_count_2013'"):
        ranking.rank_with_chosen_model(
            spark, str(tmp_path / "model"), sample_dir, rules=Rules(years=(2020,))
        )


def test_grid_search_and_input_comparison_defaults():
    search, comparison = map(
        inspect.signature,
        (training.forest_grid_search, training.forest_input_comparison),
    )
    assert (
        search.parameters["holdout"].default.splits
        == comparison.parameters["holdout"].default.splits
        == 100
    )
    assert [search.parameters[name].default for name in ("depths", "tree_counts")] == [
        (3, 5, 6, 7, 9, 11),
        (10, 100),
    ]


def test_feature_sets_are_compared_on_same_splits(spark, sample_dir):
    report = training.forest_input_comparison(
        spark, sample_dir, forest=SMALL_FOREST, holdout=DRY_RUN_HOLDOUT
    ).collect()
    assert sorted(row[:3] for row in report) == [
        ("non_adu_only", 24, 3),
        ("standard", 24, 3),
        ("with_reviews", 26, 3),
    ]
    assert len({row.mean_test_rmse for row in report}) == 3
    assert all(
        row.mean_test_rmse < row.mean_baseline_rmse == pytest.approx(report[0][-1])
        for row in report
    )


def test_scoring_in_a_separate_run(spark, small_dir, tmp_path):
    expected = ranking.fit_model(
        spark, small_dir, str(tmp_path), forest=SMALL_FOREST
    ).select("license_no", PREDICTION)
    inputs = spark.read.parquet(str(tmp_path / "model_inputs.parquet"))
    model_dir = str(tmp_path / "model")
    inputs.select(*sorted(inputs.columns)).drop(LABEL).write.parquet(
        str(tmp_path / "sorted")
    )
    assert_same_rows(
        ranking.score_contractors(spark, model_dir, str(tmp_path / "sorted")), expected
    )

    inputs.drop("experience").write.parquet(str(tmp_path / "short"))
    with pytest.raises(InputError, match="'experience'"):
        ranking.score_contractors(spark, model_dir, str(tmp_path / "short"))
    with pytest.raises(InputError, match="no saved model"):
        ranking.score_contractors(spark, str(tmp_path), str(tmp_path / "sorted"))


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    history = [
        make_project(f"15010-{n}-{i}", n, "2015-05-05", 50 + 20 * n, 5)
        for n in range(1, 9)
        for i in range(2)
    ]
    history += [
        make_project(f"18010-{n}-0", n, "2018-05-05", 60 + 20 * n, 5, "adu")
        for n in (1, 2, 4, 6, 7, 8)
    ]
    # Both projects start on 1 August 2019. One ends on the cutoff date and the other after it.
    future = [
        make_project(f"19010-3-{day}", 3, f"2017-01-{day}", days, 10, "adu")
        for day, days in ((11, 335), (31, 400))
    ]
    without_future, with_future = (
        ranking.ranking_backtest(
            spark,
            write_tables(tmp_path / name, **merge_projects(*projects)),
            forest=SMALL_FOREST,
        )
        for name, projects in (("history", history), ("all", history + future))
    )
    outcome_columns = ("later_adu_count", "later_adu_score")
    assert_same_rows(
        with_future.drop(*outcome_columns), without_future.drop(*outcome_columns)
    )
    expected = [
        (n, 2, (33.5 + 3 * 40) / 4) if n == 3 else (n, 0, None) for n in range(1, 9)
    ]
    assert_same_rows(with_future.select("license_no", *outcome_columns), expected)


def test_random_rankings_are_reproducible_uncorrelated_permutations(spark, sample_dir):
    rows = sorted(baselines.random_ranking(spark, sample_dir).collect())
    test_rows_sql = f"SELECT rep, license_no FROM ({baselines_sql.HOLDOUT_SPLITS_SQL}) WHERE is_test"
    assert_same_rows(
        [row[:2] for row in rows], run_sql(sample_dir, test_rows_sql).to_pylist()
    )
    ranks_by_split = [
        [row.rank for row in rows if row.rep == rep] for rep in range(100)
    ]
    assert all(
        sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in ranks_by_split
    )
    assert (
        abs(fmean(correlation(ranks, sorted(ranks)) for ranks in ranks_by_split)) < 0.1
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(baselines.random_ranking(spark, sample_dir).collect()) == rows
    assert sorted(baselines.random_ranking(spark, sample_dir, seed=1).collect()) != rows


@pytest.mark.parametrize(
    "job",
    [
        ranking.rank_contractors,
        ranking.ranking_backtest,
        training.forest_feature_importances,
    ],
)
def test_result_is_empty_without_adu_builders(spark, tmp_path, job):
    tables = merge_projects(
        *(make_project(f"15010-1-{i}", 1, "2015-05-05", 100, 5) for i in range(2))
    )
    assert job(spark, write_tables(tmp_path, **tables)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        training.train_performance_model,
        training.forest_holdout_predictions,
        training.forest_grid_search,
        training.forest_input_comparison,
        rank_with_chosen_model,
    ],
)
def test_holdout_result_is_empty_with_single_adu_builder(spark, tmp_path, job):
    tables = merge_projects(
        make_project("15010-1-1", 1, "2015-05-05", 100, 5),
        make_project("18010-1-1", 1, "2018-05-05", 100, 5, "adu"),
    )
    assert job(spark, write_tables(tmp_path, **tables)).isEmpty()
