"""Tests for project facts and contractor features, using hand-computed values and rule boundary cases."""

from dataclasses import replace

import pytest

from ridgebeam.config import DEFAULT_RULES
from ridgebeam.plans import contractors, permits
from tests.support import (
    assert_same_rows,
    make_project,
    collect_rows,
    merge_projects,
    write_tables,
)

ALTERATION = {"permit_type": "Bldg-Alter/Repair"}


@pytest.fixture(scope="module")
def three_contractors(tmp_path_factory):
    tables = merge_projects(
        make_project(
            "17010-10000-00001",
            100,
            "2017-04-11",
            100,
            5,
            "new adu",
            work_description="New ADU",
        ),
        make_project(
            "17014-10001-00002",
            100,
            "2017-10-28",
            160,
            4,
            "rear unit",
            permit_type="Bldg-Addition",
        ),
        make_project("15016-10000-00003", 100, "2015-09-28", 40, 4, **ALTERATION),
        make_project(
            "18016-10001-00004",
            100,
            "2018-06-24",
            200,
            8,
            "new adu",
            valuation=float("nan"),
            **ALTERATION,
        ),
        make_project("19016-10000-00005", 200, "2019-01-01", 32, 4, **ALTERATION),
        make_project(
            "19010-10000-00006", 200, "2019-07-01", 200, 4, "adu with Fireplace"
        ),
        make_project("18010-10000-00007", 300, "2018-03-01", 80, 4, "new adu"),
        make_project("19016-10000-00008", 200, "2019-03-01", 90, 3, **ALTERATION),
    )
    profiles = [
        {
            "license_no": 100,
            "shard": 10,
            "row_no": 0,
            "numb_revs": 9,
            "rate": 5.0,
            "price_lt_5k": "3 projects",
        },
        {
            "license_no": 100,
            "shard": 2,
            "row_no": 7,
            "numb_revs": 0,
            "rate": -1.0,
            "home_additions": "1 project",
        },
    ]
    return write_tables(tmp_path_factory.mktemp("three"), **tables, profiles=profiles)


def get_nonzero_features(features_df):
    return {
        row["license_no"]: {name: value for name, value in row.items() if value}
        for row in collect_rows(features_df)
    }


def test_feature_table_matches_expected_values(spark, three_contractors):
    features_df = contractors.contractor_features(spark, three_contractors)
    actual = get_nonzero_features(features_df)
    assert len(features_df.columns) == 48
    assert actual.keys() == {100, 200}
    assert actual[100] == pytest.approx(
        {
            "license_no": 100,
            "is_adu_builder": True,
            "adu_performance_score": 35,
            "adu_proj_count": 2,
        }
        | {
            "bldg_new_count": 1,
            "bldg_alter_repair_count": 2,
            "bldg_addition_count": 1,
            "experience": 1738,
        }
        | {"proj_count_2015": 1, "performance_2015": 10, "avg_numb_insp_2015": 4}
        | {"proj_count_2017": 2, "performance_2017": 30, "avg_numb_insp_2017": 4.5}
        | {"proj_count_2018": 1, "performance_2018": 25, "avg_numb_insp_2018": 8}
        | {
            "non_adu_proj_count": 2,
            "non_adu_avg_insp": 6,
            "avg_construction_time": 120,
            "non_adu_avg_eval": 1000,
        }
        | {
            "w_avg_time_per_insp": 20,
            "non_adu_avg_time_per_insp": 17.5,
            "rate": -1,
            "home_additions": 1,
        }
    )
    assert actual[200] == pytest.approx(
        {
            "license_no": 200,
            "bldg_new_count": 1,
            "bldg_alter_repair_count": 1,
            "experience": 547,
        }
        | {"proj_count_2019": 1, "performance_2019": 50, "avg_numb_insp_2019": 4}
        | {
            "non_adu_proj_count": 2,
            "non_adu_avg_insp": 4,
            "avg_construction_time": 116,
            "non_adu_avg_eval": 1000,
        }
        | {
            "w_avg_time_per_insp": (2191 * 8 + 2372 * 50) / (2191 + 2372),
            "non_adu_avg_time_per_insp": 29,
        }
    )


def test_adu_only_builder_is_scored_but_excluded_from_cohorts(spark, three_contractors):
    assert_same_rows(
        contractors.adu_builder_scores(spark, three_contractors),
        [(300, 1, 20.0, 1), (100, 2, 35.0, 2)],
    )
    flags_df = contractors.model_inputs(spark, three_contractors).select(
        "license_no", "in_training", "in_scoring"
    )
    assert_same_rows(flags_df, [(100, True, False), (200, False, True)])


def test_yearly_activity_includes_jan_1_when_enabled(spark, three_contractors):
    activity_df = contractors.yearly_activity(
        spark, three_contractors, replace(DEFAULT_RULES, include_jan_1=True)
    )
    assert_same_rows(activity_df.where("license_no = 200"), [(200, 2019, 2, 29.0, 4.0)])


def test_adu_tagging_applies_keyword_screen_when_required(spark, three_contractors):
    rules = replace(DEFAULT_RULES, require_keyword_screen=True)
    tagged_df = permits.adu_permit_tags(spark, three_contractors, rules).where("is_adu")
    assert_same_rows(tagged_df.select("permit_id"), [("17010-10000-00001",)])
    assert (False, "keyword_screen", 2) in map(
        tuple, permits.adu_tag_audit(spark, three_contractors, rules).collect()
    )


def test_feature_columns_match_configured_years_and_permit_types(
    spark, three_contractors
):
    rules = replace(DEFAULT_RULES, years=(2021, 2019), permit_types=("Bldg-New",))
    features_df = contractors.contractor_features(spark, three_contractors, rules=rules)
    count_cols = [
        name for name in features_df.columns if name.startswith(("bldg", "proj_count"))
    ]
    assert count_cols == ["bldg_new_count", "proj_count_2021", "proj_count_2019"]
    assert_same_rows(features_df.select("license_no", *count_cols), [(200, 1, 0, 1)])


def test_permit_performance_and_facts_filter_boundaries(spark, tmp_path):
    unmeasured = [(90, 3), (30, 4), (1000, 40)]
    outliers = [(31, 4), (201, 4)]
    valid = [(32, 4), (200, 4), (999, 40)]
    cases = unmeasured + outliers + valid
    tables = merge_projects(
        *(make_project(f"p{i}", 1, None, *case) for i, case in enumerate(cases))
    )
    input_dir = write_tables(tmp_path, **tables)
    metric_cols = ("construction_time", "insp_count")
    assert_same_rows(
        permits.permit_performance(spark, input_dir).select(*metric_cols),
        outliers + valid,
    )
    assert_same_rows(permits.permit_facts(spark, input_dir).select(*metric_cols), valid)


def test_duplicate_permit_ids_share_adu_tag_and_weights_can_sum_to_zero(
    spark, tmp_path
):
    tables = merge_projects(
        make_project("17010-10000-1", 1, "2017-01-02", 100, 5, "adu"),
        make_project("17010-10000-1", 1, "2016-12-31", 100, 0),
        make_project("17010-10000-1", 2, "2016-12-22", 150, 0),
        make_project("17010-10000-2", 3, "2017-01-01", 100, 5, "adu"),
    )
    scores_df = contractors.adu_builder_scores(spark, write_tables(tmp_path, **tables))
    assert_same_rows(scores_df, [(2, 1, 30.0, 1), (1, 2, None, 2)])


def test_permit_facts_are_partitioned_by_is_adu_and_fully_overwritten(
    spark, three_contractors, tmp_path
):
    permits.permit_facts(spark, three_contractors, str(tmp_path))
    adu_partition = tmp_path / "permit_facts.parquet" / "is_adu=true"
    assert spark.read.parquet(str(adu_partition)).count() == 3
    permits.permit_facts(
        spark,
        three_contractors,
        str(tmp_path),
        replace(DEFAULT_RULES, adu_application_years=("99",)),
    )
    assert not adu_partition.exists()
