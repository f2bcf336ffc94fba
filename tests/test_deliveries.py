"""Tests for incremental updates to persisted tables across successive deliveries."""

import pytest

from ridgebeam.plans import contractors, deliveries, deliveries_sql
from ridgebeam.sources import keyed_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_page,
    make_project,
    read_rows,
    merge_projects,
    write_tables,
)


def test_shards_are_counted_once_despite_overlap_and_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    requests = read_rows(awkward_dir, "inspection_requests")
    output_dir = str(tmp_path / "out")

    def upsert_shards(input_dir, *shards):
        rows = [row for row in requests if row["shard"] in shards]
        delivery_dir = write_tables(
            tmp_path / f"shards-{sum(shards)}", inspection_requests=rows
        )
        return deliveries.upsert_inspection_summary(
            spark, input_dir, output_dir, delivery_dir
        )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    upsert_shards(awkward_dir, 10)
    missing_feed_dir = str(tmp_path / "gone")
    with monkeypatch.context() as pre_commit_patch, pytest.raises(KeyboardInterrupt):
        pre_commit_patch.setattr(keyed_table, "hadoop_path", raise_interrupt)
        upsert_shards(missing_feed_dir, 2)
    upsert_shards(missing_feed_dir, 10, 11)
    upsert_shards(missing_feed_dir, 2)
    assert_matches_sql(
        upsert_shards(missing_feed_dir, 2, 11),
        awkward_dir,
        deliveries_sql.UPSERTED_INSPECTION_SUMMARY_SQL,
    )


def test_refresh_inserts_updates_and_deletes_only_affected_contractors(spark, tmp_path):
    unchanged_id = 1
    updated_id = 2
    deleted_id = 3
    inserted_id = 4
    tables = merge_projects(
        make_project("15010-1-1", unchanged_id, "2015-05-05", 100, 5),
        make_project("15010-2-1", updated_id, "2015-05-05", 100, 5),
        make_project("18010-2-2", updated_id, "2018-05-05", 150, 5, "adu"),
        make_project("18010-3-1", deleted_id, "2018-05-05", 100, 5, "adu"),
        make_project("18010-4-1", inserted_id, "2018-05-05", 100, 3),
    )
    tables["inspection_requests"] = [
        {"permit_id": "18010-4-1", "request_status": "Approved", "shard": 1}
    ]
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"

    def get_changed_licenses(version):
        (changes_path,) = output_dir.glob(
            f"current_features/data/{version:010d}-changes-*/rows"
        )
        return sorted(
            row.license_no for row in spark.read.parquet(str(changes_path)).collect()
        )

    refreshed_df = deliveries.refresh_contractor_features(
        spark, input_dir, str(output_dir)
    )
    summary_df = refreshed_df.select("license_no", "adu_proj_count", "was_stored")
    assert_same_rows(
        summary_df,
        [(unchanged_id, 0, True), (updated_id, 1, True), (inserted_id, 0, False)],
    )
    assert get_changed_licenses(1) == [updated_id, deleted_id, inserted_id]
    rerun_df = deliveries.refresh_contractor_features(spark, input_dir, str(output_dir))
    assert_same_rows(rerun_df, refreshed_df)

    tables["full_descriptions"].append(
        {"permit_id": "18010-4-1", "full_description": "adu", "shard": 1}
    )
    recomputed_df = contractors.contractor_features(
        spark, write_tables(tmp_path / "all", **tables)
    )
    empty_feed_dir = write_tables(tmp_path / "later", **tables | {"inspections": []})
    incremental_df = deliveries.refresh_contractor_features(
        spark, empty_feed_dir, str(output_dir)
    )
    assert get_changed_licenses(2) == [inserted_id]
    assert_same_rows(incremental_df.drop("was_stored"), recomputed_df)


def test_directory_crawl_updates_features_and_persists_across_refresh(spark, tmp_path):
    unchanged_id, updated_id, inserted_id, no_profile_id, unmatched_id = range(1, 6)
    tables = merge_projects(
        *(
            make_project(f"15010-{license_no}-1", license_no, "2015-05-05", 100, 5)
            for license_no in range(1, unmatched_id)
        )
    )
    base_profile = {
        "numb_revs": 3,
        "rate": 4.5,
        "home_additions": "2 projects",
        "shard": 0,
    }
    tables["profiles"] = [
        base_profile | {"license_no": license_no, "row_no": license_no}
        for license_no in (unchanged_id, updated_id)
    ]
    html = "<table class=bz-info-table><tr><td>License #<td>{}<tr><td>New Constructions<td>9 projects"
    tables["profile_pages"] = [
        make_page(license_no, f"/{license_no}", html.format(license_no))
        for license_no in (updated_id, inserted_id, unmatched_id)
    ]
    input_dir = write_tables(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")

    features_df = deliveries.features_after_directory_crawl(
        spark, input_dir, output_dir
    )
    assert_same_rows(
        features_df.select(
            "license_no",
            "numb_revs",
            "rate",
            "home_additions",
            "new_constructions",
            "profile_action",
        ),
        [
            (unchanged_id, 3, 4.5, 2, 0, "kept"),
            (updated_id, 0, -1.0, 0, 9, "updated"),
            (inserted_id, 0, -1.0, 0, 9, "inserted"),
            (no_profile_id, 0, 0.0, 0, 0, "none"),
        ],
    )
    assert_same_rows(
        deliveries.features_after_directory_crawl(spark, input_dir, output_dir),
        features_df,
    )

    tables["inspection_requests"] = [
        {"permit_id": f"15010-{updated_id}-1", "request_status": "Approved", "shard": 1}
    ]
    next_input_dir = write_tables(tmp_path / "later", **tables)
    refreshed_df = deliveries.refresh_contractor_features(
        spark, next_input_dir, output_dir
    ).drop("was_stored")
    assert_same_rows(
        refreshed_df,
        contractors.contractor_features(spark, next_input_dir, profiles_dir=output_dir),
    )
    assert refreshed_df.where("non_adu_avg_insp = 6").first().new_constructions == 9
