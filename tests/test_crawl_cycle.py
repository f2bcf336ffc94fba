"""End-to-end tests of CSV ingestion, crawling and reranking, checked against a full recompute."""

import pytest

from ridgebeam.config import ForestSettings
from ridgebeam.model.forests import PREDICTION
from ridgebeam.plans import contractors, deliveries, pages, ranking, worklists
from ridgebeam.sources.schemas import InputError
from tests.support import (
    EXPORTED_TABLES,
    assert_same_rows,
    read_csv_parts,
    read_rows,
    collect_rows,
    write_exports,
)

SMALL_FOREST = ForestSettings(num_trees=10, max_depth=4)


@pytest.fixture(scope="module")
def cycle(spark, small_dir, tmp_path_factory):
    tables = {name: read_rows(small_dir, name) for name in EXPORTED_TABLES}
    exports = write_exports(tmp_path_factory.mktemp("exports"), **tables)
    output_dir = tmp_path_factory.mktemp("cycle")
    return (
        exports,
        output_dir,
        collect_rows(
            ranking.rerank_after_crawl(
                spark, exports, small_dir, str(output_dir), forest=SMALL_FOREST
            )
        ),
    )


@pytest.mark.parametrize("side", ["before", "after"])
def test_results_before_and_after_crawl_match_full_recompute(
    spark, small_dir, cycle, side
):
    _, output_dir, rows = cycle
    tables_dir, results_dir = (
        (small_dir, output_dir / "before")
        if side == "before"
        else (str(output_dir / "tables"), output_dir)
    )

    def select_non_null_rows(*names):
        records = [
            (row["license_no"], *(row[f"{name}_{side}"] for name in names))
            for row in rows
        ]
        return [record for record in records if None not in record]

    metric_cols = (
        "adu_proj_count",
        "non_adu_proj_count",
        "adu_performance_score",
        "w_avg_time_per_insp",
    )
    features_df = contractors.contractor_features(spark, tables_dir).select(
        "license_no", *metric_cols
    )
    assert_same_rows(
        select_non_null_rows("adu_count", "non_adu_count", "score", "pace"), features_df
    )
    ranked_df = ranking.rank_contractors(spark, tables_dir, forest=SMALL_FOREST)
    assert_same_rows(
        select_non_null_rows("prediction", "rank"),
        ranked_df.select("license_no", PREDICTION, "rank").distinct(),
    )
    csv_rows = read_csv_parts(results_dir / "ranked_contractors.csv")
    assert list(csv_rows[0]) == ranked_df.columns
    assert [int(row["license_no"]) for row in csv_rows] == [
        row.license_no for row in ranked_df.collect()
    ]


def test_crawl_updates_features_and_validates_loaded_tables(cycle):
    _, output_dir, rows = cycle
    assert any(row["adu_count_before"] != row["adu_count_after"] for row in rows)
    assert len(read_rows(str(output_dir), "input_validation_report")) == 15


def test_every_worklist_permit_has_description_or_is_pending(spark, small_dir, cycle):
    worklist_ids, pending_ids = (
        {row.permit_id for row in job(spark, small_dir).collect()}
        for job in (worklists.permit_page_worklist, worklists.pending_permit_pages)
    )
    descriptions = read_rows(str(cycle[1] / "tables"), "full_descriptions")
    assert worklist_ids - pending_ids <= {
        row["permit_id"] for row in descriptions if row["full_description"]
    }


def test_individual_steps_are_idempotent_on_loaded_tables(spark, small_dir, cycle):
    output_dir = str(cycle[1])
    tables_dir = str(cycle[1] / "tables")
    assert pages.crawl_delivery(
        spark, tables_dir, pages_dir=small_dir, append=True
    ).isEmpty()
    refreshed_df = deliveries.refresh_contractor_features(spark, tables_dir, output_dir)
    assert_same_rows(
        refreshed_df.drop("was_stored"),
        contractors.contractor_features(spark, tables_dir),
    )


def test_rerun_returns_same_rows(spark, small_dir, cycle):
    exports, output_dir, rows = cycle
    assert_same_rows(
        ranking.rerank_after_crawl(
            spark, exports, small_dir, str(output_dir), forest=SMALL_FOREST
        ),
        rows,
    )


def test_appending_shards_requires_loaded_tables(spark, empty_dir):
    with pytest.raises(InputError, match="load the table first"):
        pages.crawl_delivery(spark, empty_dir, append=True)
