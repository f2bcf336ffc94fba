"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from ridgebeam import updates
from ridgebeam.contractors import cohorts
from ridgebeam.crawl import permit_pages, profile_pages
from ridgebeam.operators.ranking import top_k
from ridgebeam.plans import contractors, permits
from ridgebeam.plans.inputs import Inputs
from ridgebeam.sources import schemas
from ridgebeam.sources.folders import list_visible_names, materialize, get_shared_folder
from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.tables import read_table
from tests.support import get_final_plan, make_permit, session_settings, write_rows

# Simulate large tables: disable automatic broadcast joins and trigger skew handling on a few kilobytes of data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


def test_features_use_single_aggregation_and_pruned_scans(spark, small_dir):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(contractors.scoring_cohort(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Window|SinglePartition", plan
    )
    is_date_lookup_join = [
        "_spelling" in join for join in re.findall("BroadcastHashJoin.*", plan)
    ]
    assert all(is_date_lookup_join)
    assert plan.count("Exchange hashpartitioning(license_no") == 2
    scanned_columns = [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert (
        scanned_columns.count({"permit", "inspection_date", "inspection_result"}) == 1
    )
    assert not {
        "work_description",
        "inspection_type",
        "inspector",
        "insurer",
    } & set().union(*scanned_columns)
    assert "GreaterThan(license_no,0)" in plan


def test_permits_are_not_broadcast_based_on_compressed_size(spark, small_dir, capsys):
    permits.permit_performance(spark, small_dir).explain()
    broadcast_joins = re.findall("BroadcastHashJoin.*", capsys.readouterr().out)
    assert broadcast_joins and not [
        join for join in broadcast_joins if "permit_id" in join
    ]


@pytest.mark.parametrize(
    "job", [permits.permit_performance, permits.adu_permit_tags, permits.permit_funnel]
)
def test_skewed_permit_id_is_split_across_tasks(spark, tmp_path, job):
    columns = {name: lit(value) for name, value in make_permit("").items()}
    columns |= {
        "permit_id": expr(f"'18010-10000-' || {SKEWED_KEY_EXPR}"),
        "license_no": F.abs(xxhash64("id")),
    }
    spark.range(30_000, numPartitions=8).withColumns(columns).write.parquet(
        str(tmp_path / "permits.parquet")
    )
    inspection = {
        "permit": "18010 10000 0",
        "inspection_date": "9/1/2018",
        "inspection_result": "Approved",
    }
    description = {"permit_id": "18010-10000-0", "full_description": "adu"}
    other_tables = {
        "inspections": [inspection] * 5,
        "inspection_requests": [],
        "full_descriptions": [description],
    }
    for table, rows in other_tables.items():
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.files.minPartitionNum": "8"}
    ):
        assert "skew=true" in get_final_plan(job(spark, str(tmp_path)))


def test_feed_overlap_uses_hash_semi_join_without_sorting(spark, small_dir):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(permits.inspection_feed_overlap(spark, small_dir))
    assert re.search("ShuffledHashJoin.*LeftSemi, BuildRight", plan)
    assert "Sort" not in plan


def find_tables_feeding_aggregates(df, stop_at: str) -> set[str]:
    """Return the names of tables that feed an aggregate with no operator matching ``stop_at`` in between."""

    def walk(node, under_aggregate: bool) -> set[str]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        under_aggregate &= not re.search(stop_at, node.simpleString(1000))
        if node.nodeName() == "LogicalRelation" and under_aggregate:
            return set(
                re.findall(
                    r"/(\w+)\.parquet",
                    node.relation().location().rootPaths().toString(),
                )
            )
        return set().union(
            *(
                walk(child, under_aggregate or node.nodeName() == "Aggregate")
                for child in children
            )
        )

    return walk(df._jdf.queryExecution().optimizedPlan(), False)


def test_non_adu_ids_are_filtered_before_aggregating_inspections(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    id_filter_pattern = r"^Filter .*StartsWith\(permit"
    assert "inspections" in find_tables_feeding_aggregates(
        inputs.facts, id_filter_pattern
    )
    assert not find_tables_feeding_aggregates(inputs.adu_facts, id_filter_pattern)


def test_refresh_aggregates_only_affected_keys(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    inputs.parts.summary.write.parquet(
        summary_path := str(tmp_path / "summary.parquet")
    )
    summary = spark.read.parquet(summary_path)
    affected_permits = materialize(inputs.eligible.limit(5))
    sources = updates.FeatureSources(
        inputs.eligible, inputs.records.descriptions, summary, inputs.read_profiles()
    )
    for df in (
        updates.compute_contractor_features(affected_permits, sources),
        updates.compute_contractor_scores(affected_permits, summary),
    ):
        assert "summary" in find_tables_feeding_aggregates(df, stop_at="nothing")
        assert not find_tables_feeding_aggregates(df, stop_at="^Join LeftSemi")


def test_skewed_affected_license_is_split_across_tasks(spark):
    df = spark.range(30_000, numPartitions=8)
    eligible = df.selectExpr(
        "md5(string(id)) permit_id", f"{SKEWED_KEY_EXPR} license_no"
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(
            updates.get_affected_contractor_permits(
                eligible, materialize(eligible.limit(9))
            )
        )
    assert re.search(r"skew=true\) \[xxhash64\(license_no", plan)


def test_rescoring_cleans_up_scratch_tables(spark, small_dir, tmp_path):
    parts = Inputs(spark, small_dir).parts
    scores = KeyedTable(spark, str(tmp_path), "license_no")
    tables_before = list_visible_names(spark, f"{get_shared_folder(spark)}/ridgebeam")
    updates.refresh_scores(scores, parts.eligible, parts.summary, parts.summary)
    assert not scores.read().isEmpty()
    assert (
        list_visible_names(spark, f"{get_shared_folder(spark)}/ridgebeam")
        == tables_before
    )


def test_skewed_registry_license_is_split_across_tasks(spark):
    licenses = materialize(spark.range(100).toDF("license_no"))
    df = spark.range(30_000, numPartitions=8)
    registry = df.selectExpr(
        f"{SKEWED_KEY_EXPR} AS license_no", "md5(string(id)) AS city"
    )
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(cohorts.join_registry(licenses, registry))


@pytest.mark.parametrize(
    "job",
    [permits.first_inspection, permits.inspection_summary, contractors.first_profiles],
)
def test_partial_aggregation_precedes_single_shuffle(spark, small_dir, job):
    plan = get_final_plan(job(spark, small_dir))
    _, pre_shuffle_plan = re.split(r"\bExchange", plan)
    assert "partial_" in pre_shuffle_plan


def test_top_k_limits_rows_before_shuffle(spark):
    plan = get_final_plan(
        top_k(spark.range(100).withColumn("rep", col("id") % 2), ["rep"], ["id"], 10)
    )
    assert re.search("WindowGroupLimit.*Partial", plan.split("Exchange")[1])


@pytest.mark.parametrize(
    ("table", "parse", "extract"),
    [
        (schemas.PROFILE_PAGES, profile_pages.parse, profile_pages.records),
        (schemas.PROFILE_PAGES, profile_pages.parse, profile_pages.attributes),
        (schemas.PERMIT_PAGES, permit_pages.parse, permit_pages.inspections),
    ],
)
def test_pages_are_parsed_once_and_never_shuffled(
    spark, small_dir, table, parse, extract
):
    plan = get_final_plan(extract(parse(read_table(spark, small_dir, table))))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan
