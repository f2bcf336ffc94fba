"""Test that streaming jobs match their batch equivalents regardless of arrival order or crash recovery."""

import os
import random

import pytest

from ridgebeam.config import ForestSettings, StreamSettings
from ridgebeam.model.forests import PREDICTION
from ridgebeam.plans import contractors_sql, permits_sql, ranking, worklists_sql
from ridgebeam.session import PREFERRED_SETTINGS
from ridgebeam.sources.schemas import InputError
from ridgebeam.streaming import jobs
from tests import page_reader
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_page,
    make_project,
    read_rows,
    session_settings,
    write_rows,
    write_tables,
)

SINGLE_FILE_SETTINGS = StreamSettings(files_per_chunk=1)
FEEDS = ("inspections", "inspection_requests")


class StreamingJobHarness:
    """Run a streaming job against a test input directory."""

    def __init__(self, spark, base_dir, job, *job_args):
        self.arrivals = base_dir / "arrivals"
        self.output = base_dir / "out"
        self.dropped = 0
        self.run = lambda: job(
            spark,
            *job_args,
            str(self.arrivals),
            str(self.output),
            stream=SINGLE_FILE_SETTINGS,
        )

    def drop(self, table, rows):
        """Write an input file with an mtime one year before the previous file's to simulate a backfill."""
        self.dropped += 1
        path = self.arrivals / f"{table}.parquet" / f"{self.dropped}.parquet"
        write_rows(path, table, rows)
        mtime = path.stat().st_mtime - self.dropped * 365 * 86_400
        os.utime(path, (mtime, mtime))

    def crash(self):
        """Simulate a crash after the last micro-batch was written but before its checkpoint commit."""
        (commits_dir,) = self.output.glob("_progress/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_shuffled_with_a_crash(self, source_dir, *tables):
        rows_by_table = {table: read_rows(source_dir, table) for table in tables}
        for table, rows in rows_by_table.items():
            random.Random(9).shuffle(rows)
            self.drop(table, rows[0::3])
            self.drop(table, rows[1::3])
        self.run()
        self.crash()
        for table, rows in rows_by_table.items():
            self.drop(table, rows[2::3])
        return self.run()


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (jobs.stream_inspection_summary, FEEDS, permits_sql.INSPECTION_SUMMARY_SQL),
        (
            jobs.stream_first_profiles,
            ["profiles"],
            contractors_sql.FIRST_PROFILE_NUMBERS_SQL,
        ),
        (jobs.stream_permit_worklist, ["permits"], worklists_sql.PERMIT_PAGE_QUEUE_SQL),
    ],
    ids=["inspection_summary", "first_profiles", "permit_worklist"],
)
def test_stream_matches_sql(spark, awkward_dir, tmp_path, job, tables, sql):
    assert_matches_sql(
        StreamingJobHarness(spark, tmp_path, job).run_shuffled_with_a_crash(
            awkward_dir, *tables
        ),
        awkward_dir,
        sql,
    )


def test_adu_scores_with_state_on_disk(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.stream_adu_scores, awkward_dir)
    with session_settings(spark, PREFERRED_SETTINGS):
        scores_df = harness.run_shuffled_with_a_crash(awkward_dir, *FEEDS)
    assert_matches_sql(scores_df, awkward_dir, contractors_sql.ADU_SCORES_SQL)


def test_adu_scores_include_project_only_within_accepted_range(spark, tmp_path):
    rows_by_table = make_project("18010-1-1", 1, "2018-05-05", 40, 1, "adu")
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        jobs.stream_adu_scores,
        write_tables(tmp_path / "static", **rows_by_table),
    )
    harness.drop("inspection_requests", [])
    for new_approvals, expected in (
        (3, []),
        (1, [(1, 1, 10.0)]),
        (1, [(1, 1, 8.0)]),
        (1, []),
    ):
        harness.drop("inspections", rows_by_table["inspections"] * new_approvals)
        assert_same_rows(harness.run(), expected)


def test_profile_records(spark, small_dir, tmp_path):
    result_df = StreamingJobHarness(
        spark, tmp_path, jobs.stream_profile_records
    ).run_shuffled_with_a_crash(small_dir, "profile_pages")
    assert_same_rows(
        result_df,
        list(
            filter(
                None, map(page_reader.profile, read_rows(small_dir, "profile_pages"))
            )
        ),
    )


def test_permit_pages(spark, sample_dir, tmp_path):
    result_df = StreamingJobHarness(
        spark, tmp_path, jobs.stream_permit_pages
    ).run_shuffled_with_a_crash(sample_dir, "permit_pages")
    latest_permits = page_reader.get_latest_permits(
        read_rows(sample_dir, "permit_pages")
    )
    assert_same_rows(
        result_df,
        [
            (*row[2::-1], *row[3:])
            for permit in latest_permits
            for row in permit["inspections"]
        ],
    )


def test_only_newer_complete_page_replaces_permit_rows(spark, tmp_path):
    def ingest_page(page_id, minute, inspection_count):
        table_tag = '<table class="table table-details">'
        html = (
            None
            if inspection_count is None
            else f"{table_tag}</table>{table_tag}{'<tr><td>Frame' * inspection_count}"
        )
        harness.drop(
            "permit_pages",
            [
                make_page(
                    page_id,
                    "https://permits.example/detail?id1=1&id2=2&id3=3",
                    html,
                    minute,
                )
            ],
        )
        return sorted(map(tuple, harness.run().select("page_id", "row_no").collect()))

    harness = StreamingJobHarness(spark, tmp_path, jobs.stream_permit_pages)
    assert ingest_page(1, minute=5, inspection_count=2) == [(1, 1), (1, 2)]
    assert (
        ingest_page(2, minute=4, inspection_count=3)
        == ingest_page(3, minute=6, inspection_count=None)
        == [(1, 1), (1, 2)]
    )
    assert ingest_page(4, minute=5, inspection_count=1) == [(4, 1)]
    assert ingest_page(5, minute=7, inspection_count=0) == []


def test_contractor_scoring(spark, small_dir, tmp_path):
    expected_df = ranking.fit_model(
        spark, small_dir, str(tmp_path), forest=ForestSettings(num_trees=5)
    )
    inputs_df = spark.read.parquet(str(tmp_path / "model_inputs.parquet"))
    harness = StreamingJobHarness(
        spark, tmp_path, jobs.stream_contractor_scoring, str(tmp_path / "model")
    )
    for batch_df in (
        inputs_df.where("in_training"),
        inputs_df.where("NOT in_training"),
    ):
        batch_df.repartition(2).write.mode("append").parquet(
            str(harness.arrivals / "model_inputs.parquet")
        )
        result_df = harness.run()
        harness.crash()
    assert_same_rows(result_df, expected_df.select("license_no", PREDICTION))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_first_profiles, "profiles"),
        (jobs.stream_permit_worklist, "permits"),
    ],
)
def test_empty_source_produces_empty_output(spark, tmp_path, job, table):
    harness = StreamingJobHarness(spark, tmp_path, job)
    (harness.arrivals / f"{table}.parquet").mkdir(parents=True)
    assert harness.run().isEmpty()


def test_state_partitions_setting_is_scoped_to_stream(spark, tmp_path):
    write_rows(
        tmp_path / "profiles.parquet" / "0.parquet",
        "profiles",
        [{"license_no": 1, "shard": 0, "row_no": 0}],
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_first_profiles(
        spark, str(tmp_path), str(tmp_path), StreamSettings(state_partitions=3)
    )
    assert len(list(tmp_path.glob("_progress/*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_stream_fails_fast_on_missing_source_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(InputError, match="no folder"):
        jobs.stream_first_profiles(spark, str(tmp_path), str(tmp_path))
    write_rows(tmp_path / "profiles.parquet" / "0.parquet", "permits", [])
    with pytest.raises(InputError, match="'shard'"):
        jobs.stream_first_profiles(spark, str(tmp_path), str(tmp_path))
