"""Tests for KeyedTable merge semantics (checked against a dict) and recovery from failed writes."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ridgebeam.sources.keyed_table import KeyedTable
from ridgebeam.sources.schemas import InputError
from ridgebeam.sources.tables import create_small_table
from tests.support import assert_same_rows


def make_key_value_df(spark, values):
    return create_small_table(
        spark, list(values.items()), "key bigint, value string"
    ).coalesce(1)


def test_merges_and_compactions_match_dict_semantics(spark, tmp_path):
    rng, expected = random.Random(6), {}
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=4)
    for step in range(7):
        scope_keys = rng.sample(range(12), 6)
        upserts = {key: rng.choice([f"step {step}", None]) for key in scope_keys[:4]}
        table.merge(
            make_key_value_df(spark, upserts),
            scope=make_key_value_df(spark, dict.fromkeys(scope_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in scope_keys
        } | upserts
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), "key").read(), list(expected.items())
        )
    assert len(list((tmp_path / "commits").glob("0*-full-*"))) == 2


def test_writer_deletes_only_its_own_old_snapshots(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), "key").replace(
        make_key_value_df(spark, {0: "from an earlier run"})
    )
    table = KeyedTable(spark, str(tmp_path), "key")
    for version in range(1, 5):
        table.replace(make_key_value_df(spark, {version: "own"}))
    assert sorted(
        int(version_dir.name.split("-")[0])
        for version_dir in (tmp_path / "data").iterdir()
    ) == [0, 3, 4]
    assert_same_rows(table.read(), [(4, "own")])


def test_merge_matches_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.replace(make_key_value_df(spark, {None: "old", 0: "zero"}))
    pre_merge_df = table.read()
    assert_same_rows(table.merge(make_key_value_df(spark, {None: "new"})), [(None,)])
    assert_same_rows(table.read(), [(None, "new"), (0, "zero")])
    assert_same_rows(pre_merge_df, [(None, "old"), (0, "zero")])


def test_failed_write_leaves_rows_and_ledger_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", compact_after=1)
    table.replace(make_key_value_df(spark, {1: "old"}), ledger=spark.range(1))
    with pytest.raises(PySparkException, match="power cut"):
        table.merge(
            make_key_value_df(spark, {1: "lost"}),
            ledger=spark.range(2).where(raise_error("power cut").isNull()),
        )
    assert_same_rows(table.read(), [(1, "old")])
    assert table.read_ledger().count() == 1

    table.merge(make_key_value_df(spark, {2: "new"}), ledger=spark.range(2))
    assert_same_rows(table.read(), [(1, "old"), (2, "new")])
    assert table.read_ledger().count() == 2


def test_missing_table_reads_as_empty_only_if_schema_is_provided(spark, tmp_path):
    assert (
        KeyedTable(spark, str(tmp_path), "key", make_key_value_df(spark, {}).schema)
        .read()
        .isEmpty()
    )
    with pytest.raises(InputError, match="No table"):
        KeyedTable(spark, str(tmp_path), "key").read()
