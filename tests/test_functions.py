"""Tests for column expressions on malformed and edge-case input."""

import csv
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, struct

from ridgebeam.config import DEFAULT_RULES
from ridgebeam.functions import aggregates, csv_lines, permit_ids, text
from ridgebeam.functions.dates import parse_date
from ridgebeam.sources.tables import create_small_table
from tests.support import evaluate, session_settings


def assert_cases(spark, function, cases):
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date(spark, ansi):
    valid = [
        "03/04/2019",
        "3/4/2019",
        "03/4/2019 12:00:00 AM",
        "3/04/2019T1/2/3",
        "2019-03-04",
        "2019-03-04 \nx",
    ]
    invalid = [
        None,
        "",
        "pending",
        "2/29/2019",
        "0/1/2019",
        "2019-3-4",
        "3/4/19",
        "3/4/20190",
        " 3/4/2019",
    ]
    invalid += ["3/4/2019\n", "2019-03-04t", "2019", "0000-01-01", "٣/٤/٢٠١٩"]
    cases = (
        dict.fromkeys(valid, date(2019, 3, 4))
        | dict.fromkeys(invalid)
        | {"2/29/2020": date(2020, 2, 29)}
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cases(spark, parse_date, cases)


def test_parse_project_count(spark):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "1.2K projects",
            "1,040 projects",
            "3 Projects",
            "9" * 19,
            "7\n",
            "\t7",
        ]
    )
    assert_cases(
        spark,
        text.parse_project_count,
        {"1 project": 1, "9 projects": 9, " +7 ": 7, "-2 projects": -2} | invalid,
    )


def test_parse_numbers(spark):
    assert_cases(
        spark,
        text.parse_whole_number,
        {"1027193.0": 1027193, "-1.00": -1, "100": 100, "1.5": None, "n/a": None},
    )
    assert_cases(
        spark,
        text.parse_digits,
        {"007": 7, "+7": None, "1,204": None, "9" * 18: int("9" * 18)},
    )
    assert_cases(
        spark,
        text.parse_decimal,
        {"5": 5.0, "4.5": 4.5, "4e1": None, "NaN": None, "4.5d": None, "": None},
    )


def test_strip_and_collapse_whitespace(spark):
    padded_text = "\n\u00a0 Two\u2003\r\nlines \u00a0"
    assert_cases(
        spark,
        text.strip_space,
        {padded_text: "Two\u2003\r\nlines", "\u00a0": "", None: None},
    )
    assert_cases(
        spark, text.squeeze_space, {padded_text: "Two lines", "\u00a0": "", None: None}
    )


def test_has_adu_code_checks_supplement_number_only_for_alterations(spark):
    cases = {
        "17010-10001-1": True,
        "20014-10001-1": True,
        "18016-10000-1": True,
        "18016-10001-1": False,
        "16010-10000-1": False,
        "18020-10000-1": False,
        "18016": False,
    }
    assert_cases(
        spark,
        lambda permit_id: permit_ids.has_adu_code(permit_id, DEFAULT_RULES),
        cases,
    )


def test_build_page_url(spark):
    cases = {
        "1-02-3-R1": "u?id1=1&id2=02&id3=3",
        "a b--": "u?id1=a b&id2=&id3=",
        "1-2": None,
        None: None,
    }
    assert_cases(
        spark, lambda permit_id: permit_ids.build_page_url(permit_id, "u"), cases
    )


def test_permit_id_from_url(spark):
    cases = {
        "https://x.example/d?id3=003&id1=1&id2=2": "1-2-003",
        "https://x.example/d?grid1=on&id10=9&id1=1&id2=2&id3=3&id1=8#top": "1-2-3",
        "https://x.example/a b?id1=%41&id2=b=c&id3=d?e": "%41-b=c-d?e",
        "https://x.example/d?id1=1&id2=2#&id3=3": None,
        "https://x.example/d#?id1=1&id2=2&id3=3": None,
        "https://x.example/d?id1=&id1=1&id2=2&id3=3": None,
        "https://x.example/d": None,
    }
    assert_cases(spark, permit_ids.permit_id_from_url, cases)


def test_csv_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('ab ,,"', k=rng.randrange(1, 16))) for _ in range(3000)
    ]
    lines.append('"' + 'x""' * 30_000 + '",1,2,end')

    def parse_with_stdlib(line):
        fields = next(csv.reader([line]))
        return len(fields) > 4, [value or None for value in (fields + [""] * 4)[:4]]

    def parse_with_spark(line):
        fields = array(*(csv_lines.extract_field(line, i) for i in range(4)))
        return struct(csv_lines.has_more_fields_than(line, 4), fields)

    assert [tuple(row) for row in evaluate(spark, parse_with_spark, lines)] == [
        parse_with_stdlib(line) for line in lines
    ]


def test_weighted_mean_skips_nulls_and_is_null_for_zero_or_null_total_weight(spark):
    rows = [
        (1, 10.0, 1),
        (1, 20.0, 3),
        (1, None, 9),
        (1, 99.0, None),
        (2, 10.0, -5),
        (2, 20.0, 5),
        (3, 1.0, None),
    ]
    df = create_small_table(spark, rows, "key int, value double, weight bigint")
    means_df = df.groupBy("key").agg(
        aggregates.weighted_mean(col("value"), col("weight"))
    )
    assert dict(means_df.collect()) == {1: 17.5, 2: None, 3: None}


def test_weighted_mean_is_bitwise_identical_across_partition_counts(spark):
    mean = aggregates.weighted_mean(col("id") % 977 / 7, col("id") % 1301)
    assert (
        len(
            {
                spark.range(20_000).repartition(num_partitions).agg(mean).first()[0]
                for num_partitions in (1, 3, 11)
            }
        )
        == 1
    )


def test_correlation_with_a_constant_is_null(spark):
    value = col("id").cast("double")
    other_cols = (value * -3, lit(2.0), value * 1e-9)
    result = (
        spark.range(5)
        .agg(*(aggregates.correlation(value, other) for other in other_cols))
        .first()
    )
    assert tuple(result) == (pytest.approx(-1), None, None)
