"""Tests for the command-line interface."""

from datetime import date

import pytest

from ridgebeam import cli
from ridgebeam.session import PREFERRED_SETTINGS, get_session
from tests.support import make_project, read_csv_parts, write_tables


@pytest.fixture(autouse=True)
def leave_the_session_as_it_was(spark):
    yield
    for name in PREFERRED_SETTINGS:
        spark.conf.unset(name)


def test_runs_job_with_settings_file_and_saves_output(tmp_path):
    input_dir = write_tables(
        tmp_path / "in", **make_project("15010-1-1", 1, "2015-05-05", 100, 3)
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[rules]\nmin_inspections = 3\npermit_types = ["Bldg-New"]\nexperience_as_of = 2015-05-15\n'
    )
    options = [
        "--input-dir",
        input_dir,
        "--settings",
        str(settings_path),
        "--save",
        f"{tmp_path}/out.csv",
    ]
    cli.main(["contractor_portfolio", *options])
    (row,) = read_csv_parts(tmp_path / "out.csv")
    assert list(row.values()) == ["1", "false", "0", "1", "10"]


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["forest_grid_search", "--input-dir", "x", "--depths", "3", "5"]
    ).depths == [3, 5]
    assert parse(
        ["ranking_backtest", "--input-dir", "x", "--cutoff", "2019-01-02"]
    ).cutoff == date(2019, 1, 2)
    options = parse(
        ["train_performance_model", "--input-dir", "x", "--no-refit", "--seed", "7"]
    )
    assert (options.refit, options.seed, options.output_dir) == (False, 7, None)


def test_missing_input_and_unknown_setting_exit_with_readable_errors(tmp_path, capsys):
    with pytest.raises(SystemExit, match="permits neither as Parquet nor as CSV"):
        cli.main(["eligible_permits", "--input-dir", str(tmp_path)])

    (tmp_path / "typo.toml").write_text("[rules]\nyaers = [2020]\n")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "eligible_permits",
                "--input-dir",
                str(tmp_path),
                "--settings",
                str(tmp_path / "typo.toml"),
            ]
        )
    assert "unknown name(s) yaers" in capsys.readouterr().err


def test_cluster_config_takes_precedence_over_preferred_settings(spark):
    overridden_key, *other_keys = PREFERRED_SETTINGS
    spark.conf.set(overridden_key, "false")
    conf = get_session().conf
    assert conf.get(overridden_key) == "false"
    assert all(conf.get(key) == PREFERRED_SETTINGS[key] for key in other_keys)
