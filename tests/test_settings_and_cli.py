"""Tests for settings files and the command-line interface."""

import json
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.cli import discover_jobs, main
from tests.builders import make_keystats_row
from tests.support import configured, day, read_rows, write_tables


def test_example_settings_file_lists_all_defaults():
    text = (Path(__file__).parents[1] / "settings.example.json").read_text()
    assert Settings.from_json(text) == Settings()
    assert json.loads(text).keys() == vars(Settings()).keys()


def test_missing_keys_use_defaults():
    assert Settings.from_json('{"cutoff": "2020-12-31", "trees": 5}') == Settings(
        cutoff=day("2020-12-31"), trees=5
    )


@pytest.mark.parametrize(
    "given",
    [
        {"outperformance": -0.1},
        {"outperformance": "0.1"},
        {"tax_rate": 19},
        {"trees": 0},
        {"max_bins": 1},
        {"read_statements": "False"},
        {"price_end": "2002-01-01"},
        {"cutoff": 2023},
        {"treees": 100},
    ],
)
def test_invalid_setting_error_includes_key(given):
    with pytest.raises(ValueError, match=next(iter(given))):
        Settings.from_json(json.dumps(given))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert (
        {"build_keystats", "stream_new_reports"}
        <= discover_jobs().keys()
        <= set(help_tokens)
    )


def test_job_uses_settings_file_and_refuses_to_overwrite_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        keystats=[
            make_keystats_row("A", 0, fwd_return=0.2),
            make_keystats_row("B", 0, fwd_return=0.6),
        ],
    )
    settings_file = tmp_path / "settings.json"
    settings_file.write_text('{"outperformance": 0.5}')
    argv = [
        "training_set",
        data_dir,
        "--settings",
        str(settings_file),
        "--save",
        str(tmp_path / "result"),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(argv)
        with pytest.raises(SystemExit):
            main(argv)
    assert {row["ticker"]: row["label"] for row in read_rows(tmp_path / "result")} == {
        "A": False,
        "B": True,
    }
