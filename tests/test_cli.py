"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from prodrome import cli
from prodrome.jobs import discover_jobs


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"- `{name}`:" not in readme] == []


def test_result_is_printed_or_saved_as_parquet(
    spark, clinic_dir, output_dir, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["class_balance", clinic_dir])
    assert "n_positive" in capsys.readouterr().out
    cli.main(
        [
            "positive_threshold_sweep",
            clinic_dir,
            "--percents",
            "15",
            "50",
            "--save",
            output_dir,
        ]
    )
    assert {row.threshold_pct for row in spark.read.parquet(output_dir).collect()} == {
        15,
        50,
    }
