"""Tests for the command-line interface."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from fleetledger import cli
from fleetledger.catalog import JOBS
from tests.support import read_rows


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "--worker-timeout SECONDS" in capsys.readouterr().out


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}`" not in job_docs] == []


def test_options_are_parsed_by_type():
    parse = cli.build_parser().parse_args
    refresh_args = parse(
        ["refresh_statuses", "in", "--as-of", "2025-03-02T10:00:00", "--lease", "2.5"]
    )
    assert (refresh_args.as_of, refresh_args.lease) == (
        datetime(2025, 3, 2, 10),
        timedelta(seconds=2.5),
    )
    update_args = parse(
        ["update_where", "in", "--where", "pid > 1", "--values", '{"pid": null}']
    )
    assert (update_args.where, update_args.values) == ("pid > 1", {"pid": None})


def test_main_runs_job_and_writes_report(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)
    options = ["--table", "workers", "--keys", '["id desc"]', "--limit", "2"]
    cli.main(["top_k", sample, *options, "--report", f"{tmp_path}/top.parquet"])
    assert (
        read_rows(tmp_path, "top")
        == sorted(read_rows(sample, "workers"), key=lambda row: -row["id"])[:2]
    )
