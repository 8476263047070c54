"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date

import pytest

from fieldwork import cli
from fieldwork.sources.published import read_published


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_reports_jobs_and_streams(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"call_metrics", "nightly_hub_run", "stream_contact_merge"} <= set(
        capsys.readouterr().out.split()
    )


def test_prints_and_publishes_report(spark, awkward_dir, output_dir, capsys):
    cli.main(["dialer_data_quality", awkward_dir, "--output-dir", output_dir])
    assert "orphan_answer" in capsys.readouterr().out
    assert read_published(spark, f"{output_dir}/dialer_data_quality").count() == 9
