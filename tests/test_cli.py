"""Tests for running jobs, passing options and writing results through the CLI."""

import json

import pandas as pd
import pytest

from oddsmith import cli
from oddsmith.jobs import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_previews_result_without_output_dir(small_tables, capsys):
    cli.main(["fuel_top_cars", "--tables", small_tables, "--top", "1"])
    assert "origin_mean_mpg" in capsys.readouterr().out


def test_parses_list_options_as_json(small_tables, tmp_path):
    path_args = ["--tables", small_tables, "--output", str(tmp_path)]
    cli.main(["fuel_ridge_sweep", *path_args, "--penalties", "[0.5, 2]"])
    assert sorted(pd.read_parquet(tmp_path / "result")["r"]) == [0.5, 2]
