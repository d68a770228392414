"""The command line runs a job for one date and prints its row count."""

import os

import pytest

from trendmatch.__main__ import main


def test_match_command(spark, small, scratch, capsys):
    assert main(["match", "--root", small, "--out", scratch]) == 0
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    assert int(printed) >= 0


def test_bad_run_date_fails_before_writing(spark, small, scratch):
    with pytest.raises(ValueError):
        main(["match", "--root", small, "--out", scratch, "--run-date", "2025-13-01"])
    assert os.listdir(scratch) == []
