"""The command line runs a job by name."""

import os

import pytest

from offerlake import __main__ as cli


def test_every_registered_job_has_a_name():
    names = cli.job_names()
    assert "channel_effectiveness" in names and "full_refresh" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job_and_writes_parquet(spark, tmp_path):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    out = str(tmp_path / "out")
    cli.main(["channel_effectiveness", root, "--out", out])
    assert spark.read.parquet(out).columns == [
        "channel", "offers_received", "offers_completed", "completion_rate"
    ]


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
