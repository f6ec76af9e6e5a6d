"""The command-line runner writes a job's result and refuses an existing target."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from orderlens.__main__ import available_jobs, main
from orderlens.sources import files, tables
from orderlens.sources.storage import RunExistsError


def test_cli_writes_result(spark, sf001, out_dir):
    assert "best_clients" in available_jobs() and "hourly_spending" in available_jobs()
    assert main(["hourly_spending", sf001, "--output", f"{out_dir}/h", "--format", "parquet"]) == 0
    assert spark.read.parquet(f"{out_dir}/h").count() <= 25
    with pytest.raises(Exception):
        main(["hourly_spending", sf001, "--output", f"{out_dir}/h"])
