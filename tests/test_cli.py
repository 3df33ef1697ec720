"""The command-line runner lists every query and writes a result."""

from __future__ import annotations

from sluice.__main__ import main


def test_run_writes_parquet(spark, data_dir, scratch):
    assert main(["run", "alert_counts_per_key", f"{data_dir}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
