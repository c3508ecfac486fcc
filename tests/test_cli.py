"""The command-line entry runs a job and writes its result."""

import pytest

from retentio import cli


def test_cli_writes_parquet(spark, sf0001, tmp_dir):
    assert cli.main(["tier_summary", sf0001, "--out", f"{tmp_dir}/tiers"]) == 0
    rows = spark.read.parquet(f"{tmp_dir}/tiers").collect()
    assert [r["Nivel_Riesgo"] for r in rows] == ["CRÍTICO", "ALTO", "MEDIO", "BAJO"]


def test_cli_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")
