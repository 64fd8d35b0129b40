"""The command line knows every job and runs one."""

from shipshape.__main__ import main
from shipshape.plans.catalog import JOBS


def test_catalog_lists_every_job():
    assert len(JOBS) == 88 and all(callable(j) for j in JOBS.values())


def test_runs_a_job(spark, small_dir, scratch, capsys):
    out = f"{scratch}/valid_from"
    assert main(["valid_from_histogram", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
    assert main(["--list"]) == 0
    assert "otif_by_item" in capsys.readouterr().out
