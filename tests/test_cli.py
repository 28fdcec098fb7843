"""The command-line runner writes a job's result."""

import os

from tidemark.__main__ import main


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    out = str(tmp_path / "quality")
    main(["films.actor_quality_class", os.path.join(data_dir, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "quality_class" in written.columns


def test_cli_passes_parameters(spark, data_dir, tmp_path):
    out = str(tmp_path / "days")
    main(["hosts.host_activity_reduced_backfill", os.path.join(data_dir, "sf0.001"), "--out", out,
          "--set", "start=2023-02-01", "--set", "as_of=2023-02-03"])
    assert {len(r["hits_array"]) for r in spark.read.parquet(out).collect()} == {3}
