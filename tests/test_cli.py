"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from itinera.__main__ import available_jobs, main, has_failed_tests


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "event_current_state:" in out and "nightly_payment_build:" in out
    assert len(available_jobs()) >= 60


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    assert main(["check_snapshot_grain", f"{data_root}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").columns == ["reservation_id", "snapshot_date", "row_count"]


def test_exit_code_tells_of_failed_data_tests(spark):
    report = "test_name string, violations long, severity string, outcome string"
    warned = spark.createDataFrame([("a", 1, "warn", "warn"), ("b", 0, "error", "pass")], report)
    failed = spark.createDataFrame([("a", 1, "error", "error")], report)
    assert not has_failed_tests(spark, warned) and has_failed_tests(spark, failed)
