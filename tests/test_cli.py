"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

from oracle import tables_dir
from waitlens import __main__ as cli


def test_lists_report_jobs_only(capsys):
    names = cli.job_names()
    assert {"current_board", "timetable_report", "stream_ingest", "trend_report"} <= set(names)
    assert "busiest_entity" not in names and "logged_period" not in names
    assert cli.main(["--list"]) == 0
    assert "summary_report" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "summary")
    assert cli.main(["summary_report", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
