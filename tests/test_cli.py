from __future__ import annotations

from tallyhall import cli
from tallyhall.sources.tracking import read_run_status, read_summary


def test_validate_then_resume_changes_nothing(spark, data_root, tmp_dir):
    args = ["--root", f"{data_root}/sf0.001", "--out", f"{tmp_dir}/tracking", "--brand", "CRSP",
            "--first", "20260313", "--last", "20260316"]
    assert cli.main(["validate", *args]) == 0
    summary = sorted(tuple(r) for r in read_summary(spark, f"{tmp_dir}/tracking/daily_summary").collect())
    assert [r[1] for r in summary] == [20260313, 20260314, 20260316]
    status = {r.date_skey: r.status for r in read_run_status(spark, f"{tmp_dir}/tracking/run_status").collect()}
    assert status == {20260313: "ok", 20260314: "ok", 20260315: "failed", 20260316: "ok"}
    assert cli.main(["resume", *args]) == 0
    again = sorted(tuple(r) for r in read_summary(spark, f"{tmp_dir}/tracking/daily_summary").collect())
    assert again == summary


def test_stored_days_and_one_day(spark, data_root, tmp_dir, capfd):
    out = ["--out", f"{tmp_dir}/tracking", "--brand", "CRSP"]
    assert cli.main(["validate", "--root", f"{data_root}/sf0.001", *out, "--first", "20260311", "--last", "20260312"]) == 0
    capfd.readouterr()
    assert cli.main(["days", *out]) == 0
    listed = capfd.readouterr().out
    assert listed.index("20260312") < listed.index("20260311")
    assert cli.main(["day", *out]) == 0
    shown = capfd.readouterr().out
    assert "20260312" in shown and "20260311" not in shown
