"""Stored days change in one step: writers that stop at any point, several runs of a day, and reports over them."""

from __future__ import annotations

import pytest

from tallyhall import jobs
from tallyhall.plans import daily, late
from tallyhall.sources import published
from tallyhall.sources.schemas import DAILY_SUMMARY, ITEM_DIFF, LEGACY_SALES
from tallyhall.sources.tables import read_table
from tallyhall.sources.tracking import read_item_diff, read_summary, store_tracking_run, write_tracking_run


def run_of(spark, out, diffs, day=20260101, brand="B"):
    """Tables of a made-up run of one day that found the given differences."""
    diff = spark.createDataFrame([(brand, day, f"item{i}", "both", 0.0, d, d) for i, d in enumerate(diffs)], ITEM_DIFF)
    summary = spark.createDataFrame([(brand, day, *[len(diffs)] * (len(DAILY_SUMMARY) - 3), 0.0)], DAILY_SUMMARY)
    return [(diff, out.item_diff, ITEM_DIFF), (summary, out.daily_summary, DAILY_SUMMARY)]


def seen(spark, out):
    """What a reader finds: the number of diff rows and the items that the summaries count."""
    return read_item_diff(spark, out.item_diff).count(), [r.final_rows for r in read_summary(spark, out.daily_summary).collect()]


@pytest.mark.parametrize("tables_written", [0, 1, 2])
def test_a_writer_that_stops_changes_nothing(spark, tmp_dir, tables_written):
    out = daily.TrackingPaths.under(tmp_dir)
    store_tracking_run(spark, run_of(spark, out, [1.0, 0.0]))
    write_tracking_run(run_of(spark, out, [5.0, 6.0, 7.0])[:tables_written])
    assert seen(spark, out) == (2, [2])
    store_tracking_run(spark, run_of(spark, out, [5.0, 6.0, 7.0]), "replace", "B", [20260101])
    assert seen(spark, out) == (3, [3])


def test_readers_keep_what_they_began_to_read(spark, tmp_dir):
    out = daily.TrackingPaths.under(tmp_dir)
    store_tracking_run(spark, run_of(spark, out, [1.0, 0.0]))
    began = read_item_diff(spark, out.item_diff)
    assert began.count() == 2
    store_tracking_run(spark, run_of(spark, out, [5.0]), "replace", "B", [20260101])
    assert began.count() == 2 and seen(spark, out) == (1, [1])


def test_a_half_loaded_day_is_loaded_again(spark, data_root, tmp_dir, monkeypatch):
    from tallyhall.plans import warehouse

    root, path = f"{data_root}/sf0.001", f"{tmp_dir}/legacy_sales"
    stored, lines = read_table(spark, root, "legacy_sales"), read_table(spark, root, "ticket_lines")
    published.store_days(spark, [(stored, path)])
    with monkeypatch.context() as stop:
        stop.setattr(published, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            warehouse.backfill_missing_days(spark, lines, path, f"{tmp_dir}/left-out")
    assert published.read_days(spark, path, LEGACY_SALES).count() == stored.count()
    added = warehouse.backfill_missing_days(spark, lines, path, f"{tmp_dir}/left-out").count()
    assert added > 0 and published.read_days(spark, path, LEGACY_SALES).count() == stored.count() + added


def test_report_of_days_that_ran_more_than_once(spark, tmp_dir):
    out = daily.TrackingPaths.under(tmp_dir)
    store_tracking_run(spark, run_of(spark, out, [1.0, 2.0, 0.0]))
    store_tracking_run(spark, run_of(spark, out, [0.0, float("nan")]))
    store_tracking_run(spark, run_of(spark, out, [0.0], day=20260102))
    store_tracking_run(spark, run_of(spark, out, [], day=20260103))
    assert [tuple(r) for r in daily.stored_day_report(spark, out).collect()] == [
        ("B", 20260102, True, 1, 1, 0, None, "match"), ("B", 20260101, False, 2, 2, 1, 2, "mismatch")]
    assert [r.date_skey for r in daily.stored_day(spark, out, "B").collect()] == [20260102]
    assert [(r.detail_item_code, r.status) for r in daily.stored_day(spark, out, "B", 20260101).collect()] == [
        ("item1", "mismatch"), ("item0", "match")]
    assert daily.stored_day(spark, out, "B", 20260103).isEmpty() and daily.stored_day(spark, out, "C").isEmpty()


def test_a_day_run_twice_on_all_its_lines_has_no_late_ones(spark, data_root, tmp_dir):
    root, out = f"{data_root}/sf0.001", daily.TrackingPaths.under(tmp_dir)
    some = read_table(spark, root, "ticket_lines").where("land_id % 2 = 0")
    daily.run_days(spark, root, "CRSP", [20260312], out, lines=some)
    daily.validate_day(spark, root, "CRSP", 20260312, out)
    assert late.rerun_late_days(spark, root, "CRSP", 20260312, 20260312, out).isEmpty()


def test_a_day_with_nothing_but_later_versions_is_not_listed(spark, data_root, tmp_dir):
    """The last day of the range holds only a line that was first sent on an earlier day."""
    lines = read_table(spark, f"{data_root}/sf0.001", "ticket_lines").where("brand = 'CRSP'")
    first = lines.where("date_skey = 20260310 and load_seq = 0").limit(1)
    resent = first.selectExpr(*[{"date_skey": "20260330 as date_skey", "land_id": "land_id + 1000000000 as land_id",
                                 "load_seq": "1 as load_seq"}.get(c, c) for c in lines.columns])
    lines.where("date_skey < 20260329").unionByName(resent).write.parquet(f"{tmp_dir}/ticket_lines.parquet")
    read_table(spark, f"{data_root}/sf0.001", "legacy_sales").where("date_skey < 20260329").write.parquet(f"{tmp_dir}/legacy_sales.parquet")
    listed = {r.date_skey for r in jobs.available_days(spark, tmp_dir).collect()}
    assert listed == {r.date_skey for r in jobs.reconcile_items(spark, tmp_dir).select("date_skey").distinct().collect()}
    assert max(listed) == 20260328 and jobs.day_item_counts(spark, tmp_dir).first().total_items > 0
