"""Streams over ticket lines split into arrival files, with restarts and re-deliveries, equal the batch results."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhall.operators.duplicates import drop_repeats, surviving_lines
from tallyhall.operators.enrich import online_order_current
from tallyhall.sources.tables import read_table
from tallyhall.streaming import lines as st
from tallyhall.streaming.lines import item_totals_of_survivors


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, staging, parts, order):
    """Write ``df`` as ``parts`` single files, each one slice of the given order; returns their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    files = []
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{staging}/{p:03d}")
        files.append(glob.glob(f"{staging}/{p:03d}/*.parquet")[0])
    return files


def _arrive(files, folder, suffix=""):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, f"{folder}/{f.split('/')[-2]}{suffix}.parquet")


def test_dedup_and_totals_with_restart_equal_batch(spark, data_root, tmp_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "ticket_lines")
    # Newest first, so better versions (lower load sequence) often arrive after the version they replace.
    files = _split(lines, f"{tmp_dir}/staging", 4, [F.col("loaded_at").desc(), F.col("land_id").desc()])
    src, log, totals, progress = (f"{tmp_dir}/{n}" for n in ("incoming", "log", "totals", "progress"))
    _arrive(files[:2], src)
    st.stream_item_totals(spark, st.read_line_stream(spark, src, files_per_batch=1), log, totals, progress)
    _arrive(files[2:], src)
    _arrive(files[:1], src, suffix="-again")  # a re-delivered file: same landing rows again
    for _ in range(2):  # the second restart finds nothing new
        st.stream_item_totals(spark, st.read_line_stream(spark, src, files_per_batch=1), log, totals, progress)
    all_rows = lines.unionByName(spark.read.schema(lines.schema).parquet(files[0]))
    assert _rows(st.read_survivors(spark, log)) == _rows(drop_repeats(all_rows))
    expected = item_totals_of_survivors(surviving_lines(all_rows, ["brand", "date_skey", "detail_item_code", "qty"]))
    assert _rows(st.read_item_totals(spark, totals)) == _rows(expected)


def test_ingest_and_late_streams_keep_each_landing_row_once(spark, data_root, tmp_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "ticket_lines")
    files = _split(lines, f"{tmp_dir}/staging", 3, ["loaded_at", "land_id"])
    src = f"{tmp_dir}/incoming"
    table, progress = f"{tmp_dir}/table", f"{tmp_dir}/progress"
    late, late_progress = f"{tmp_dir}/late", f"{tmp_dir}/late_progress"
    _arrive(files[:2], src)
    st.stream_ingest_lines(spark, st.read_line_stream(spark, src, files_per_batch=1), table, progress)
    st.stream_late_lines(spark, st.read_line_stream(spark, src, files_per_batch=1), late, late_progress)
    _arrive(files[2:], src)
    _arrive(files[1:2], src, suffix="-again")
    st.stream_ingest_lines(spark, st.read_line_stream(spark, src, files_per_batch=1), table, progress)
    st.stream_late_lines(spark, st.read_line_stream(spark, src, files_per_batch=1), late, late_progress)
    landed = st.read_landed_lines(spark, table)
    assert landed.count() == lines.select("land_id").distinct().count()
    assert _rows(landed) == _rows(lines.distinct())
    assert _rows(st.read_late_lines(spark, late)) == _rows(st.late_rows(lines))


def test_order_state_ignores_older_events_arriving_later(spark, data_root, tmp_dir):
    orders = read_table(spark, f"{data_root}/sf0.001", "online_orders")
    files = _split(orders, f"{tmp_dir}/staging", 3, [F.col("updated_at").desc(), "olo_order_id"])
    src, log, progress = f"{tmp_dir}/incoming", f"{tmp_dir}/log", f"{tmp_dir}/progress"
    _arrive(files, src)
    st.stream_online_order_state(spark, st.read_order_stream(spark, src, files_per_batch=1), log, progress)
    assert _rows(st.read_order_state(spark, log)) == _rows(online_order_current(orders))
