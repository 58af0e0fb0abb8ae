"""Enrichment edge cases on small made-up rows."""

from __future__ import annotations

import datetime
from decimal import Decimal

from tallyhall.operators import enrich
from tallyhall.operators.dimensions import duplicate_lookup_keys

LINE = "land_id long, date_skey int, trans_ts timestamp_ntz"


def _ts(h, m):
    return datetime.datetime(2026, 3, 2, h, m, 30)


def test_band_lookups_keep_unmatched_and_multiply_overlaps(spark):
    lines = spark.createDataFrame([(1, 20260302, _ts(0, 5)), (2, 20260302, _ts(23, 30)), (3, 20260302, _ts(10, 0))],
                                  LINE)
    # Monday bands: an overlap at 09:00-11:00, nothing after 23:00, and an empty band that covers no minute.
    bands = spark.createDataFrame(
        [(1, 1, 0, 660, 1, "a"), (2, 1, 540, 1380, 2, "b"), (3, 1, 700, 700, 3, "empty")],
        "day_part_id int, iso_weekday int, from_minute int, to_minute int, day_part_no int, day_part_name string")
    got = sorted((r.land_id, r.minute, r.day_part_no) for r in enrich.day_part_lookup(lines, bands).collect())
    assert got == [(1, 5, 1), (2, 1410, None), (3, 600, 1), (3, 600, 2)]
    hours = spark.createDataFrame([(7, 0, 60, "00")], "hour_range_skey int, from_minute int, to_minute int, "
                                                      "range_label string")
    got = sorted((r.land_id, r.hour_range_skey) for r in enrich.hour_range_lookup(lines, hours).collect())
    assert got == [(1, 7), (2, None), (3, None)]


def test_money_rounds_halves_away_from_zero_and_null_rate(spark):
    rows = [(1, Decimal("0.25"), Decimal("-0.25"), Decimal("0.00"), Decimal("0.500000")),
            (2, Decimal("10.00"), None, Decimal("4.00"), None)]
    df = spark.createDataFrame(rows, "land_id long, orig_sales_amt decimal(18,2), disc_amt decimal(18,2), "
                                     "cost_amt decimal(18,2), rate_to_base decimal(18,6)")
    out = {r.land_id: r for r in enrich.derive_money_measures(df).collect()}
    assert (out[1].sales_base, out[1].disc_base, out[1].net_sales_base) == (Decimal("0.13"), Decimal("-0.13"),
                                                                            Decimal("0.26"))
    assert out[2].sales_base is None and out[2].disc_base is None and out[2].gross_profit_base is None


def test_channel_mapping_passes_unmatched_codes(spark):
    lines = spark.createDataFrame([(1, "DI"), (2, "ta"), (3, None)], "land_id long, org_sales_channel_code string")
    channels = spark.createDataFrame([("DI", "DINE", "Dine in", None, None, None)],
                                     "org_sales_channel_code string, sales_channel_code string, "
                                     "sales_channel_desc string, sales_method_group string, "
                                     "sales_method_sub_group string, sales_method_type string")
    got = sorted(tuple(r) for r in enrich.map_codes(lines, channels).collect())
    assert got == [(1, "DI", "DINE", "Dine in", True), (2, "ta", "ta", None, False), (3, None, None, None, False)]


def test_duplicate_lookup_keys_ignore_null_parts(spark):
    loc = spark.createDataFrame([("S1",), ("S1",), (None,), (None,), ("S2",)], "loc_code string")
    ch = spark.createDataFrame([("DI",)], "org_sales_channel_code string")
    hist = spark.createDataFrame([("B", "I1", "Y"), ("B", "I1", "Y"), ("B", "I1", "N")],
                                 "brand string, pos_fcode string, current_flag string")
    master = spark.createDataFrame([("B", "I1")], "brand string, pos_fcode string")
    rates = spark.createDataFrame([("HKD", datetime.date(2026, 3, 1))] * 2, "currency_code string, rate_date date")
    parts = spark.createDataFrame([(1, 0), (1, 0), (2, 0)], "iso_weekday int, from_minute int")
    got = sorted(tuple(r) for r in duplicate_lookup_keys(loc, ch, hist, master, rates, parts).collect())
    assert got == [("currency_rates", "HKD|2026-03-01", 2), ("day_parts", "1|0", 2), ("item_history", "B|I1", 2),
                   ("locations", "S1", 2)]
