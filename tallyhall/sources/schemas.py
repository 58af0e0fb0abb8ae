"""Declared schemas for every table the jobs read or store.

Inputs are always read with these schemas, never inferred, so a drifting source fails loudly instead of silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

TICKET_LINES = _schema(
    ("land_id", L), ("brand", S), ("loc_code", S), ("date_skey", I), ("ticket_id", L), ("ticket_no", S),
    ("ticket_seq", I), ("ticket_sub_seq", I), ("main_item_code", S), ("detail_item_code", S),
    ("org_sales_channel_code", S), ("trans_ts", TS), ("qty", S), ("orig_sales_amt", MONEY), ("disc_amt", MONEY),
    ("cost_amt", MONEY), ("terminal_no", I), ("pos_txn_guid", S), ("oprice", MONEY), ("points", I),
    ("cashier_id", S), ("member_no", S), ("order_ref", L), ("is_advance_order", S), ("remark", S),
    ("load_seq", I), ("loaded_at", TS),
)

LEGACY_SALES = _schema(
    ("sales_item_skey", L), ("brand", S), ("date_skey", I), ("loc_code", S), ("ticket_id", L), ("ticket_seq", I),
    ("ticket_sub_seq", I), ("detail_item_code", S), ("qty", D), ("net_sales_amt", MONEY), ("etl_batch_ts", TS),
)

ONLINE_ORDERS = _schema(
    ("olo_order_id", L), ("brand", S), ("loc_code", S), ("ticket_id", L), ("order_mode", S), ("platform", S),
    ("order_status", S), ("updated_at", TS), ("deliver_long", D), ("deliver_lat", D),
    ("deliver_fee", T.DecimalType(10, 2)), ("customer_note", S),
)

LOCATIONS = _schema(
    ("loc_code", S), ("loc_skey", L), ("brand", S), ("store_name", S), ("store_chi_name", S), ("district", S),
    ("currency_code", S), ("opened_on", DATE), ("closed_on", DATE), ("is_24h", BOOL),
)

SALES_CHANNELS = _schema(
    ("org_sales_channel_code", S), ("sales_channel_code", S), ("sales_channel_desc", S), ("sales_method_group", S),
    ("sales_method_sub_group", S), ("sales_method_type", S),
)

CURRENCY_RATES = _schema(("currency_code", S), ("rate_date", DATE), ("rate_to_base", RATE))

DAY_PARTS = _schema(
    ("day_part_id", I), ("iso_weekday", I), ("from_minute", I), ("to_minute", I), ("day_part_no", I),
    ("day_part_name", S),
)

HOUR_RANGES = _schema(("hour_range_skey", I), ("from_minute", I), ("to_minute", I), ("range_label", S))

ITEM_HISTORY = _schema(
    ("scd_item_skey", L), ("pos_fcode", S), ("brand", S), ("pos_item_desc", S), ("current_flag", S),
    ("valid_from", DATE), ("valid_to", DATE),
)

ITEM_HISTORY_PRIMARY = _schema(("scd_item_skey", L), ("pos_fcode", S), ("brand", S), ("pos_item_desc", S))

ITEM_MASTER = _schema(
    ("item_skey", L), ("pos_fcode", S), ("brand", S), ("code_food_mlist", S), ("erp_item_code", S),
    ("pos_item_desc", S), ("pos_item_chi_desc", S), ("food_type", S), ("non_food_type", S),
)

ITEM_MASTER_PRIMARY = ITEM_MASTER

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "ticket_lines": TICKET_LINES,
    "legacy_sales": LEGACY_SALES,
    "online_orders": ONLINE_ORDERS,
    "locations": LOCATIONS,
    "sales_channels": SALES_CHANNELS,
    "currency_rates": CURRENCY_RATES,
    "day_parts": DAY_PARTS,
    "hour_ranges": HOUR_RANGES,
    "item_history": ITEM_HISTORY,
    "item_history_primary": ITEM_HISTORY_PRIMARY,
    "item_master": ITEM_MASTER,
    "item_master_primary": ITEM_MASTER_PRIMARY,
}

# Columns of the current-snapshot and item-master copies compared by the source check.
ITEM_HISTORY_SNAPSHOT_COLUMNS = ["scd_item_skey", "pos_fcode", "brand", "pos_item_desc"]
ITEM_MASTER_COLUMNS = [f.name for f in ITEM_MASTER.fields]

# Stored item diff table: one row per brand, day, item code and presence.
ITEM_DIFF = _schema(
    ("brand", S), ("date_skey", I), ("detail_item_code", S), ("presence", S), ("legacy_qty", D), ("new_qty", D),
    ("diff", D),
)

# Per-stage row counts of the daily job, in stage order.
STAGE_COUNT_COLUMNS = [
    "raw_rows", "day_part_rows", "keyed_rows", "measured_rows", "enriched_rows", "priced_rows", "mapped_rows",
    "unique_rows", "duplicate_rows", "ratio_rows", "sequenced_rows", "flagged_rows", "merged_rows", "deduped_rows",
    "final_rows",
]

# Stored daily summary: one row per brand and validated day.
DAILY_SUMMARY = _schema(
    ("brand", S), ("date_skey", I), *[(c, L) for c in STAGE_COUNT_COLUMNS],
    ("legacy_total_items", L), ("new_total_items", L), ("diff_item_count", L), ("diff_percent", D),
)

# A summary file lacking any of these cannot be reported on; checked in this order.
REQUIRED_SUMMARY_COLUMNS = ["legacy_total_items", "new_total_items", "diff_item_count", "diff_percent"]

# Stored outcome of each requested day of a run: 'ok', 'empty' (no ticket lines) or 'failed' (malformed quantities).
RUN_STATUS = _schema(("brand", S), ("date_skey", I), ("status", S), ("raw_rows", L), ("bad_rows", L))
