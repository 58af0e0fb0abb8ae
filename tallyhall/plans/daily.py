"""The daily validation job: build the day's sales lines, reconcile them with the legacy warehouse, store the results.

For one brand and a range of business days (one day is a range of one), as one set-based plan keyed by ``date_skey``:

1. Check the item dimensions once per run (row counts of the primary and legacy copies; the legacy copy wins when they
   differ) and measure every lookup, in one small job.
2. Find each day's run status with a per-day aggregate of the raw lines: a day with malformed quantity text fails and
   is left out of the reconciliation and the summary, on both sides.
3. Run the twelve transform stages on the raw ticket lines: day part, line keys, measures, the lookup star, money,
   channel mapping, the duplicate path (split, ratios, sequence, flag, merge), then drop repeats and attach the hour
   range. Exact re-deliveries are collapsed into weighted rows first, so nothing downstream shuffles copies.
4. Count rows per stage and day, from the same single aggregate that produces the new side's item totals.
5. Reconcile quantity per item with the legacy warehouse.
6. Write every item diff row, matches included, then one summary row per day that did not fail, then the run status
   of every requested day.

Only aggregated data (days x items) is ever materialized; the fact itself flows through one scan, one shuffle to
collapse copies, one window shuffle on the line key and one partially-aggregated shuffle, plus a three-column scan
for the run status.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.functions.dates import date_spine
from tallyhall.functions.quantity import exact_sum, is_bad_qty
from tallyhall.functions.status import diff_percent
from tallyhall.operators.conform import SALES_FACT_SCHEMA, conformed_columns
from tallyhall.operators.dimensions import CheckedItems, checked_item_tables, item_copies
from tallyhall.operators.duplicates import (
    COPIES,
    FIRST_SEQ,
    GROUP_ROWS,
    LINE_KEY,
    VERSION_ORDER,
    annotate_duplicates,
    collapse_copies,
    finish_branches,
)
from tallyhall.operators.enrich import (
    DAY_PART_ORD,
    HOUR_RANGE_ORD,
    ORDER_LOOKUP_COLUMNS,
    STAR_ORDS,
    apply_channel_mapping,
    attach_day_part,
    attach_hour_range,
    derive_line_keys,
    derive_line_measures,
    derive_money_measures,
    online_order_current,
    star_enrich,
)
from tallyhall.operators.lookup import DEFAULT_BROADCAST_ROWS, before_join, bounded_rows
from tallyhall.operators.quality import day_run_status
from tallyhall.operators.reconcile import (
    DAY,
    ITEM,
    compare_totals,
    failed_day_list,
    item_counts_per_day,
    legacy_item_totals,
    without_days,
)
from tallyhall.operators.version_ranges import find_ranges
from tallyhall.plans import reports
from tallyhall.session import checkpoint_dir, materialize
from tallyhall.sources.schemas import DAILY_SUMMARY, ITEM_DIFF, RUN_STATUS, STAGE_COUNT_COLUMNS
from tallyhall.sources.published import stored_days
from tallyhall.sources.tables import Lookups, brand_days, read_lookups, read_table
from tallyhall.sources.tracking import APPEND, REPLACE, read_item_diff, read_summary, store_tracking_run


@dataclass(frozen=True)
class RunLookups:
    """Lookups prepared once per run: the checked item copies and the current online orders."""

    brand: str
    items: CheckedItems
    locations: DataFrame
    sales_channels: DataFrame
    currency_rates: DataFrame
    day_parts: DataFrame
    hour_ranges: DataFrame
    orders_current: DataFrame
    sizes: dict[str, int]


def prepare_run(lookups: Lookups, brand: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> RunLookups:
    """Check the item dimensions for the brand and measure every lookup, all in one Spark job.

    The four item copies are counted exactly (the source check compares their counts); the other lookups are counted
    up to the broadcast bound, which decides how each is joined. The order feed is reduced to current rows.
    """
    copies = item_copies(brand, lookups.item_history, lookups.item_history_primary, lookups.item_master,
                         lookups.item_master_primary)
    orders = online_order_current(lookups.online_orders.select(*ORDER_LOOKUP_COLUMNS))
    # The raw feed's row count bounds the current orders, so the reduction is never run just to be measured.
    capped = {
        "locations": lookups.locations, "sales_channels": lookups.sales_channels,
        "currency_rates": lookups.currency_rates, "day_parts": lookups.day_parts,
        "hour_ranges": lookups.hour_ranges, "orders": lookups.online_orders,
    }
    sizes = {**bounded_rows(copies, None), **bounded_rows(capped, max_broadcast_rows)}
    items = checked_item_tables(brand, lookups.item_history, lookups.item_history_primary, lookups.item_master,
                                lookups.item_master_primary, counts=sizes)
    sizes["item_history"] = sizes["history_primary" if items.history_source == "primary" else "history_legacy"]
    sizes["item_master"] = sizes["master_primary" if items.master_source == "primary" else "master_legacy"]
    return RunLookups(
        brand=brand,
        items=items,
        locations=lookups.locations,
        sales_channels=lookups.sales_channels,
        currency_rates=lookups.currency_rates,
        day_parts=lookups.day_parts,
        hour_ranges=lookups.hour_ranges,
        orders_current=orders,
        sizes=sizes,
    )


# Raw columns the stages read; the count-only path needs no others.
STAGE_INPUT_COLUMNS = [
    "land_id", "brand", "loc_code", "date_skey", "ticket_id", "ticket_seq", "ticket_sub_seq", "main_item_code",
    "detail_item_code", "org_sales_channel_code", "trans_ts", "qty", "orig_sales_amt", "disc_amt", "cost_amt",
    "order_ref", "load_seq",
]


def sales_line_stages(lines: DataFrame, run: RunLookups, columns: list[str] | None = None) -> DataFrame:
    """All twelve stages on weighted rows (``copies``), before the repeats are dropped.

    Every row keeps ``first_seq`` (its first copy's number in its line-key group; the surviving version has 1),
    ``group_rows``, ``is_duplicate``, the ratios, and one ordinal per join for stage counting. ``columns`` selects the
    raw columns carried along (default: those the stages read).
    """
    cols = list(dict.fromkeys([*STAGE_INPUT_COLUMNS, *(columns or [])]))
    weighted = collapse_copies(lines.select(*cols))
    s1 = attach_day_part(weighted, run.day_parts, run.sizes["day_parts"])
    s3 = derive_line_measures(derive_line_keys(s1))
    s4 = star_enrich(s3, run.locations, run.sales_channels, run.items.history, run.items.master,
                     run.orders_current, run.currency_rates, sizes=run.sizes)
    s6 = apply_channel_mapping(derive_money_measures(s4))
    key = [*DAY, *LINE_KEY]
    merged = finish_branches(annotate_duplicates(s6, key, tie_break=[DAY_PART_ORD, *STAR_ORDS],
                                                 ranges=find_ranges(lines, key, VERSION_ORDER)))
    return attach_hour_range(merged, run.hour_ranges, run.sizes["hour_ranges"])


def _sum_if(cond: Column, weight: Column) -> Column:
    return F.sum(F.when(cond, weight).otherwise(F.lit(0))).cast("long")


def stage_groups(staged: DataFrame) -> DataFrame:
    """Per brand, day and detail item: partial stage counts, the new side's totals and malformed-quantity rows.

    Stages that must agree are counted by what each of them wrote, so that a fault in one shows: ``ratio_rows`` and
    ``regrouped_rows`` by the group sizes at the surviving rows, ``sequenced_rows`` by the highest sequence numbers,
    ``flagged_rows`` by the flag, and ``line_keys`` at the last row of each line key.
    """
    c = F.col(COPIES)
    merged_level = before_join(HOUR_RANGE_ORD)
    day_part_level = before_join(*STAR_ORDS, HOUR_RANGE_ORD)
    raw_level = before_join(DAY_PART_ORD, *STAR_ORDS, HOUR_RANGE_ORD)
    survivor = (F.col(FIRST_SEQ) == 1) & merged_level
    last_seq = F.col(FIRST_SEQ) + c - 1
    last = (last_seq == F.col(GROUP_ROWS)) & merged_level
    return staged.groupBy(*ITEM).agg(
        _sum_if(raw_level, c).alias("raw_rows"),
        _sum_if(day_part_level, c).alias("day_part_rows"),
        _sum_if(before_join(DAY_PART_ORD, HOUR_RANGE_ORD), c).alias("star_rows"),
        _sum_if(merged_level, c).alias("mapped_rows"),
        _sum_if(merged_level & (F.col(GROUP_ROWS) == 1), c).alias("unique_rows"),
        _sum_if(merged_level & (F.col(GROUP_ROWS) > 1), c).alias("duplicate_rows"),
        _sum_if(survivor & (F.col(GROUP_ROWS) > 1), F.col(GROUP_ROWS)).alias("ratio_rows"),
        _sum_if(last & (F.col(GROUP_ROWS) > 1), last_seq).alias("sequenced_rows"),
        _sum_if(merged_level & F.col("is_duplicate"), c).alias("flagged_rows"),
        _sum_if(survivor, F.col(GROUP_ROWS)).alias("regrouped_rows"),
        _sum_if(last, F.lit(1)).alias("line_keys"),
        _sum_if(survivor, F.lit(1)).alias("final_rows"),
        F.coalesce(exact_sum(F.when(survivor, F.col("qty_value"))), F.lit(0.0)).alias("new_qty"),
        _sum_if(survivor, F.lit(1)).alias("new_rows"),
        _sum_if(raw_level & is_bad_qty(F.col("qty")), c).alias("bad_rows"),
    )


def stage_counts_per_day(groups: DataFrame, with_star_rows: bool = False) -> DataFrame:
    """Row counts of the job's input and of every stage output, per brand and day.

    With ``with_star_rows``, also ``star_rows``: the rows the lookup star alone yields for the day's lines.
    """
    per_day = groups.groupBy(*DAY).agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("raw_rows", "day_part_rows", "star_rows", "mapped_rows", "unique_rows", "duplicate_rows", "ratio_rows",
           "sequenced_rows", "flagged_rows", "regrouped_rows", "line_keys", "final_rows")]
    )
    same_as = {
        "keyed_rows": "day_part_rows", "measured_rows": "day_part_rows", "enriched_rows": "mapped_rows",
        "priced_rows": "mapped_rows", "merged_rows": "regrouped_rows", "deduped_rows": "line_keys",
    }
    extra = ["star_rows"] if with_star_rows else []
    return per_day.select(*DAY, *[F.col(same_as.get(c, c)).alias(c) for c in STAGE_COUNT_COLUMNS], *extra)


def stage_counts_per_store(staged: DataFrame) -> DataFrame:
    """Row counts of the job's input and of every stage output, per brand, day and store of the ticket line.

    Versions of a line may come from different stores; each is counted at its own, and the line that stays at its own."""
    c, merged = F.col(COPIES), before_join(HOUR_RANGE_ORD)
    counts = staged.groupBy(*DAY, "loc_code").agg(
        _sum_if(before_join(DAY_PART_ORD, *STAR_ORDS, HOUR_RANGE_ORD), c).alias("raw_rows"),
        _sum_if(before_join(*STAR_ORDS, HOUR_RANGE_ORD), c).alias("day_part_rows"),
        _sum_if(merged, c).alias("mapped_rows"),
        _sum_if(merged & (F.col(GROUP_ROWS) == 1), c).alias("unique_rows"),
        _sum_if(merged & (F.col(GROUP_ROWS) > 1), c).alias("duplicate_rows"),
        _sum_if(merged & (F.col(FIRST_SEQ) == 1), F.lit(1)).alias("final_rows"),
    )
    same_as = {
        "keyed_rows": "day_part_rows", "measured_rows": "day_part_rows", "enriched_rows": "mapped_rows",
        "priced_rows": "mapped_rows", "merged_rows": "mapped_rows", "ratio_rows": "duplicate_rows",
        "sequenced_rows": "duplicate_rows", "flagged_rows": "duplicate_rows", "deduped_rows": "final_rows",
    }
    return counts.select(*DAY, "loc_code", *[F.col(same_as.get(c, c)).alias(c) for c in STAGE_COUNT_COLUMNS])


def line_details(lines: DataFrame) -> DataFrame:
    """The raw columns that no stage reads, long remarks among them, once for every landing id."""
    return lines.select(
        "land_id", "ticket_no", "oprice", "points", "cashier_id", "member_no", "is_advance_order", "remark",
    ).dropDuplicates(["land_id"])


def build_sales_fact(lines: DataFrame, run: RunLookups) -> DataFrame:
    """The conformed 134-column sales fact: one row per surviving line (times any hour-range matches).

    Survivors are chosen on the columns that the stages read; the others are fetched afterwards by landing id.
    """
    survivors = sales_line_stages(lines, run).where(F.col(FIRST_SEQ) == 1)
    final = survivors.join(line_details(lines), "land_id", "left")
    same = F.coalesce(F.col("main_item_code") == F.col("detail_item_code"), F.lit(False))
    zero = F.lit(0).cast("decimal(18,2)")

    def main_part(c: str) -> Column:
        return F.when(same, F.col(c)).otherwise(zero)

    def detail_part(c: str) -> Column:
        return F.when(same, zero).otherwise(F.col(c))

    derived = {
        "scd_item_skey": F.col("detail_scd_item_skey"),
        "olo_order_mode_desc": F.col("order_mode"),
        "long": F.col("deliver_long"),
        "lag": F.col("deliver_lat"),
        "food_type": F.col("detail_food_type"),
        "org_detail_item_code": F.col("detail_item_code"),
        "orig_sales_amt_hkd": F.col("sales_base"),
        "disc_amt_hkd": F.col("disc_base"),
        "cost_hkd": F.col("cost_base"),
        "net_sales_amt_hkd": F.col("net_sales_base"),
        "gross_profit_amt_hkd": F.col("gross_profit_base"),
        "main_item_sales_amt_hkd": main_part("sales_base"),
        "main_item_cost_hkd": main_part("cost_base"),
        "main_item_disc_amt_hkd": main_part("disc_base"),
        "main_item_net_sales_amt_hkd": main_part("net_sales_base"),
        "main_item_gross_profit_amt_hkd": main_part("gross_profit_base"),
        "detail_item_orig_sales_amt": detail_part("orig_sales_amt"),
        "detail_item_sales_amt": detail_part("sales_base"),
        "detail_item_net_sales_amt_hkd": detail_part("net_sales_base"),
        "detail_item_gross_profit_amt_hkd": detail_part("gross_profit_base"),
        "trans_date": F.to_date(F.col("trans_ts")),
        "trans_time": F.col("trans_ts"),
        "cashr": F.col("cashier_id"),
        "member_vip_no": F.col("member_no"),
        "cti_points": F.col("points"),
        "cti_oprice": F.col("oprice"),
        "item_non_food_type": F.col("detail_non_food_type"),
        "is_sales": F.lit(True),
        "qty": F.col("qty_value"),
    }
    available = {**derived, **{c: F.col(c) for c in final.columns if c.lower() not in derived}}
    return final.select(*conformed_columns(available, SALES_FACT_SCHEMA))


@dataclass(frozen=True)
class RangePlan:
    """Lazy results of a range run: per-item groups, item diff rows and summary rows."""

    groups: DataFrame
    diff: DataFrame
    summary: DataFrame


def summary_rows(
    spark: SparkSession,
    brand: str,
    days: DataFrame,
    groups: DataFrame,
    diff: DataFrame,
    failed: list[tuple[str, int]],
) -> DataFrame:
    """One summary row per day of ``days`` not in ``failed``: stage counts, item counts and the mismatch percentage."""
    ok_days = without_days(days.select(F.lit(brand).alias("brand"), "date_skey"), failed)
    counts = stage_counts_per_day(groups)
    items = item_counts_per_day(diff)
    zero = F.lit(0).cast("long")
    s = ok_days.join(counts, DAY, "left").join(items, DAY, "left")
    metric_cols = [*STAGE_COUNT_COLUMNS, "legacy_total_items", "new_total_items", "diff_item_count"]
    s = s.select(*DAY, *[F.coalesce(F.col(c), zero).alias(c) for c in metric_cols])
    return s.withColumn("diff_percent", diff_percent(F.col("diff_item_count"), F.col("legacy_total_items"))).select(
        *[f.name for f in DAILY_SUMMARY.fields]
    )


def plan_range(
    spark: SparkSession,
    lines: DataFrame,
    legacy: DataFrame,
    run: RunLookups,
    first_day: int,
    last_day: int,
    days: DataFrame | None = None,
) -> RangePlan:
    """The whole range as one plan. ``lines`` and ``legacy`` are raw rows already limited to the brand and days;
    ``days`` (default every calendar day of the range) lists the days that get summary rows. Failed days are found
    first with a small aggregate and left out of both sides and of the summary. Survivors are chosen within each day, so a
    range gives what its days give one by one."""
    failed = failed_day_list(lines)
    groups = stage_groups(sales_line_stages(without_days(lines, failed), run))
    new = groups.where(F.col("new_rows") > 0).select(*ITEM, "new_qty")
    diff = compare_totals(legacy_item_totals(without_days(legacy, failed)).select(*ITEM, "legacy_qty"), new)
    spine = days if days is not None else date_spine(spark, first_day, last_day)
    return RangePlan(groups, diff, summary_rows(spark, run.brand, spine, groups, diff, failed))


@dataclass(frozen=True)
class TrackingPaths:
    """Where the stored item diff, daily summary and run status tables live: three tables in one folder."""

    item_diff: str
    daily_summary: str
    run_status: str

    @staticmethod
    def under(root: str) -> "TrackingPaths":
        r = root.rstrip("/")
        return TrackingPaths(item_diff=f"{r}/item_diff", daily_summary=f"{r}/daily_summary",
                             run_status=f"{r}/run_status")


def days_in(first_day: int, last_day: int) -> list[int]:
    """Keys of the calendar days of an inclusive range (empty when reversed): the run's parameter list."""
    d1 = datetime.datetime.strptime(str(first_day), "%Y%m%d").date()
    d2 = datetime.datetime.strptime(str(last_day), "%Y%m%d").date()
    return [int((d1 + datetime.timedelta(days=i)).strftime("%Y%m%d")) for i in range((d2 - d1).days + 1)]


def run_days(
    spark: SparkSession,
    root: str,
    brand: str,
    days: list[int],
    out: TrackingPaths,
    mode: str = APPEND,
    run: RunLookups | None = None,
    legacy_totals: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Run the job for the given days of one brand and store its outputs; returns the summary rows written.

    A per-day aggregate of the raw lines (rows and malformed rows) gives every requested day's run status; failed days
    are left out of the reconciliation and the summary. The aggregated per-item groups and the diff rows are
    written once as tables in the session's checkpoint folder, so the sinks and the returned summary read materialized
    aggregates instead of re-running the fact plan. Diff rows, summary rows and the run status of every requested day, failed
    days included, become visible in one step; a run that stops before it leaves the stored days as they were.

    ``run`` (lookups), ``legacy_totals`` (``brand``, ``date_skey``, ``detail_item_code``, ``legacy_qty``) and raw ``lines`` may
    be handed over, such as the results of warehouse queries; what is not given is read from ``root``.
    """
    checkpoint_dir(spark)
    if not days:
        return spark.createDataFrame([], DAILY_SUMMARY)
    run = run or prepare_run(read_lookups(spark, root), brand)
    first_day, last_day = min(days), max(days)
    day_filter = brand_days(brand, first_day, last_day) & F.col("date_skey").isin(days)
    lines = (read_table(spark, root, "ticket_lines") if lines is None else lines).where(day_filter)
    if legacy_totals is None:
        legacy_totals = legacy_item_totals(read_table(spark, root, "legacy_sales").where(day_filter))
    spine = spark.createDataFrame([(d,) for d in days], "date_skey int")
    # One row per requested day, so the status comes back to the driver and is written from there.
    status_rows = day_run_status(lines, spine, brand).collect()
    status = spark.createDataFrame(status_rows, RUN_STATUS)
    failed = [(brand, r.date_skey) for r in status_rows if r.status == "failed"]
    groups = materialize(stage_groups(sales_line_stages(without_days(lines, failed), run)), "stage_groups")
    new = groups.where(F.col("new_rows") > 0).select(*ITEM, "new_qty")
    old = without_days(legacy_totals.where(day_filter), failed).select(*ITEM, "legacy_qty")
    diff = materialize(compare_totals(old, new), "item_diff")
    summary = summary_rows(spark, brand, spine, groups, diff, failed)
    store_tracking_run(spark, [(diff, out.item_diff, ITEM_DIFF), (summary, out.daily_summary, DAILY_SUMMARY),
                               (status, out.run_status, RUN_STATUS)], mode, brand, days)
    return summary


def validate_range(
    spark: SparkSession, root: str, brand: str, first_day: int, last_day: int, out: TrackingPaths, mode: str = APPEND
) -> DataFrame:
    """Backfill every calendar day of an inclusive range for one brand as one job; failed days leave no rows."""
    return run_days(spark, root, brand, days_in(first_day, last_day), out, mode)


def validate_day(spark: SparkSession, root: str, brand: str, day: int, out: TrackingPaths, mode: str = APPEND) -> DataFrame:
    return validate_range(spark, root, brand, day, day, out, mode)


def finished_days(spark: SparkSession, out: TrackingPaths, brand: str, first_day: int, last_day: int) -> list[int]:
    """Days of the range that already have a stored summary row (the mark of a finished day)."""
    try:
        stored = read_summary(spark, out.daily_summary)
    except Exception as err:  # a summary table that does not exist yet means no day is finished
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise
    rows = stored.where(brand_days(brand, first_day, last_day)).select("date_skey").distinct().collect()
    return sorted(r.date_skey for r in rows)


def resume_range(
    spark: SparkSession, root: str, brand: str, first_day: int, last_day: int, out: TrackingPaths
) -> DataFrame:
    """Finish an interrupted backfill: redo every day of the range without a summary row, and return the stored summary rows of the range. A second resume changes nothing."""
    done = set(finished_days(spark, out, brand, first_day, last_day))
    todo = [d for d in days_in(first_day, last_day) if d not in done]
    if todo:
        run_days(spark, root, brand, todo, out, REPLACE)
    return read_summary(spark, out.daily_summary).where(brand_days(brand, first_day, last_day))


def replace_day_outputs(spark: SparkSession, root: str, brand: str, day: int, out: TrackingPaths) -> DataFrame:
    """Re-run one day in replace mode and return its stored diff rows: earlier rows of that day are replaced in both
    tables, other days are untouched, and a re-run without rows clears the day."""
    run_days(spark, root, brand, [day], out, REPLACE)
    return read_item_diff(spark, out.item_diff).where(brand_days(brand, day, day))


def stored_day_report(spark: SparkSession, out: TrackingPaths) -> DataFrame:
    """The validation result of every stored day, newest first, from the stored tables alone."""
    runs = stored_days(spark, out.daily_summary).where("n_rows > 0")
    return reports.stored_day_report(read_item_diff(spark, out.item_diff, with_version=True), runs)


def stored_day(spark: SparkSession, out: TrackingPaths, brand: str, day: int | None = None) -> DataFrame:
    """The item differences that a stored day's last run found, largest positive first; by default the newest day's.

    The list of published runs names day and run, so only that day's files are read.
    """
    of_brand = F.col("brand") == F.lit(brand)
    wanted = of_brand if day is None else of_brand & (F.col("date_skey") == day)
    newest = stored_days(spark, out.item_diff).where(wanted & (F.col("n_rows") > 0)).agg(F.max("date_skey")).first()[0]
    last = stored_days(spark, out.daily_summary).where(of_brand & (F.col("date_skey") == newest)).agg(F.max("version")).first()[0]
    rows = read_item_diff(spark, out.item_diff, with_version=True).where(
        of_brand & (F.col("date_skey") == newest) & (F.col("version") == last))
    return reports.day_drilldown(rows.drop("version"), newest or 0)
