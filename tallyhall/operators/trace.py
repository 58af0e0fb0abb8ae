"""From item differences to their causes: the ticket lines behind them, item codes that differ, and the money at stake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.functions.status import is_mismatch, match_status
from tallyhall.operators.duplicates import LINE_KEY, VERSION_ORDER
from tallyhall.operators.reconcile import DAY, failed_day_list, new_item_totals, without_days


def trace_mismatches(lines: DataFrame, legacy: DataFrame) -> DataFrame:
    """Ticket lines and item codes whose quantity differs between the surviving lines and the legacy warehouse.

    Days with malformed quantities are left out. ``cause`` is 'quantity' if both sides have the line under that code, 'code'
    if the other side has it under another one, else 'missing_in_legacy' or 'missing_in_new'. Differences that cancel out
    within an item are listed too. NULL codes equal each other here.
    """
    by = [*DAY, *LINE_KEY, "detail_item_code"]
    failed = failed_day_list(lines)
    nothing = F.lit(None).cast("double")
    new = without_days(new_item_totals(lines, by, skip_failed_days=False), failed).select(
        *by, nothing.alias("legacy_qty"), "new_qty")
    old = without_days(legacy, failed).select(*by, F.coalesce("qty", F.lit(0.0)).alias("legacy_qty"), nothing.alias("new_qty"))
    sides = old.unionByName(new).groupBy(*by).agg(F.sum("legacy_qty").alias("legacy_qty"), F.sum("new_qty").alias("new_qty"))
    line = Window.partitionBy(*DAY, *LINE_KEY)
    in_new, in_legacy = F.col("new_qty").isNotNull(), F.col("legacy_qty").isNotNull()
    elsewhere = F.when(in_new, F.max(in_legacy).over(line)).otherwise(F.max(in_new).over(line))
    cause = (F.when(in_new & in_legacy, "quantity").when(elsewhere, "code").when(in_new, "missing_in_legacy")
             .otherwise("missing_in_new"))
    diff = F.coalesce("new_qty", F.lit(0.0)) - F.coalesce("legacy_qty", F.lit(0.0))
    return sides.select(*by, "legacy_qty", "new_qty", diff.alias("diff"), cause.alias("cause")).where(is_mismatch(F.col("diff")))


def item_code_map(lines: DataFrame, legacy: DataFrame) -> DataFrame:
    """For each till item code, the warehouse code that most of its lines carry there, the first of equally frequent ones.

    A line is paired with the legacy rows of its brand, day and line key. ``pairs`` counts all pairs of the till code,
    ``agreeing_pairs`` those with the chosen code. Pairs are counted by both codes first, so a popular item fills no task.
    """
    key = [*DAY, *LINE_KEY]
    first = F.min_by("detail_item_code", F.struct(*VERSION_ORDER)).alias("till_code")
    new = lines.groupBy(*key).agg(first).where("till_code is not null")
    old = legacy.where("detail_item_code is not null").select(*key, F.col("detail_item_code").alias("warehouse_code"))
    counts = new.join(old, key).groupBy("brand", "till_code", "warehouse_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("brand", "till_code").agg(
        F.min_by("warehouse_code", F.struct(-F.col("n"), "warehouse_code")).alias("warehouse_code"),
        F.sum("n").alias("pairs"), F.max("n").alias("agreeing_pairs"))


def item_amount_summary(amount_diff: DataFrame, quantity_summary: DataFrame, days: DataFrame) -> DataFrame:
    """Per day of ``days``, how many items differ in net sales amount and by how much, beside those that differ in quantity.

    ``amount_at_stake`` adds up differences whatever their sign. Days without rows get zeros; ``quantity_diff_items`` is NULL
    on days that the quantity summary leaves out.
    """
    presence, diff, money = F.col("presence"), F.col("diff_amt"), "decimal(38,2)"
    per_day = amount_diff.groupBy(*DAY).agg(
        F.count_if(presence != "new_only").alias("legacy_total_items"),
        F.count_if(presence != "legacy_only").alias("new_total_items"),
        F.count_if(diff != 0).alias("amount_diff_items"),
        F.sum(F.abs(diff)).cast(money).alias("amount_at_stake"), F.sum(diff).cast(money).alias("net_diff_amt"))
    filled = days.join(per_day, DAY, "left").na.fill(0, ["legacy_total_items", "new_total_items", "amount_diff_items"])
    quantities = quantity_summary.select(*DAY, F.col("diff_item_count").alias("quantity_diff_items"))
    return filled.join(quantities, DAY, "left").select(
        *DAY, "legacy_total_items", "new_total_items", "amount_diff_items",
        *[F.coalesce(c, F.lit(0).cast(money)).alias(c) for c in ("amount_at_stake", "net_diff_amt")],
        match_status(F.col("amount_diff_items") > 0).alias("amount_status"), "quantity_diff_items")
