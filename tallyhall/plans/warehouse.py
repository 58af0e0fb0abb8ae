"""Tables that the sales lines feed: missing days of the legacy warehouse, and the daily units sold.

Both choose each line's surviving version within its day, leave out brand-days with malformed quantities, and are stored as
Parquet with :mod:`tallyhall.sources.published`, so a day is never seen half loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.functions.dates import day_of_key
from tallyhall.functions.quantity import exact_sum, is_bad_qty, qty_value
from tallyhall.operators.duplicates import LINE_KEY, VERSION_ORDER
from tallyhall.operators.enrich import apply_channel_mapping, attach_channel, base_amounts
from tallyhall.operators.lookup import bounded_broadcast
from tallyhall.operators.reconcile import DAY, failed_day_list, net_amount, on_days, without_days
from tallyhall.session import materialize
from tallyhall.sources.published import read_days, store_days
from tallyhall.sources.schemas import LEGACY_SALES

UNITS_SOLD = T.StructType([T.StructField(n, t) for n, t in (
    ("brand", T.StringType()), ("date_skey", T.IntegerType()), ("loc_code", T.StringType()),
    ("sales_channel_code", T.StringType()), ("detail_item_code", T.StringType()), ("units_sold", T.DoubleType()),
    ("net_sales_base", T.DecimalType(38, 2)), ("unpriced_lines", T.LongType()))])


def surviving_lines_by_day(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The first version of each line within its brand and day, with the given columns; one aggregate, combined before the
    shuffle."""
    first = F.min_by(F.struct(*columns), F.struct(*VERSION_ORDER)).alias("line")
    return lines.groupBy(*DAY, *LINE_KEY).agg(first).select(*DAY, *LINE_KEY, "line.*")


def missing_days(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Brand-days with ticket lines but no warehouse row, and their number of lines with a malformed quantity."""
    per_day = lines.groupBy(*DAY).agg(F.count_if(is_bad_qty(F.col("qty"))).alias("bad_rows"))
    return per_day.join(warehouse.select(*DAY).distinct(), DAY, "left_anti")


def backfill_missing_days(spark: SparkSession, lines: DataFrame, path: str, left_out_path: str) -> DataFrame:
    """Load the days that the warehouse table at ``path`` lacks entirely from the raw ticket lines; returns the new rows.

    Missing days with a malformed quantity are not loaded but written to ``left_out_path`` with their number of bad lines.
    Stored rows stay as they are, new ones get keys beyond the largest stored one, and a second run adds nothing.
    """
    stored = read_days(spark, path, LEGACY_SALES)
    found = missing_days(lines, stored).collect()  # bounded by brands and days
    left_out = [tuple(r) for r in found if r.bad_rows]
    spark.createDataFrame(left_out, "brand string, date_skey int, bad_rows long").write.mode("overwrite").parquet(left_out_path)
    wanted = [(r.brand, r.date_skey) for r in found if not r.bad_rows]
    if not wanted:
        return spark.createDataFrame([], LEGACY_SALES)
    last_key = stored.agg(F.max("sales_item_skey")).first()[0] or 0
    survivors = surviving_lines_by_day(
        on_days(lines, wanted), ["loc_code", "detail_item_code", "qty", "orig_sales_amt", "disc_amt"])
    derived = {
        "sales_item_skey": F.monotonically_increasing_id() + F.lit(last_key + 1),
        "qty": qty_value(F.col("qty")),
        "net_sales_amt": net_amount(F.col("orig_sales_amt"), F.col("disc_amt")).cast("decimal(18,2)"),
        "etl_batch_ts": F.localtimestamp(),
    }
    # Written once first, so that the keys returned are the keys stored.
    new = materialize(survivors.select(*[derived.get(c, F.col(c)).alias(c) for c in LEGACY_SALES.names]), "backfill")
    store_days(spark, [(new, path)])
    return new


def units_sold(
    lines: DataFrame, locations: DataFrame, sales_channels: DataFrame, currency_rates: DataFrame,
    failed: list[tuple[str, int]],
) -> DataFrame:
    """Quantity and net sales per brand, day, store, conformed sales channel and item.

    Days in ``failed`` are left out. ``net_sales_base`` is in the base currency at the business day's rate; lines without an
    amount or a rate are left out of it and counted in ``unpriced_lines``.
    """
    survivors = surviving_lines_by_day(without_days(lines, failed), [
        "loc_code", "org_sales_channel_code", "detail_item_code", "qty", "orig_sales_amt", "disc_amt"])
    stores = bounded_broadcast(locations.select("loc_code", "currency_code"))
    rates = bounded_broadcast(currency_rates.select("currency_code", F.col("rate_date").alias("day"), "rate_to_base").distinct())
    priced = survivors.withColumn("day", day_of_key(F.col("date_skey"))).join(stores, "loc_code", "left").join(
        rates, ["currency_code", "day"], "left").withColumn("net", base_amounts(F.col("rate_to_base"))[2])
    return apply_channel_mapping(attach_channel(priced, sales_channels)).groupBy(
        *DAY, "loc_code", "sales_channel_code", "detail_item_code").agg(
        F.coalesce(exact_sum(qty_value(F.col("qty"))), F.lit(0.0)).alias("units_sold"),
        F.sum("net").cast("decimal(38,2)").alias("net_sales_base"), F.count_if(F.col("net").isNull()).alias("unpriced_lines"))


def store_units_sold(
    spark: SparkSession, lines: DataFrame, locations: DataFrame, sales_channels: DataFrame, currency_rates: DataFrame, path: str
) -> DataFrame:
    """Write :func:`units_sold` of the given lines and return the stored table.

    Days that ``lines`` holds are replaced, days that now fail are emptied, and all others stay.
    """
    failed = failed_day_list(lines)
    sold = materialize(units_sold(lines, locations, sales_channels, currency_rates, failed), "units-sold")
    store_days(spark, [(sold, path)], replaced=failed)
    return read_days(spark, path, UNITS_SOLD)
