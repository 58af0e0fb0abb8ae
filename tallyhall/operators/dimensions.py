"""Item dimensions: the legacy copies, the row-count source check, and checks a count cannot make.

The daily job reads the new pipeline's own ("primary") copy of the item history and the item master, and the legacy
warehouse's copy. When the two copies of a table hold different numbers of rows for the brand, the legacy copy is used;
contents are never compared. Both the main-item and the detail-item lookups use the one chosen copy. The check runs once
per run, not once per day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.dates import iso_text
from tallyhall.functions.status import joined_key_text
from tallyhall.operators.lookup import bounded_rows
from tallyhall.sources.schemas import ITEM_HISTORY_SNAPSHOT_COLUMNS, ITEM_MASTER_COLUMNS


def current_dim_snapshot(item_history: DataFrame, brand: str) -> DataFrame:
    """Current rows of the legacy item history for one brand; brand and flag compared exactly, pushed to the scan."""
    return item_history.where((F.col("brand") == F.lit(brand)) & (F.col("current_flag") == F.lit("Y"))).select(
        *ITEM_HISTORY_SNAPSHOT_COLUMNS
    )


def brand_item_master(item_master: DataFrame, brand: str) -> DataFrame:
    """Legacy item master rows of one brand, nine columns, brand compared exactly at the scan."""
    return item_master.where(F.col("brand") == F.lit(brand)).select(*ITEM_MASTER_COLUMNS)


def primary_for_brand(primary: DataFrame, brand: str, columns: list[str]) -> DataFrame:
    return primary.where(F.col("brand") == F.lit(brand)).select(*columns)


def _side_counts(table_name: str, brand: str, primary: DataFrame, legacy: DataFrame) -> DataFrame:
    p = primary.select(F.lit(1).alias("_p"), F.lit(0).alias("_l"))
    lg = legacy.select(F.lit(0).alias("_p"), F.lit(1).alias("_l"))
    return p.unionByName(lg).agg(
        F.lit(table_name).alias("table_name"),
        F.lit(brand).alias("brand"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("primary_rows"),
        F.coalesce(F.sum("_l"), F.lit(0)).cast("long").alias("legacy_rows"),
    )


def row_count_check(
    brand: str,
    history_primary: DataFrame,
    history_legacy: DataFrame,
    master_primary: DataFrame,
    master_legacy: DataFrame,
) -> DataFrame:
    """Two rows, one per item table: both row counts, whether they match, and the copy the day job will use.

    Inputs are the copies already restricted to the brand (and, for the legacy history, to current rows).
    """
    out = _side_counts("item_history", brand, history_primary, history_legacy).unionByName(
        _side_counts("item_master", brand, master_primary, master_legacy)
    )
    match = F.col("primary_rows") == F.col("legacy_rows")
    return out.withColumn("counts_match", match).withColumn(
        "chosen_source", F.when(match, "primary").otherwise("legacy")
    )


def choose_copy(primary: DataFrame, legacy: DataFrame, primary_rows: int, legacy_rows: int) -> tuple[DataFrame, str]:
    """The legacy copy when the row counts differ, else the primary copy, and the name of the chosen source."""
    if primary_rows != legacy_rows:
        return legacy, "legacy"
    return primary, "primary"


def source_fallback(primary: DataFrame, legacy: DataFrame) -> tuple[DataFrame, str]:
    """The legacy copy when the row counts differ, else the primary copy, and the name of the chosen source.

    Both counts come from one job and only they reach the driver; the chosen copy is returned as a plain scan so
    later joins can broadcast it.
    """
    n = bounded_rows({"primary": primary, "legacy": legacy}, None)
    return choose_copy(primary, legacy, n["primary"], n["legacy"])


@dataclass(frozen=True)
class CheckedItems:
    """Item lookups after the source check: one chosen copy of each table, used for main and detail items alike."""

    history: DataFrame
    history_source: str
    master: DataFrame
    master_source: str


def item_copies(
    brand: str,
    item_history: DataFrame,
    item_history_primary: DataFrame,
    item_master: DataFrame,
    item_master_primary: DataFrame,
) -> dict[str, DataFrame]:
    """The four copies the source check compares, restricted to the brand (legacy history to current rows)."""
    return {
        "history_primary": primary_for_brand(item_history_primary, brand, ITEM_HISTORY_SNAPSHOT_COLUMNS),
        "history_legacy": current_dim_snapshot(item_history, brand),
        "master_primary": primary_for_brand(item_master_primary, brand, ITEM_MASTER_COLUMNS),
        "master_legacy": brand_item_master(item_master, brand),
    }


def checked_item_tables(
    brand: str,
    item_history: DataFrame,
    item_history_primary: DataFrame,
    item_master: DataFrame,
    item_master_primary: DataFrame,
    counts: dict[str, int] | None = None,
) -> CheckedItems:
    """Run the source check for both item tables of one brand, once per run.

    ``counts`` may hold the four copies' row counts (keys as in :func:`item_copies`) measured in a shared job.
    """
    copies = item_copies(brand, item_history, item_history_primary, item_master, item_master_primary)
    n = counts if counts is not None else bounded_rows(copies, None)
    history, h_src = choose_copy(copies["history_primary"], copies["history_legacy"], n["history_primary"],
                                 n["history_legacy"])
    master, m_src = choose_copy(copies["master_primary"], copies["master_legacy"], n["master_primary"],
                                n["master_legacy"])
    return CheckedItems(history, h_src, master, m_src)


def _distinct_only(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``, NULL equal to NULL (set difference)."""
    return a.subtract(b)


def item_dimension_diff(
    brand: str,
    item_history: DataFrame,
    item_history_primary: DataFrame,
    item_master: DataFrame,
    item_master_primary: DataFrame,
) -> DataFrame:
    """Rows present in one copy of an item table only, which a count-only check cannot see."""
    hp = primary_for_brand(item_history_primary, brand, ITEM_HISTORY_SNAPSHOT_COLUMNS)
    hl = current_dim_snapshot(item_history, brand)
    mp = primary_for_brand(item_master_primary, brand, ITEM_MASTER_COLUMNS)
    ml = brand_item_master(item_master, brand)

    def tag(df: DataFrame, table: str, side: str, skey: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.lit(side).alias("side"),
            F.col(skey).alias("skey"),
            "pos_fcode",
            "pos_item_desc",
        )

    parts = [
        tag(_distinct_only(hp, hl), "item_history", "primary_only", "scd_item_skey"),
        tag(_distinct_only(hl, hp), "item_history", "legacy_only", "scd_item_skey"),
        tag(_distinct_only(mp, ml), "item_master", "primary_only", "item_skey"),
        tag(_distinct_only(ml, mp), "item_master", "legacy_only", "item_skey"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def current_flag_conflicts(item_history: DataFrame) -> DataFrame:
    """Items (brand, code) whose history has no current version or more than one."""
    return (
        item_history.groupBy("brand", "pos_fcode")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_if(F.col("current_flag") == F.lit("Y")).alias("current_rows"))
        .where(F.col("current_rows") != 1)
    )


def _repeated_keys(df: DataFrame, table_name: str, parts: list) -> DataFrame:
    not_null = None
    for p in parts:
        c = p.isNotNull()
        not_null = c if not_null is None else not_null & c
    names = [f"part_{i}" for i in range(len(parts))]
    keyed = df.where(not_null).select(*[p.alias(n) for p, n in zip(parts, names)])
    return (
        keyed.groupBy(*names)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), joined_key_text(*map(F.col, names)).alias("key_text"), "rows")
    )


def duplicate_lookup_keys(
    locations: DataFrame,
    sales_channels: DataFrame,
    item_history: DataFrame,
    item_master: DataFrame,
    currency_rates: DataFrame,
    day_parts: DataFrame,
) -> DataFrame:
    """Lookup key values held by two or more rows, each of which would multiply fact rows in an enrichment join."""
    c = F.col
    parts = [
        _repeated_keys(locations, "locations", [c("loc_code")]),
        _repeated_keys(sales_channels, "sales_channels", [c("org_sales_channel_code")]),
        _repeated_keys(item_history.where(c("current_flag") == "Y"), "item_history", [c("brand"), c("pos_fcode")]),
        _repeated_keys(item_master, "item_master", [c("brand"), c("pos_fcode")]),
        _repeated_keys(currency_rates, "currency_rates", [c("currency_code"), iso_text(c("rate_date"))]),
        _repeated_keys(day_parts, "day_parts", [c("iso_weekday"), c("from_minute")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
