"""Conformance of rows to a declared target schema.

One ``select`` builds every target column: an input column whose name equals the target name ignoring case is cast to
the target type; a target column with no input is a typed NULL; input columns outside the target are dropped. Rows are
never added or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conformed_columns(available: dict[str, Column], target: T.StructType) -> list[Column]:
    """The target columns, each taken from the available expression of the same name ignoring case (first wins) and
    cast to the target type, or a typed NULL."""
    by_lower: dict[str, Column] = {}
    for name, expr in available.items():
        by_lower.setdefault(name.lower(), expr)
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        expr = src.cast(field.dataType) if src is not None else F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    return cols


def conform_schema(df: DataFrame, target: T.StructType) -> DataFrame:
    return df.select(*conformed_columns({name: F.col(f"`{name}`") for name in df.columns}, target))


# The conformed daily sales fact, 134 columns in the stored order. Names follow the warehouse table the daily job
# loads, without brand-specific prefixes; types: day key INT, other surrogate keys BIGINT, money DECIMAL(18,2),
# quantities and ratios DOUBLE, flags BOOLEAN, the sale date DATE, audit times TIMESTAMP_NTZ, everything else STRING.
SALES_FACT_COLUMNS = [
    "item_sales_bkey", "scd_item_skey", "brand", "uniqu_ticket_number", "loc_skey", "day_part_no", "main_item_skey",
    "detail_item_skey", "date_skey", "vip_pool_skey", "storl_vip_no", "member_vip_no", "vip_type",
    "org_sales_channel_code", "sales_channel_code", "sales_channel_desc", "loc_code", "olo_order_mode_desc",
    "store_name", "store_chi_name", "deliver_info_skey", "long", "lag", "food_type", "main_item_code",
    "main_item_desc", "org_detail_item_code", "detail_item_code", "detail_item_desc", "sales_method_group",
    "sales_method_sub_group", "sales_method_type", "main_item_plu_code", "detail_item_plu_code",
    "orig_sales_amt", "orig_sales_amt_hkd", "unit_price", "qty", "disc_amt", "disc_amt_hkd", "cost_hkd",
    "net_sales_amt_hkd", "gross_profit_amt_hkd", "main_item_sales_amt_hkd", "main_item_cost_hkd",
    "main_item_disc_amt_hkd", "main_item_net_sales_amt_hkd", "main_item_gross_profit_amt_hkd", "main_item_qty",
    "detail_item_orig_sales_amt", "detail_item_sales_amt", "detail_item_net_sales_amt_hkd",
    "detail_item_gross_profit_amt_hkd", "detail_item_qty", "ticket_id", "ticket_no", "ticket_group", "ticket_seq",
    "ticket_sub_seq", "xref", "dept", "sub_code", "level_1", "desc1", "desc2", "cashr", "trans_date", "trans_time",
    "handl_id", "post", "remark", "k1", "sync", "seat", "is_sales", "ytd_comp_store_flag", "is_advance_order",
    "current_modify_date", "current_modify_by", "last_modify_date", "last_modify_by", "create_date", "create_by",
    "is_groupbuy", "d_code", "cti_points", "cti_oprice", "cti_rx", "cti_tax1", "cti_tax2", "cti_tax3", "cti_t_able",
    "cti_d_able", "cti_sc_able", "cti_tomain", "cti_tax_group", "cti_tn", "cti_fgroup", "cti_calcost", "cti_xxref1",
    "cti_ixrewards", "cti_ixrewardrd", "cti_irdrequire", "cti_syncid", "cti_old", "cti_bumped", "cti_nsitem",
    "cti_nmnp", "cti_siflag", "cti_siflag2", "cti_ddx", "cti_pname1", "cti_pname2", "cti_mapcode", "cti_pmcode",
    "cti_dx1", "cti_dx2", "cti_spf", "cti_mxtt", "cti_mxeo", "cti_mxnew", "cti_txtn", "cti_txhandleby", "cti_txtime",
    "cti_ooprice", "cti_odx1", "cti_odx2", "cti_ospf", "cti_cbc", "item_non_food_type", "Is_Duplicate",
    "ratio_amount", "ratio_discount", "hour_range_skey",
]

_MONEY_COLUMNS = {
    "orig_sales_amt", "orig_sales_amt_hkd", "disc_amt", "disc_amt_hkd", "cost_hkd", "net_sales_amt_hkd",
    "gross_profit_amt_hkd", "main_item_sales_amt_hkd", "main_item_cost_hkd", "main_item_disc_amt_hkd",
    "main_item_net_sales_amt_hkd", "main_item_gross_profit_amt_hkd", "detail_item_orig_sales_amt",
    "detail_item_sales_amt", "detail_item_net_sales_amt_hkd", "detail_item_gross_profit_amt_hkd", "cti_oprice",
    "cti_ooprice",
}
_DOUBLE_COLUMNS = {"unit_price", "qty", "main_item_qty", "detail_item_qty", "ratio_amount", "ratio_discount", "long",
                   "lag"}
_INT_COLUMNS = {"date_skey", "day_part_no", "hour_range_skey", "ticket_seq", "ticket_sub_seq", "cti_points"}
_BOOL_COLUMNS = {"Is_Duplicate", "is_sales", "is_groupbuy"}
_TIMESTAMP_COLUMNS = {"trans_time", "current_modify_date", "last_modify_date", "create_date"}


def _fact_type(name: str) -> T.DataType:
    if name in _MONEY_COLUMNS:
        return T.DecimalType(18, 2)
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _BOOL_COLUMNS:
        return T.BooleanType()
    if name in _TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name == "trans_date":
        return T.DateType()
    if name.endswith("_skey") or name == "ticket_id":
        return T.LongType()
    return T.StringType()


SALES_FACT_SCHEMA = T.StructType([T.StructField(c, _fact_type(c), True) for c in SALES_FACT_COLUMNS])
