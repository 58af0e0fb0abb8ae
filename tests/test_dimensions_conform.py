from __future__ import annotations

from pyspark.sql import types as T

from tallyhall.operators.conform import SALES_FACT_SCHEMA, conform_schema
from tallyhall.operators.dimensions import source_fallback

ROW = "scd_item_skey long, pos_fcode string, brand string, pos_item_desc string"


def test_equal_counts_keep_primary(spark):
    p = spark.createDataFrame([(1, "A", "B", "x"), (2, "C", "B", "y")], ROW)
    lg = spark.createDataFrame([(3, "D", "B", "z"), (4, "E", "B", "w")], ROW)
    chosen, source = source_fallback(p, lg)
    assert source == "primary" and chosen.count() == 2


def test_empty_legacy_wins(spark):
    p = spark.createDataFrame([(1, "A", "B", "x"), (2, "C", "B", "y")], ROW)
    lg = spark.createDataFrame([], ROW)
    chosen, source = source_fallback(p, lg)
    assert source == "legacy" and chosen.count() == 0


def test_conform_adds_drops_orders_and_casts(spark):
    df = spark.createDataFrame([(2, "x", 5)], "Ticket_Seq int, extra string, date_skey int")
    target = T.StructType([T.StructField("date_skey", T.IntegerType()), T.StructField("missing", T.DoubleType()),
                           T.StructField("ticket_seq", T.LongType())])
    out = conform_schema(df, target)
    assert out.schema == target
    assert out.collect()[0] == (5, None, 2)


def test_fact_schema_width():
    assert len(SALES_FACT_SCHEMA.fields) == 134


def test_item_copy_diff_treats_null_as_equal(spark):
    from tallyhall.operators.dimensions import current_flag_conflicts, item_dimension_diff

    hist = spark.createDataFrame(
        [(1, "A", "B", None, "Y", None, None), (2, "C", "B", "two", "Y", None, None), (3, "C", "B", "old", "N", None, None),
         (4, None, "B", "x", "N", None, None)],
        "scd_item_skey long, pos_fcode string, brand string, pos_item_desc string, current_flag string, "
        "valid_from date, valid_to date")
    hist_p = spark.createDataFrame([(1, "A", "B", None), (2, "C", "B", "TWO")],
                                   "scd_item_skey long, pos_fcode string, brand string, pos_item_desc string")
    master_schema = ("item_skey long, pos_fcode string, brand string, code_food_mlist string, erp_item_code string, "
                     "pos_item_desc string, pos_item_chi_desc string, food_type string, non_food_type string")
    master = spark.createDataFrame([(9, "A", "B", None, None, "a", None, None, None)], master_schema)
    diff = sorted(tuple(r) for r in item_dimension_diff("B", hist, hist_p, master, master).collect())
    assert diff == [("item_history", "legacy_only", 2, "C", "two"), ("item_history", "primary_only", 2, "C", "TWO")]
    conflicts = sorted((r.pos_fcode or "", r.versions, r.current_rows) for r in current_flag_conflicts(hist).collect())
    assert conflicts == [("", 1, 0)]
