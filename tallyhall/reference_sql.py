"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state, over views named after the input tables.

Each constant computes what the job of the same name in :mod:`tallyhall.jobs` returns, with the same default
parameters (brand CRSP, days 20260301 to 20260331). The tests run both and compare the results.
"""

from __future__ import annotations

_BRAND = "'CRSP'"
_RANGE = "date_skey BETWEEN 20260301 AND 20260331"
# A quantity is well formed when, trimmed, it is a signed decimal number.
_WELL_FORMED = r"regexp_full_match(trim(qty), '[+-]?[0-9]+(\.[0-9]+)?')"
_QTY_VALUE = f"CASE WHEN {_WELL_FORMED} THEN CAST(trim(qty) AS DOUBLE) END"
_IS_BAD = f"(qty IS NOT NULL AND NOT {_WELL_FORMED})"

_LINES = f"lines AS (SELECT * FROM ticket_lines WHERE brand = {_BRAND} AND {_RANGE})"
_BAD_DAYS = f"bad_days AS (SELECT DISTINCT date_skey FROM lines WHERE {_IS_BAD})"
_SURVIVORS = """survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ticket_id, ticket_seq, ticket_sub_seq ORDER BY load_seq, land_id) AS rn,
               count(*) OVER (PARTITION BY ticket_id, ticket_seq, ticket_sub_seq) AS group_rows
        FROM lines) WHERE rn = 1)"""
_NEW_TOTALS = f"""new_totals AS (
    SELECT brand, date_skey, detail_item_code, coalesce(sum({_QTY_VALUE}), 0.0) AS new_qty, count(*) AS new_rows
    FROM survivors WHERE date_skey NOT IN (SELECT date_skey FROM bad_days) GROUP BY ALL)"""
_LEGACY_TOTALS = f"""legacy_totals AS (
    SELECT brand, date_skey, detail_item_code, sum(qty) AS legacy_qty, count(*) AS legacy_rows
    FROM legacy_sales WHERE brand = {_BRAND} AND {_RANGE}
      AND date_skey NOT IN (SELECT date_skey FROM bad_days) GROUP BY ALL)"""
_DIFF = """diff AS (
    SELECT coalesce(l.brand, n.brand) AS brand, coalesce(l.date_skey, n.date_skey) AS date_skey,
           coalesce(l.detail_item_code, n.detail_item_code) AS detail_item_code,
           CASE WHEN l.date_skey IS NOT NULL AND n.date_skey IS NOT NULL THEN 'both'
                WHEN l.date_skey IS NOT NULL THEN 'legacy_only' ELSE 'new_only' END AS presence,
           l.legacy_qty, n.new_qty, coalesce(n.new_qty, 0.0) - coalesce(l.legacy_qty, 0.0) AS diff
    FROM legacy_totals l FULL JOIN new_totals n
      ON l.brand = n.brand AND l.date_skey = n.date_skey AND l.detail_item_code = n.detail_item_code)"""
_RECONCILE_CTES = f"WITH {_LINES}, {_BAD_DAYS}, {_SURVIVORS}, {_NEW_TOTALS}, {_LEGACY_TOTALS}, {_DIFF}"


def _spine(first: str, last: str) -> str:
    return (f"spine AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_skey "
            f"FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d))")


CURRENT_DIM_SNAPSHOT = f"""
SELECT scd_item_skey, pos_fcode, brand, pos_item_desc FROM item_history WHERE brand = {_BRAND} AND current_flag = 'Y'
"""

BRAND_ITEM_MASTER = f"""
SELECT item_skey, pos_fcode, brand, code_food_mlist, erp_item_code, pos_item_desc, pos_item_chi_desc, food_type,
       non_food_type
FROM item_master WHERE brand = {_BRAND}
"""

ROW_COUNT_CHECK = f"""
WITH c AS (
    SELECT 'item_history' AS table_name,
           (SELECT count(*) FROM item_history_primary WHERE brand = {_BRAND}) AS primary_rows,
           (SELECT count(*) FROM item_history WHERE brand = {_BRAND} AND current_flag = 'Y') AS legacy_rows
    UNION ALL
    SELECT 'item_master', (SELECT count(*) FROM item_master_primary WHERE brand = {_BRAND}),
           (SELECT count(*) FROM item_master WHERE brand = {_BRAND}))
SELECT table_name, {_BRAND} AS brand, primary_rows, legacy_rows, primary_rows = legacy_rows AS counts_match,
       CASE WHEN primary_rows = legacy_rows THEN 'primary' ELSE 'legacy' END AS chosen_source
FROM c
"""

CURRENT_FLAG_CONFLICTS = """
SELECT brand, pos_fcode, count(*) AS versions, count(*) FILTER (WHERE current_flag = 'Y') AS current_rows
FROM item_history GROUP BY brand, pos_fcode HAVING count(*) FILTER (WHERE current_flag = 'Y') <> 1
"""

LEGACY_ITEM_TOTALS = f"""
SELECT brand, date_skey, detail_item_code, sum(qty) AS legacy_qty, count(*) AS legacy_rows
FROM legacy_sales WHERE brand = {_BRAND} AND {_RANGE} GROUP BY ALL
"""

NEW_ITEM_TOTALS = f"""
WITH {_LINES}, {_BAD_DAYS}, {_SURVIVORS}, {_NEW_TOTALS}
SELECT brand, date_skey, detail_item_code, new_qty, new_rows FROM new_totals
"""

RECONCILE_ITEMS = f"""
{_RECONCILE_CTES}
SELECT brand, date_skey, detail_item_code, presence, legacy_qty, new_qty, diff FROM diff
"""

MISMATCHED_ITEMS = f"""
{_RECONCILE_CTES}
SELECT brand, date_skey, detail_item_code, presence, legacy_qty, new_qty, diff FROM diff
WHERE isnan(diff) OR abs(diff) > 0
"""

DAILY_SUMMARY = f"""
{_RECONCILE_CTES}, {_spine('2026-03-01', '2026-03-31')},
counts AS (
    SELECT date_skey,
           count(*) FILTER (WHERE presence IN ('both', 'legacy_only')) AS legacy_total_items,
           count(*) FILTER (WHERE presence IN ('both', 'new_only')) AS new_total_items,
           count(*) FILTER (WHERE isnan(diff) OR diff <> 0) AS diff_item_count
    FROM diff GROUP BY date_skey)
SELECT {_BRAND} AS brand, s.date_skey,
       coalesce(c.legacy_total_items, 0) AS legacy_total_items, coalesce(c.new_total_items, 0) AS new_total_items,
       coalesce(c.diff_item_count, 0) AS diff_item_count,
       CASE WHEN coalesce(c.legacy_total_items, 0) > 0
            THEN c.diff_item_count::DOUBLE / c.legacy_total_items * 100 ELSE 0.0 END AS diff_percent,
       CASE WHEN coalesce(c.diff_item_count, 0) = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM spine s LEFT JOIN counts c USING (date_skey)
WHERE s.date_skey NOT IN (SELECT date_skey FROM bad_days)
"""

DROP_REPEATS = f"""
WITH {_LINES}, {_SURVIVORS}
SELECT land_id, ticket_id, ticket_seq, ticket_sub_seq, load_seq, qty, orig_sales_amt, group_rows > 1 AS is_duplicate
FROM survivors
"""

SPLIT_DUPLICATES = f"""
WITH {_LINES}
SELECT land_id, ticket_id, ticket_seq, ticket_sub_seq,
       CASE WHEN count(*) OVER w > 1 THEN 'duplicate' ELSE 'unique' END AS side, count(*) OVER w AS group_rows
FROM lines WINDOW w AS (PARTITION BY ticket_id, ticket_seq, ticket_sub_seq)
"""

DAY_RUN_STATUS = f"""
WITH lines AS (SELECT * FROM ticket_lines WHERE brand = {_BRAND} AND date_skey BETWEEN 20260301 AND 20260402),
{_spine('2026-03-01', '2026-04-02')},
per_day AS (SELECT date_skey, count(*) AS raw_rows, count(*) FILTER (WHERE {_IS_BAD}) AS bad_rows
            FROM lines GROUP BY date_skey)
SELECT {_BRAND} AS brand, s.date_skey,
       CASE WHEN coalesce(bad_rows, 0) > 0 THEN 'failed' WHEN coalesce(raw_rows, 0) = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(bad_rows, 0) AS bad_rows
FROM spine s LEFT JOIN per_day USING (date_skey)
"""

STORE_VOLUME_TREND = f"""
WITH {_LINES}
SELECT loc_code, date_skey, count(*) AS raw_rows,
       count(DISTINCT (ticket_id, ticket_seq, ticket_sub_seq)) AS final_rows,
       count(*) - count(DISTINCT (ticket_id, ticket_seq, ticket_sub_seq)) AS repeat_rows
FROM lines GROUP BY loc_code, date_skey
"""

LATE_LINE_COUNTS = """
WITH landed AS (SELECT DISTINCT land_id, brand, date_skey, loaded_at FROM ticket_lines),
late AS (
    SELECT brand, date_skey,
           date_diff('microsecond', CAST(strptime(CAST(date_skey AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 1 DAY,
                     loaded_at) / 3.6e9 AS hours_late
    FROM landed)
SELECT brand, date_skey, count(*) AS lines, count(*) FILTER (WHERE hours_late > 48.0) AS late_lines,
       max(hours_late) AS max_hours_late
FROM late GROUP BY brand, date_skey
"""

MISSING_CURRENCY_RATES = """
WITH per_day AS (SELECT loc_code, date_skey, count(*) AS lines FROM ticket_lines GROUP BY loc_code, date_skey),
stores AS (SELECT DISTINCT loc_code, currency_code FROM locations)
SELECT d.loc_code, d.date_skey, s.currency_code, d.lines
FROM per_day d JOIN stores s ON d.loc_code = s.loc_code
WHERE NOT EXISTS (
    SELECT 1 FROM currency_rates r
    WHERE r.currency_code = s.currency_code
      AND r.rate_date = CAST(strptime(CAST(d.date_skey AS VARCHAR), '%Y%m%d') AS DATE))
"""

UNMATCHED_LOOKUP_COUNTS = """
SELECT t.brand, t.date_skey, count(*) AS lines,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.loc_code = t.loc_code)) AS no_store,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM sales_channels c WHERE c.org_sales_channel_code = t.org_sales_channel_code)) AS no_channel,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM item_master m WHERE m.brand = t.brand AND m.pos_fcode = t.detail_item_code)) AS no_item,
       count(*) FILTER (WHERE t.order_ref IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM online_orders o WHERE o.olo_order_id = t.order_ref)) AS no_order
FROM ticket_lines t GROUP BY t.brand, t.date_skey
"""

MAP_CODES = f"""
WITH {_LINES}
SELECT t.land_id, t.org_sales_channel_code,
       CASE WHEN c.org_sales_channel_code IS NOT NULL THEN c.sales_channel_code ELSE t.org_sales_channel_code END
           AS sales_channel_code,
       c.sales_channel_desc, c.org_sales_channel_code IS NOT NULL AS mapped
FROM lines t LEFT JOIN sales_channels c ON t.org_sales_channel_code = c.org_sales_channel_code
"""

DERIVE_LINE_KEYS = f"""
WITH {_LINES}
SELECT land_id,
       concat_ws('-', coalesce(loc_code, ''), coalesce(CAST(date_skey AS VARCHAR), ''),
                 coalesce(CAST(ticket_id AS VARCHAR), '')) AS uniqu_ticket_number,
       concat_ws('|', coalesce(brand, ''), coalesce(CAST(date_skey AS VARCHAR), ''), coalesce(loc_code, ''),
                 coalesce(CAST(ticket_id AS VARCHAR), ''), coalesce(CAST(ticket_seq AS VARCHAR), ''),
                 coalesce(CAST(ticket_sub_seq AS VARCHAR), '')) AS item_sales_bkey
FROM lines
"""

ITEM_MISMATCH_HISTORY = f"""
{_RECONCILE_CTES}
SELECT detail_item_code, count(DISTINCT date_skey) AS days_compared,
       count(DISTINCT date_skey) FILTER (WHERE isnan(diff) OR diff <> 0) AS days_mismatched,
       sum(diff) AS net_diff,
       min(date_skey) FILTER (WHERE isnan(diff) OR diff <> 0) AS first_mismatch_day,
       max(date_skey) FILTER (WHERE isnan(diff) OR diff <> 0) AS last_mismatch_day
FROM diff GROUP BY detail_item_code
"""

AMOUNT_RECONCILE_ITEMS = f"""
WITH {_LINES}, {_SURVIVORS},
n AS (SELECT brand, date_skey, detail_item_code, sum(orig_sales_amt - coalesce(disc_amt, 0)) AS new_amt
      FROM survivors GROUP BY ALL),
l AS (SELECT brand, date_skey, detail_item_code, sum(net_sales_amt) AS legacy_amt
      FROM legacy_sales WHERE brand = {_BRAND} AND {_RANGE} GROUP BY ALL)
SELECT coalesce(l.brand, n.brand) AS brand, coalesce(l.date_skey, n.date_skey) AS date_skey,
       coalesce(l.detail_item_code, n.detail_item_code) AS detail_item_code,
       CASE WHEN l.date_skey IS NOT NULL AND n.date_skey IS NOT NULL THEN 'both'
            WHEN l.date_skey IS NOT NULL THEN 'legacy_only' ELSE 'new_only' END AS presence,
       CAST(l.legacy_amt AS DECIMAL(38, 2)) AS legacy_amt, CAST(n.new_amt AS DECIMAL(38, 2)) AS new_amt,
       CAST(coalesce(n.new_amt, 0) - coalesce(l.legacy_amt, 0) AS DECIMAL(38, 2)) AS diff_amt
FROM l FULL JOIN n ON l.brand = n.brand AND l.date_skey = n.date_skey AND l.detail_item_code = n.detail_item_code
"""

STORE_AMOUNT_RECONCILE = f"""
WITH {_LINES}, {_SURVIVORS},
n AS (SELECT brand, date_skey, loc_code, detail_item_code, sum(orig_sales_amt - coalesce(disc_amt, 0)) AS new_amt
      FROM survivors GROUP BY ALL),
l AS (SELECT brand, date_skey, loc_code, detail_item_code, sum(net_sales_amt) AS legacy_amt
      FROM legacy_sales WHERE brand = {_BRAND} AND {_RANGE} GROUP BY ALL)
SELECT coalesce(l.brand, n.brand) AS brand, coalesce(l.date_skey, n.date_skey) AS date_skey,
       coalesce(l.loc_code, n.loc_code) AS loc_code, coalesce(l.detail_item_code, n.detail_item_code) AS detail_item_code,
       CASE WHEN l.date_skey IS NOT NULL AND n.date_skey IS NOT NULL THEN 'both'
            WHEN l.date_skey IS NOT NULL THEN 'legacy_only' ELSE 'new_only' END AS presence,
       CAST(l.legacy_amt AS DECIMAL(38, 2)) AS legacy_amt, CAST(n.new_amt AS DECIMAL(38, 2)) AS new_amt,
       CAST(coalesce(n.new_amt, 0) - coalesce(l.legacy_amt, 0) AS DECIMAL(38, 2)) AS diff_amt
FROM l FULL JOIN n ON l.brand = n.brand AND l.date_skey = n.date_skey AND l.loc_code = n.loc_code
                  AND l.detail_item_code = n.detail_item_code
"""

LATE_DAYS_TO_RERUN = """
WITH landed AS (SELECT DISTINCT land_id, brand, date_skey, loaded_at FROM ticket_lines),
late AS (
    SELECT brand, date_skey,
           date_diff('microsecond', CAST(strptime(CAST(date_skey AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 1 DAY,
                     loaded_at) / 3.6e9 AS hours_late
    FROM landed)
SELECT brand, date_skey, count(*) AS late_lines, max(hours_late) AS max_hours_late
FROM late WHERE hours_late > 48.0 GROUP BY brand, date_skey
"""

TRACE_MISMATCHES = f"""
WITH {_LINES}, {_BAD_DAYS}, {_SURVIVORS},
n AS (SELECT brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, coalesce({_QTY_VALUE}, 0.0) AS new_qty
      FROM survivors WHERE date_skey NOT IN (SELECT date_skey FROM bad_days)),
l AS (SELECT brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, sum(coalesce(qty, 0.0)) AS legacy_qty
      FROM legacy_sales WHERE brand = {_BRAND} AND {_RANGE} AND date_skey NOT IN (SELECT date_skey FROM bad_days) GROUP BY ALL),
ln AS (SELECT DISTINCT date_skey, ticket_id, ticket_seq, ticket_sub_seq, true AS found FROM n),
ll AS (SELECT DISTINCT date_skey, ticket_id, ticket_seq, ticket_sub_seq, true AS found FROM l),
new_side AS (
    SELECT n.*, l.legacy_qty, new_qty - coalesce(l.legacy_qty, 0) AS diff,
           CASE WHEN l.brand IS NOT NULL THEN 'quantity' WHEN ll.found THEN 'code' ELSE 'missing_in_legacy' END AS cause
    FROM n LEFT JOIN l ON n.date_skey = l.date_skey AND n.ticket_id IS NOT DISTINCT FROM l.ticket_id
        AND n.ticket_seq IS NOT DISTINCT FROM l.ticket_seq AND n.ticket_sub_seq IS NOT DISTINCT FROM l.ticket_sub_seq
        AND n.detail_item_code IS NOT DISTINCT FROM l.detail_item_code
    LEFT JOIN ll ON n.date_skey = ll.date_skey AND n.ticket_id IS NOT DISTINCT FROM ll.ticket_id
        AND n.ticket_seq IS NOT DISTINCT FROM ll.ticket_seq AND n.ticket_sub_seq IS NOT DISTINCT FROM ll.ticket_sub_seq),
legacy_side AS (
    SELECT l.*, CASE WHEN ln.found THEN 'code' ELSE 'missing_in_new' END AS cause
    FROM l LEFT JOIN ln ON l.date_skey = ln.date_skey AND l.ticket_id IS NOT DISTINCT FROM ln.ticket_id
        AND l.ticket_seq IS NOT DISTINCT FROM ln.ticket_seq AND l.ticket_sub_seq IS NOT DISTINCT FROM ln.ticket_sub_seq
    WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.date_skey = l.date_skey AND n.ticket_id IS NOT DISTINCT FROM l.ticket_id
        AND n.ticket_seq IS NOT DISTINCT FROM l.ticket_seq AND n.ticket_sub_seq IS NOT DISTINCT FROM l.ticket_sub_seq
        AND n.detail_item_code IS NOT DISTINCT FROM l.detail_item_code))
SELECT brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, legacy_qty, new_qty, diff, cause
FROM new_side WHERE isnan(diff) OR diff <> 0
UNION ALL
SELECT brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, legacy_qty, NULL, 0.0 - legacy_qty, cause
FROM legacy_side WHERE isnan(legacy_qty) OR legacy_qty <> 0
"""

ITEM_CODE_MAP = """
WITH n AS (
    SELECT * FROM ticket_lines QUALIFY row_number() OVER (
        PARTITION BY brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq ORDER BY load_seq, land_id) = 1),
c AS (SELECT brand, n.detail_item_code AS till_code, l.detail_item_code AS warehouse_code, count(*) AS pairs
      FROM n JOIN legacy_sales l USING (brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq)
      WHERE n.detail_item_code IS NOT NULL AND l.detail_item_code IS NOT NULL GROUP BY ALL)
SELECT brand, till_code, warehouse_code, CAST(sum(pairs) OVER till AS BIGINT) AS pairs, pairs AS agreeing_pairs
FROM c WINDOW till AS (PARTITION BY brand, till_code)
QUALIFY row_number() OVER (PARTITION BY brand, till_code ORDER BY c.pairs DESC, warehouse_code) = 1
"""

ITEM_AMOUNT_SUMMARY = f"""
WITH a AS ({AMOUNT_RECONCILE_ITEMS}), q AS ({DAILY_SUMMARY}), {_spine('2026-03-01', '2026-03-31')}
SELECT {_BRAND} AS brand, s.date_skey,
       count(*) FILTER (WHERE a.presence IN ('both', 'legacy_only')) AS legacy_total_items,
       count(*) FILTER (WHERE a.presence IN ('both', 'new_only')) AS new_total_items,
       count(*) FILTER (WHERE a.diff_amt <> 0) AS amount_diff_items,
       CAST(coalesce(sum(abs(a.diff_amt)), 0) AS DECIMAL(38, 2)) AS amount_at_stake,
       CAST(coalesce(sum(a.diff_amt), 0) AS DECIMAL(38, 2)) AS net_diff_amt,
       CASE WHEN count(*) FILTER (WHERE a.diff_amt <> 0) = 0 THEN 'match' ELSE 'mismatch' END AS amount_status,
       any_value(q.diff_item_count) AS quantity_diff_items
FROM spine s LEFT JOIN a ON s.date_skey = a.date_skey LEFT JOIN q ON s.date_skey = q.date_skey GROUP BY s.date_skey
"""

# Of all brands and days, each day's surviving lines, without the brand-days that hold a malformed quantity.
_DAY_LINES = f"""s AS (
    SELECT * FROM ticket_lines WHERE (brand, date_skey) NOT IN (SELECT (brand, date_skey) FROM ticket_lines WHERE {_IS_BAD})
    QUALIFY row_number() OVER (
        PARTITION BY brand, date_skey, ticket_id, ticket_seq, ticket_sub_seq ORDER BY load_seq, land_id) = 1)"""

UNITS_SOLD = f"""
WITH {_DAY_LINES},
p AS (SELECT s.*, coalesce(c.sales_channel_code, s.org_sales_channel_code) AS channel,
             CAST(round(s.orig_sales_amt * r.rate_to_base, 2) AS DECIMAL(18, 2))
             - CAST(round(coalesce(s.disc_amt, 0) * r.rate_to_base, 2) AS DECIMAL(18, 2)) AS net
      FROM s LEFT JOIN sales_channels c ON s.org_sales_channel_code = c.org_sales_channel_code
      LEFT JOIN locations l ON s.loc_code = l.loc_code
      LEFT JOIN (SELECT DISTINCT * FROM currency_rates) r
          ON l.currency_code = r.currency_code AND strftime(r.rate_date, '%Y%m%d') = CAST(s.date_skey AS VARCHAR))
SELECT brand, date_skey, loc_code, channel AS sales_channel_code, detail_item_code,
       coalesce(sum({_QTY_VALUE}), 0.0) AS units_sold, CAST(sum(net) AS DECIMAL(38, 2)) AS net_sales_base,
       count(*) FILTER (WHERE net IS NULL) AS unpriced_lines
FROM p GROUP BY ALL
"""

# The rows that the backfill adds, without the warehouse keys that it makes up.
BACKFILLED_LINES = f"""
WITH {_DAY_LINES}
SELECT brand, loc_code, date_skey, ticket_id, ticket_seq, ticket_sub_seq, detail_item_code, {_QTY_VALUE} AS qty,
       CAST(orig_sales_amt - coalesce(disc_amt, 0) AS DECIMAL(18, 2)) AS net_sales_amt
FROM s WHERE (brand, date_skey) NOT IN (SELECT (brand, date_skey) FROM legacy_sales)
"""
