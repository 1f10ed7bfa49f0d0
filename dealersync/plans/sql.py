"""Reference SQL for the reports, written independently of the DataFrame code.

Each statement states what a job returns in plain SQL over the lake tables
registered as views under their own names (DuckDB dialect). Tests run both
and compare the results as bags of rows.
"""

from __future__ import annotations

_INV_KEY = ("parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "inv_num", "inv_type")
_ORD_KEY = ("parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num")
_INV_COLS = ("dealer_map_cd, loc_cd, comp_fa, parent_group, inv_type, inv_num, inv_date, "
             "order_num, order_date, order_party_cd, allot_num, inv_party_cd, area_cd, "
             "variant_cd, ecolor_cd, icolor_cd, vin, engine_num, chassis_num, price_for_cd, "
             "desg_cd, cancel_date")
_ORD_COLS = ("dealer_map_cd, order_num, loc_cd, comp_fa, parent_group, state_cd, tehsil_cd, "
             "village_cd, village_type")


def _live(name: str, feed: str, keys, version_filter: str = "TRUE") -> str:
    on = " AND ".join(f"f.{k} IS NOT DISTINCT FROM m.{k}" for k in keys)
    cols = ", ".join(keys)
    return f"""{name} AS (
  SELECT f.* FROM (SELECT DISTINCT * FROM {feed}
                   WHERE _change_type <> 'update_preimage' AND {version_filter}) f
  JOIN (SELECT {cols}, max(_commit_version) AS mv FROM {feed}
        WHERE _change_type <> 'update_preimage' AND {version_filter} GROUP BY {cols}) m
    ON {on} AND f._commit_version = m.mv
  WHERE f._change_type <> 'delete')"""


# Live invoices and orders, sales and sale-order pairs as SQL common table expressions.
LIVE_CTES = ",\n".join([
    _live("live_invoices", "invoice_feed", _INV_KEY),
    _live("live_orders", "order_feed", _ORD_KEY),
    "sales AS (SELECT * FROM live_invoices WHERE cancel_date IS NULL)",
    """pairs AS (
  SELECT s.*, o.state_cd, o.tehsil_cd, o.village_cd, o.village_type
  FROM sales s JOIN live_orders o
    ON s.parent_group = o.parent_group AND s.dealer_map_cd = o.dealer_map_cd
   AND s.loc_cd = o.loc_cd AND s.comp_fa = o.comp_fa AND s.order_num = o.order_num)""",
])


def _with(body: str) -> str:
    return f"WITH {LIVE_CTES}\n{body}"


EXTRACT_INVOICE_LATEST_COMMIT = f"""
SELECT {_INV_COLS} FROM invoice_feed
WHERE _commit_version = (SELECT max(_commit_version) FROM invoice_feed)
  AND _change_type <> 'update_preimage'"""

EXTRACT_ORDER_LATEST_COMMIT = f"""
SELECT {_ORD_COLS} FROM order_feed
WHERE _commit_version = (SELECT max(_commit_version) FROM order_feed)
  AND _change_type <> 'update_preimage'"""

APPLY_INVOICE_CHANGES = _with(f"SELECT DISTINCT {_INV_COLS} FROM live_invoices")

APPLY_ORDER_CHANGES = _with(f"SELECT DISTINCT {_ORD_COLS} FROM live_orders")

INVOICE_STATE_AS_OF_HALF = (
    "WITH " + _live("state", "invoice_feed", _INV_KEY,
                    "_commit_version <= (SELECT max(_commit_version) // 2 FROM invoice_feed)")
    + f"\nSELECT DISTINCT {_INV_COLS}, (SELECT max(_commit_version) // 2 FROM invoice_feed)::BIGINT"
      " AS as_of_version FROM state")

CHANGE_FEED_RANGE_NEWER_HALF = """
SELECT * FROM invoice_feed
WHERE _commit_version >= (SELECT max(_commit_version) // 2 FROM invoice_feed)"""

REPLAY_COMMITS_IN_ORDER = f"""
WITH rows AS (SELECT * FROM invoice_feed WHERE _change_type <> 'update_preimage'),
newest AS (SELECT {', '.join(_INV_KEY)}, max(_commit_version) AS mv FROM rows
           WHERE {' AND '.join(k + ' IS NOT NULL' for k in _INV_KEY)} GROUP BY ALL)
SELECT {_INV_COLS} FROM rows r
WHERE {' OR '.join('r.' + k + ' IS NULL' for k in _INV_KEY)}
   OR r._commit_version = (SELECT mv FROM newest n WHERE {' AND '.join(f'n.{k} = r.{k}' for k in _INV_KEY)})"""

LATEST_INVOICE_PER_KEY = f"""
WITH rows AS (SELECT DISTINCT {_INV_COLS}, _change_type, _commit_version FROM invoice_feed
              WHERE _change_type <> 'update_preimage'),
agg AS (SELECT {', '.join(_INV_KEY)}, max(_commit_version) AS mv,
               max(CASE WHEN _change_type <> 'delete' THEN _commit_version END) AS mlv
        FROM rows GROUP BY ALL)
SELECT r.* FROM rows r JOIN agg a ON {' AND '.join(f'r.{k} IS NOT DISTINCT FROM a.{k}' for k in _INV_KEY)}
 AND r._commit_version = a.mv
WHERE r._change_type <> 'delete' OR a.mlv IS NULL OR a.mlv <> a.mv"""

COMMIT_CHANGE_COUNTS = """
WITH t AS (SELECT 'invoice_feed' AS feed, _commit_version, min(_commit_timestamp) AS ts FROM invoice_feed GROUP BY 2
           UNION ALL SELECT 'order_feed', _commit_version, min(_commit_timestamp) FROM order_feed GROUP BY 2),
c AS (SELECT feed, _commit_version, _change_type, sum(n)::BIGINT AS rows, count(*) AS distinct_rows
      FROM (SELECT 'invoice_feed' AS feed, *, count(*) AS n FROM invoice_feed GROUP BY ALL) x
      GROUP BY feed, _commit_version, _change_type
      UNION ALL
      SELECT feed, _commit_version, _change_type, sum(n)::BIGINT, count(*)
      FROM (SELECT 'order_feed' AS feed, *, count(*) AS n FROM order_feed GROUP BY ALL) y
      GROUP BY feed, _commit_version, _change_type)
SELECT c.feed, c._commit_version AS commit_version, c._change_type AS change_type, t.ts AS commit_timestamp,
       c.rows, c.distinct_rows
FROM c JOIN t ON c.feed = t.feed AND c._commit_version = t._commit_version"""

LATEST_COMMIT_VERSION = """
SELECT 'invoice_feed' AS feed, max(_commit_version) AS latest_version,
  (SELECT max(_commit_timestamp) FROM invoice_feed WHERE _commit_version = (SELECT max(_commit_version) FROM invoice_feed)) AS latest_timestamp,
  (SELECT count(*) FROM invoice_feed WHERE _commit_version = (SELECT max(_commit_version) FROM invoice_feed)) AS rows_at_latest
FROM invoice_feed
UNION ALL
SELECT 'order_feed', max(_commit_version),
  (SELECT max(_commit_timestamp) FROM order_feed WHERE _commit_version = (SELECT max(_commit_version) FROM order_feed)),
  (SELECT count(*) FROM order_feed WHERE _commit_version = (SELECT max(_commit_version) FROM order_feed))
FROM order_feed"""

COMMIT_ACTIVITY_BY_HOUR = """
SELECT 'invoice_feed' AS feed, hour(_commit_timestamp AT TIME ZONE 'UTC')::INT AS hour,
       count(DISTINCT _commit_version) AS commits, count(*) AS rows FROM invoice_feed GROUP BY 2
UNION ALL
SELECT 'order_feed', hour(_commit_timestamp AT TIME ZONE 'UTC')::INT,
       count(DISTINCT _commit_version), count(*) FROM order_feed GROUP BY 2"""

INVOICE_DETAIL_VIEW = _with(f"""
SELECT s.{_INV_COLS.replace(', ', ', s.')}, o.state_cd, o.tehsil_cd, o.village_cd, o.village_type
FROM sales s LEFT JOIN live_orders o
  ON s.parent_group = o.parent_group AND s.dealer_map_cd = o.dealer_map_cd
 AND s.loc_cd = o.loc_cd AND s.comp_fa = o.comp_fa AND s.order_num = o.order_num""")

VILLAGE_COVERAGE_VIEW = _with("""
, per_village AS (SELECT village_cd, count(*) AS n FROM pairs GROUP BY 1)
SELECT v.village_cd, coalesce(p.n, 0)::BIGINT AS invoices, coalesce(p.n, 0) > 0 AS covered
FROM (SELECT DISTINCT village_cd FROM geo_villages WHERE village_cd IS NOT NULL) v
LEFT JOIN per_village p USING (village_cd)""")

OUTLET_SUMMARY_VIEW = _with("""
SELECT o.dealer_map_cd, o.loc_cd, o.state_cd, o.region_cd,
       (SELECT count(*) FROM sales s WHERE s.dealer_map_cd = o.dealer_map_cd AND s.loc_cd = o.loc_cd) AS invoices
FROM (SELECT DISTINCT dealer_map_cd, loc_cd, state_cd, region_cd FROM dealer_outlets) o""")

TEHSIL_EXECUTIVE_COUNT_VIEW = """
SELECT t.tehsil_cd,
  (SELECT count(DISTINCT s.emp_cd) FROM dealer_staff s
   WHERE s.tehsil_cd = t.tehsil_cd AND s.leaving_date IS NULL
     AND s.desg_cd IN (SELECT desg_cd FROM designations WHERE desig_group = 'RURAL')) AS executives
FROM (SELECT DISTINCT tehsil_cd FROM geo_tehsils) t"""

STATE_REPORT_SUMMARY = _with("""
, per_village AS (SELECT village_cd, count(*) AS n FROM pairs GROUP BY 1),
sv AS (SELECT DISTINCT state_cd, village_cd FROM geo_villages WHERE village_cd IS NOT NULL)
SELECT st.state_cd,
  (SELECT count(*) FROM sv WHERE sv.state_cd = st.state_cd) AS villages,
  (SELECT count(*) FROM sv JOIN per_village p USING (village_cd) WHERE sv.state_cd = st.state_cd) AS covered,
  (SELECT coalesce(sum(p.n), 0) FROM sv JOIN per_village p USING (village_cd) WHERE sv.state_cd = st.state_cd)::BIGINT AS invoices
FROM (SELECT DISTINCT state_cd FROM geo_states) st""")

REGION_REPORT_SUMMARY = _with("""
, per_village AS (SELECT village_cd, count(*) AS n FROM pairs GROUP BY 1),
sv AS (SELECT DISTINCT state_cd, village_cd FROM geo_villages WHERE village_cd IS NOT NULL),
ss AS (SELECT st.state_cd,
  (SELECT count(*) FROM sv WHERE sv.state_cd = st.state_cd) AS villages,
  (SELECT count(*) FROM sv JOIN per_village p USING (village_cd) WHERE sv.state_cd = st.state_cd) AS covered,
  (SELECT coalesce(sum(p.n), 0) FROM sv JOIN per_village p USING (village_cd) WHERE sv.state_cd = st.state_cd) AS invoices
  FROM (SELECT DISTINCT state_cd FROM geo_states) st)
SELECT r.region_cd,
  (SELECT count(*) FROM geo_states g WHERE g.region_cd = r.region_cd) AS states,
  (SELECT coalesce(sum(ss.villages), 0) FROM geo_states g JOIN ss USING (state_cd) WHERE g.region_cd = r.region_cd)::BIGINT AS villages,
  (SELECT coalesce(sum(ss.covered), 0) FROM geo_states g JOIN ss USING (state_cd) WHERE g.region_cd = r.region_cd)::BIGINT AS covered,
  (SELECT coalesce(sum(ss.invoices), 0) FROM geo_states g JOIN ss USING (state_cd) WHERE g.region_cd = r.region_cd)::BIGINT AS invoices
FROM (SELECT DISTINCT region_cd FROM geo_regions) r""")

MONTHLY_INVOICES_BY_DEALER = _with("""
SELECT dealer_map_cd, date_trunc('month', inv_date)::DATE AS month,
       count(*) FILTER (WHERE cancel_date IS NULL) AS sales,
       count(*) FILTER (WHERE cancel_date IS NOT NULL) AS cancelled
FROM live_invoices GROUP BY 1, 2""")

CANCELLATION_RATE_BY_OUTLET = _with("""
SELECT dealer_map_cd, loc_cd, count(*) AS invoices,
       count(*) FILTER (WHERE cancel_date IS NOT NULL) AS cancelled,
       count(*) FILTER (WHERE cancel_date IS NOT NULL) / count(*) AS rate
FROM live_invoices GROUP BY 1, 2""")

_LAGGED = """lagged AS (SELECT dealer_map_cd,
  (epoch_us(inv_date) - epoch_us(order_date)) / 1e6 / 86400.0 AS lag
  FROM sales WHERE inv_date IS NOT NULL AND order_date IS NOT NULL
   AND order_date >= TIMESTAMP '2000-01-01' AND dealer_map_cd IS NOT NULL)"""

ORDER_TO_INVOICE_LAG = _with(f"""
, {_LAGGED}
SELECT dealer_map_cd, count(*) AS sales, avg(lag) AS avg_lag_days, min(lag) AS min_lag_days,
       max(lag) AS max_lag_days FROM lagged GROUP BY 1""")

VILLAGE_PENETRATION_BY_TEHSIL = _with("""
, reached AS (SELECT DISTINCT village_cd FROM pairs WHERE village_cd IS NOT NULL),
tv AS (SELECT DISTINCT tehsil_cd, village_cd FROM geo_villages WHERE village_cd IS NOT NULL),
agg AS (SELECT tv.tehsil_cd, count(*) AS villages, count(r.village_cd) AS covered
        FROM tv LEFT JOIN reached r USING (village_cd) GROUP BY 1)
SELECT t.tehsil_cd, coalesce(a.villages, 0)::BIGINT AS villages, coalesce(a.covered, 0)::BIGINT AS covered,
       CASE WHEN coalesce(a.villages, 0) > 0 THEN a.covered / a.villages END AS penetration
FROM (SELECT DISTINCT tehsil_cd FROM geo_tehsils) t LEFT JOIN agg a USING (tehsil_cd)""")

TOP_VILLAGES_BY_STATE = _with("""
, c AS (SELECT state_cd, village_cd, count(*) AS sales FROM pairs
        WHERE state_cd IS NOT NULL AND village_cd IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY state_cd ORDER BY sales DESC, village_cd) AS rank FROM c)
SELECT state_cd, rank::INT AS rank, village_cd, sales FROM r WHERE rank <= 10""")

NEW_VILLAGES_PER_MONTH = _with("""
, f AS (SELECT village_cd, min(date_trunc('month', inv_date))::DATE AS month FROM pairs
        WHERE village_cd IS NOT NULL AND inv_date IS NOT NULL GROUP BY 1),
m AS (SELECT month, count(*) AS new_villages FROM f GROUP BY 1)
SELECT month, new_villages, sum(new_villages) OVER (ORDER BY month)::BIGINT AS cumulative_villages FROM m""")

STATE_MONTH_GROWTH = _with("""
, m AS (SELECT state_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS sales FROM pairs
        WHERE state_cd IS NOT NULL AND inv_date IS NOT NULL GROUP BY 1, 2)
SELECT a.state_cd, a.month, a.sales, coalesce(b.sales, 0) AS prev_sales,
       CASE WHEN coalesce(b.sales, 0) <> 0 THEN (a.sales - b.sales) / b.sales END AS growth
FROM m a LEFT JOIN m b ON a.state_cd = b.state_cd AND b.month = a.month - INTERVAL 1 MONTH""")

DEALER_RUNNING_TOTALS = _with("""
, d AS (SELECT dealer_map_cd, inv_date::DATE AS day, count(*) AS day_sales,
               sum(inv_amt)::DECIMAL(24,2) AS day_amount FROM sales
        WHERE dealer_map_cd IS NOT NULL AND inv_date IS NOT NULL GROUP BY 1, 2)
SELECT dealer_map_cd, day, day_sales, day_amount,
       sum(day_sales) OVER (PARTITION BY dealer_map_cd ORDER BY day)::BIGINT AS running_sales,
       sum(day_amount) OVER (PARTITION BY dealer_map_cd ORDER BY day)::DECIMAL(24,2) AS running_amount
FROM d""")

VARIANT_MIX_BY_REGION = _with("""
, places AS (SELECT DISTINCT dealer_map_cd, loc_cd, region_cd FROM dealer_outlets),
c AS (SELECT p.region_cd, s.variant_cd, count(*) AS sales FROM sales s
      LEFT JOIN places p ON s.dealer_map_cd = p.dealer_map_cd AND s.loc_cd = p.loc_cd GROUP BY 1, 2)
SELECT region_cd, variant_cd, sales, sales / sum(sales) OVER (PARTITION BY region_cd) AS share FROM c""")

COLOR_MIX_BY_VARIANT = _with("""
, c AS (SELECT variant_cd, ecolor_cd, count(*) AS sales FROM sales GROUP BY 1, 2)
SELECT variant_cd, ecolor_cd, sales, sales / sum(sales) OVER (PARTITION BY variant_cd) AS share FROM c""")

INVOICES_BY_DESIGNATION_GROUP = _with("""
, g AS (SELECT DISTINCT desg_cd, desig_group FROM designations
        WHERE desg_cd IS NOT NULL AND desig_group IS NOT NULL)
SELECT g.desig_group, count(*) AS sales FROM sales s LEFT JOIN g ON s.desg_cd = g.desg_cd GROUP BY 1""")

SALES_ROLLUP_REGION_STATE_DEALER = _with("""
, places AS (SELECT DISTINCT dealer_map_cd, loc_cd, region_cd, state_cd FROM dealer_outlets),
p AS (SELECT pl.region_cd, pl.state_cd, s.dealer_map_cd FROM sales s
      LEFT JOIN places pl ON s.dealer_map_cd = pl.dealer_map_cd AND s.loc_cd = pl.loc_cd)
SELECT region_cd, state_cd, dealer_map_cd, 0 AS level, count(*) AS sales FROM p GROUP BY 1, 2, 3
UNION ALL SELECT region_cd, state_cd, NULL, 1, count(*) FROM p GROUP BY 1, 2
UNION ALL SELECT region_cd, NULL, NULL, 2, count(*) FROM p GROUP BY 1
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) FROM p""")

VILLAGE_TYPE_MIX = _with("""
, c AS (SELECT state_cd, village_type, count(*) AS sales FROM pairs GROUP BY 1, 2)
SELECT state_cd, village_type, sales, sales / sum(sales) OVER (PARTITION BY state_cd) AS share FROM c""")

DEALER_GROUP_SHARE = _with("""
, c AS (SELECT state_cd, parent_group, count(*) AS sales FROM pairs WHERE state_cd IS NOT NULL GROUP BY 1, 2)
SELECT state_cd, parent_group, sales, sales / sum(sales) OVER (PARTITION BY state_cd) AS share,
       row_number() OVER (PARTITION BY state_cd ORDER BY sales DESC, parent_group NULLS LAST)::INT AS rank
FROM c""")

BOOKING_AMOUNT_BY_STATUS = _with("""
SELECT order_status, count(*) AS orders, sum(booking_amt)::DECIMAL(22,2) AS booking_total,
       avg(booking_amt::DOUBLE) AS booking_avg FROM live_orders GROUP BY 1""")

REPEATED_DELIVERY_REPORT = """
SELECT 'invoice_feed' AS feed, _commit_version, _change_type, dealer_map_cd, inv_num AS doc_num, copies
FROM (SELECT *, count(*) AS copies FROM invoice_feed GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'order_feed', _commit_version, _change_type, dealer_map_cd, order_num, copies
FROM (SELECT *, count(*) AS copies FROM order_feed GROUP BY ALL) WHERE copies > 1"""

INVOICE_KEY_COLLISIONS = f"""
WITH ins AS (SELECT DISTINCT {_INV_COLS} FROM invoice_feed WHERE _change_type = 'insert')
SELECT {', '.join(_INV_KEY)}, count(*) AS inserts,
       coalesce(list_sort(list(DISTINCT vin) FILTER (WHERE vin IS NOT NULL)), []) AS vins
FROM ins GROUP BY ALL HAVING count(*) > 1"""

ORDER_VILLAGE_CHECK = _with("""
SELECT o.parent_group, o.dealer_map_cd, o.loc_cd, o.comp_fa, o.order_num, o.village_cd,
  CASE WHEN o.village_cd IS NULL THEN 'null_village'
       WHEN NOT EXISTS (SELECT 1 FROM geo_villages v WHERE v.village_cd = o.village_cd) THEN 'unknown_village'
       WHEN o.tehsil_cd IS NULL OR NOT EXISTS (SELECT 1 FROM geo_villages v WHERE v.village_cd = o.village_cd
            AND v.tehsil_cd = o.tehsil_cd) THEN 'tehsil_mismatch'
       WHEN NOT EXISTS (SELECT 1 FROM geo_villages v WHERE v.village_cd = o.village_cd
            AND v.state_cd = o.state_cd) THEN 'state_mismatch' END AS problem
FROM live_orders o WHERE problem IS NOT NULL""")

ORPHAN_OUTLET_INVOICES = _with(f"""
SELECT {', '.join(_INV_KEY)}, inv_date FROM live_invoices i
WHERE NOT EXISTS (SELECT 1 FROM dealer_outlets d WHERE d.dealer_map_cd = i.dealer_map_cd AND d.loc_cd = i.loc_cd)""")

DUPLICATE_VIN_REPORT = _with("""
SELECT vin, count(*) AS invoices, count(DISTINCT dealer_map_cd) AS dealers FROM sales
WHERE vin IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""")

INVOICES_WITHOUT_ORDER = _with(f"""
SELECT {', '.join(_INV_KEY)}, order_num FROM sales s
WHERE NOT EXISTS (SELECT 1 FROM live_orders o WHERE s.parent_group = o.parent_group
  AND s.dealer_map_cd = o.dealer_map_cd AND s.loc_cd = o.loc_cd AND s.comp_fa = o.comp_fa
  AND s.order_num = o.order_num)""")

ORDERS_WITHOUT_INVOICE = _with(f"""
SELECT {', '.join(_ORD_KEY)}, state_cd, village_cd FROM live_orders o
WHERE NOT EXISTS (SELECT 1 FROM live_invoices s WHERE s.parent_group = o.parent_group
  AND s.dealer_map_cd = o.dealer_map_cd AND s.loc_cd = o.loc_cd AND s.comp_fa = o.comp_fa
  AND s.order_num = o.order_num)""")

LATE_INVOICE_ENTRIES = f"""
SELECT {', '.join(_INV_KEY)}, inv_date, _commit_timestamp,
       (epoch_us(_commit_timestamp) - epoch_us(inv_date)) / 1e6 / 86400.0 AS lag_days
FROM (SELECT DISTINCT * FROM invoice_feed WHERE _change_type = 'insert')
WHERE inv_date IS NOT NULL AND (epoch_us(_commit_timestamp) - epoch_us(inv_date)) / 1e6 > 2592000"""

VILLAGE_MASTER_DEDUP = """
WITH v AS (SELECT village_cd, regexp_replace(trim(village_desc, ' \t\n\r'), '\\s+', ' ', 'g') AS d,
                  tehsil_cd, state_cd FROM geo_villages WHERE village_cd IS NOT NULL)
SELECT village_cd, count(*) AS rows,
  CASE WHEN count(DISTINCT coalesce(d, chr(0))) = 1 THEN any_value(d) END AS village_desc,
  CASE WHEN count(DISTINCT coalesce(tehsil_cd, chr(0))) = 1 THEN any_value(tehsil_cd) END AS tehsil_cd,
  CASE WHEN count(DISTINCT coalesce(state_cd, chr(0))) = 1 THEN any_value(state_cd) END AS state_cd,
  count(DISTINCT coalesce(d, chr(0))) > 1 OR count(DISTINCT coalesce(tehsil_cd, chr(0))) > 1
   OR count(DISTINCT coalesce(state_cd, chr(0))) > 1 AS conflict
FROM v GROUP BY 1"""

DESIGNATION_CONFLICTS = """
SELECT desg_cd, count(DISTINCT principal_map_cd) AS principals, count(DISTINCT desg_desc) AS descs,
       coalesce(list_sort(list(DISTINCT desig_group) FILTER (WHERE desig_group IS NOT NULL)), []) AS groups
FROM designations WHERE desg_cd IS NOT NULL GROUP BY 1"""

STAFF_MASTER_CHECK = """
SELECT emp_cd, problem FROM (
  SELECT s.emp_cd,
    CASE WHEN s.reports_to = s.emp_cd THEN 'self_manager'
         WHEN s.reports_to IS NOT NULL AND s.reports_to NOT IN (SELECT emp_cd FROM dealer_staff WHERE emp_cd IS NOT NULL) THEN 'missing_manager'
         WHEN s.leaving_date < s.join_date THEN 'leaving_before_join'
         WHEN (s.active_yn = 'Y' AND s.leaving_date IS NOT NULL) OR (s.active_yn = 'N' AND s.leaving_date IS NULL) THEN 'flag_conflict'
    END AS problem
  FROM (SELECT DISTINCT * FROM dealer_staff) s) WHERE problem IS NOT NULL"""

HEADCOUNT_BY_DESIGNATION = """
SELECT s.desg_cd, count(DISTINCT s.emp_cd) AS headcount,
  coalesce((SELECT list_sort(list(DISTINCT d.desig_group)) FROM designations d
            WHERE d.desg_cd = s.desg_cd AND d.desig_group IS NOT NULL), []) AS groups
FROM dealer_staff s WHERE s.leaving_date IS NULL AND s.emp_cd IS NOT NULL GROUP BY s.desg_cd"""

PAYROLL_COST_BY_STATE = """
WITH lines AS (SELECT DISTINCT * FROM payroll_staff WHERE pay_status = 'PAID'),
loc AS (SELECT DISTINCT locn_cd, state_cd FROM payroll_locations WHERE locn_cd IS NOT NULL)
SELECT loc.state_cd, l.pay_month, count(*) AS lines, count(DISTINCT l.empl_no) AS employees,
       sum(l.gross_pay)::DECIMAL(22,2) AS gross
FROM lines l LEFT JOIN loc ON l.locn_cd = loc.locn_cd GROUP BY 1, 2"""

OUTLET_STAFF_COVERAGE = _with("""
, cur AS (SELECT DISTINCT emp_cd, dealer_map_cd, loc_cd,
                 desg_cd IN (SELECT desg_cd FROM designations WHERE desig_group = 'RURAL') AS rural
          FROM dealer_staff WHERE leaving_date IS NULL AND emp_cd IS NOT NULL)
SELECT o.dealer_map_cd, o.loc_cd,
  (SELECT count(DISTINCT emp_cd) FROM cur WHERE cur.dealer_map_cd = o.dealer_map_cd AND cur.loc_cd = o.loc_cd) AS staff,
  (SELECT count(DISTINCT emp_cd) FROM cur WHERE cur.dealer_map_cd = o.dealer_map_cd AND cur.loc_cd = o.loc_cd AND rural) AS rural_execs,
  (SELECT count(*) FROM sales s WHERE s.dealer_map_cd = o.dealer_map_cd AND s.loc_cd = o.loc_cd) AS sales
FROM (SELECT DISTINCT dealer_map_cd, loc_cd FROM dealer_outlets) o""")

STAFF_PAYROLL_RECONCILIATION = """
WITH s AS (SELECT DISTINCT emp_cd, lower(regexp_replace(trim(emp_name, ' \t\n\r'), '\\s+', ' ', 'g')) AS n
           FROM dealer_staff WHERE emp_cd IS NOT NULL),
p AS (SELECT dms_emp_cd AS emp_cd, lower(regexp_replace(trim(empl_name, ' \t\n\r'), '\\s+', ' ', 'g')) AS n
      FROM payroll_staff WHERE dms_emp_cd IS NOT NULL),
codes AS (SELECT emp_cd FROM s UNION SELECT emp_cd FROM p)
SELECT c.emp_cd,
  CASE WHEN c.emp_cd IN (SELECT emp_cd FROM s) AND c.emp_cd IN (SELECT emp_cd FROM p) THEN 'both'
       WHEN c.emp_cd IN (SELECT emp_cd FROM s) THEN 'staff_only' ELSE 'payroll_only' END AS status,
  CASE WHEN c.emp_cd IN (SELECT emp_cd FROM s) AND c.emp_cd IN (SELECT emp_cd FROM p)
       THEN EXISTS (SELECT 1 FROM s JOIN p ON s.emp_cd = p.emp_cd AND s.n = p.n WHERE s.emp_cd = c.emp_cd) END AS name_match,
  (SELECT count(*) FROM p WHERE p.emp_cd = c.emp_cd) AS payroll_lines
FROM codes c"""


FEED_QUARANTINE = f"""
WITH f AS (SELECT * FROM invoice_feed),
r AS (
  SELECT {', '.join(_INV_KEY)}, _change_type, _commit_version,
    list_sort(list_distinct(list_filter([
      CASE WHEN _change_type IS NULL THEN 'null_change_type' END,
      CASE WHEN _change_type NOT IN ('insert', 'update_preimage', 'update_postimage', 'delete')
           THEN 'unknown_change_type' END,
      CASE WHEN {' OR '.join(k + ' IS NULL' for k in _INV_KEY)} THEN 'null_key' END,
      CASE WHEN {' OR '.join(f"regexp_matches({k}, '^\\s|\\s$')" for k in _INV_KEY if k != 'dealer_map_cd')}
           THEN 'padded_key' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM dealer_outlets d WHERE d.dealer_map_cd = f.dealer_map_cd
                            AND d.loc_cd = f.loc_cd) THEN 'unknown_outlet' END,
      CASE WHEN _change_type = 'update_preimage' AND NOT EXISTS (
             SELECT 1 FROM invoice_feed p WHERE p._change_type = 'update_postimage'
               AND p._commit_version = f._commit_version
               AND {' AND '.join(f'p.{k} IS NOT DISTINCT FROM f.{k}' for k in _INV_KEY)})
           THEN 'orphan_preimage' END], lambda x: x IS NOT NULL))) AS reasons
  FROM f)
SELECT * FROM r WHERE len(reasons) > 0"""


OUTLET_MONTHLY_ACTIVITY = _with("""
, b AS (SELECT dealer_map_cd, loc_cd, date_trunc('month', order_date)::DATE AS month, count(*) AS n
        FROM live_orders WHERE dealer_map_cd IS NOT NULL AND loc_cd IS NOT NULL AND order_date IS NOT NULL
        GROUP BY 1, 2, 3),
s AS (SELECT dealer_map_cd, loc_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS n
      FROM live_invoices WHERE dealer_map_cd IS NOT NULL AND loc_cd IS NOT NULL AND cancel_date IS NULL
       AND inv_date IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT dealer_map_cd, loc_cd, date_trunc('month', cancel_date)::DATE AS month, count(*) AS n
      FROM live_invoices WHERE dealer_map_cd IS NOT NULL AND loc_cd IS NOT NULL AND cancel_date IS NOT NULL
      GROUP BY 1, 2, 3),
k AS (SELECT dealer_map_cd, loc_cd, month FROM b UNION SELECT dealer_map_cd, loc_cd, month FROM s
      UNION SELECT dealer_map_cd, loc_cd, month FROM c)
SELECT k.dealer_map_cd, k.loc_cd, k.month, coalesce(b.n, 0) AS bookings, coalesce(s.n, 0) AS sales,
       coalesce(c.n, 0) AS cancellations
FROM k LEFT JOIN b USING (dealer_map_cd, loc_cd, month) LEFT JOIN s USING (dealer_map_cd, loc_cd, month)
LEFT JOIN c USING (dealer_map_cd, loc_cd, month)""")

STALE_OPEN_BOOKINGS = _with("""
SELECT o.parent_group, o.dealer_map_cd, o.loc_cd, o.comp_fa, o.order_num, o.village_cd, o.order_date,
       o.booking_amt,
       (epoch_us((SELECT max(_commit_timestamp) FROM order_feed)) - epoch_us(o.order_date)) / 86400000000.0 AS age_days
FROM live_orders o
WHERE o.order_status = 'OPEN'
  AND NOT EXISTS (SELECT 1 FROM live_invoices i WHERE i.parent_group = o.parent_group
                  AND i.dealer_map_cd = o.dealer_map_cd AND i.loc_cd = o.loc_cd
                  AND i.comp_fa = o.comp_fa AND i.order_num = o.order_num)
  AND (epoch_us((SELECT max(_commit_timestamp) FROM order_feed)) - epoch_us(o.order_date)) / 86400000000.0 > 90""")


VILLAGE_BOOKING_FUNNEL = _with("""
, o AS (SELECT lo.*, EXISTS (SELECT 1 FROM live_invoices i WHERE i.parent_group = lo.parent_group
          AND i.dealer_map_cd = lo.dealer_map_cd AND i.loc_cd = lo.loc_cd AND i.comp_fa = lo.comp_fa
          AND i.order_num = lo.order_num) AS inv,
          (epoch_us((SELECT max(_commit_timestamp) FROM order_feed)) - epoch_us(lo.order_date)) / 86400000000.0 AS age
        FROM live_orders lo WHERE lo.tehsil_cd IS NOT NULL),
agg AS (SELECT tehsil_cd, count(*) AS bookings, count(*) FILTER (WHERE inv) AS invoiced,
               count(*) FILTER (WHERE order_status = 'OPEN' AND NOT inv AND age > 90) AS open_stale
        FROM o GROUP BY 1)
SELECT t.tehsil_cd, coalesce(a.bookings, 0) AS bookings, coalesce(a.invoiced, 0) AS invoiced,
       coalesce(a.open_stale, 0) AS open_stale,
       CASE WHEN coalesce(a.bookings, 0) > 0 THEN a.invoiced / a.bookings END AS conversion
FROM (SELECT DISTINCT tehsil_cd FROM geo_tehsils) t LEFT JOIN agg a USING (tehsil_cd)""")


VARIANT_CANCELLATION_TREND = _with("""
SELECT variant_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS invoices,
       count(*) FILTER (WHERE cancel_date IS NOT NULL) AS cancelled,
       count(*) FILTER (WHERE cancel_date IS NOT NULL) / count(*) AS cancel_share
FROM live_invoices WHERE inv_date IS NOT NULL GROUP BY 1, 2""")


STAFF_PRODUCTIVITY_BY_OUTLET = _with("""
, sold AS (SELECT dealer_map_cd, loc_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS sales
           FROM sales WHERE dealer_map_cd IS NOT NULL AND loc_cd IS NOT NULL AND inv_date IS NOT NULL
           GROUP BY 1, 2, 3),
execs AS (SELECT d.dealer_map_cd, d.loc_cd, d.month, count(DISTINCT s.emp_cd) AS n
          FROM (SELECT DISTINCT dealer_map_cd, loc_cd, month FROM sold) d
          JOIN dealer_staff s ON s.dealer_map_cd = d.dealer_map_cd AND s.loc_cd = d.loc_cd
          WHERE s.emp_cd IS NOT NULL AND s.join_date IS NOT NULL
            AND s.desg_cd IN (SELECT desg_cd FROM designations WHERE desig_group = 'SALES')
            AND date_trunc('month', s.join_date) <= d.month
            AND (s.leaving_date IS NULL OR date_trunc('month', s.leaving_date) >= d.month)
          GROUP BY 1, 2, 3)
SELECT sold.dealer_map_cd, sold.loc_cd, sold.month, sold.sales, coalesce(e.n, 0) AS executives,
       CASE WHEN coalesce(e.n, 0) > 0 THEN sold.sales / e.n END AS sales_per_executive
FROM sold LEFT JOIN execs e USING (dealer_map_cd, loc_cd, month)""")


ORDER_HISTORY_TABLE = f"""
WITH r AS (SELECT * FROM order_feed WHERE _change_type <> 'update_preimage'),
p AS (SELECT *, lead(v) OVER (PARTITION BY {', '.join(_ORD_KEY)} ORDER BY v) AS nv
      FROM (SELECT DISTINCT {', '.join(_ORD_KEY)}, _commit_version AS v FROM r) x),
t AS (SELECT _commit_version AS v, max(_commit_timestamp) AS ts FROM order_feed GROUP BY 1)
SELECT s.* EXCLUDE (_commit_version), p.v AS from_version, p.nv AS to_version,
       (SELECT ts FROM t WHERE t.v = p.v) AS valid_from, (SELECT ts FROM t WHERE t.v = p.nv) AS valid_to
FROM (SELECT DISTINCT * EXCLUDE (_change_type, _commit_timestamp) FROM r WHERE _change_type <> 'delete') s
JOIN p ON s._commit_version = p.v AND {' AND '.join(f's.{k} IS NOT DISTINCT FROM p.{k}' for k in _ORD_KEY)}"""

_AMENDED = [c.strip() for c in _INV_COLS.split(",") if c.strip() not in _INV_KEY] + ["inv_amt", "remarks", "modified_date"]

INVOICE_AMENDMENT_LOG = f"""
WITH u AS (SELECT DISTINCT * FROM invoice_feed WHERE _change_type IN ('update_preimage', 'update_postimage')),
g AS (SELECT {', '.join(_INV_KEY)}, _commit_version, max(_commit_timestamp) AS committed_at,
             count(*) = 2 AND count(DISTINCT _change_type) = 2 AS paired FROM u GROUP BY ALL),
b AS (SELECT * FROM u WHERE _change_type = 'update_preimage'),
a AS (SELECT * FROM u WHERE _change_type = 'update_postimage'),
m AS (SELECT g.*, b AS b, a AS a FROM g
      JOIN b ON g._commit_version = b._commit_version AND {' AND '.join(f'g.{k} IS NOT DISTINCT FROM b.{k}' for k in _INV_KEY)}
      JOIN a ON g._commit_version = a._commit_version AND {' AND '.join(f'g.{k} IS NOT DISTINCT FROM a.{k}' for k in _INV_KEY)}
      WHERE g.paired)
SELECT {', '.join(_INV_KEY)}, _commit_version, committed_at, NULL AS column_name, NULL AS old_value, NULL AS new_value
FROM g WHERE NOT paired
""" + "".join(f"""UNION ALL SELECT {', '.join(_INV_KEY)}, _commit_version, committed_at, '{c}', b.{c}::VARCHAR, a.{c}::VARCHAR
FROM m WHERE b.{c} IS DISTINCT FROM a.{c}
""" for c in _AMENDED)

PAYROLL_COST_PER_SALE = _with("""
, s AS (SELECT dealer_map_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS sales FROM sales GROUP BY 1, 2),
g AS (SELECT l.dealer_map_cd, p.pay_month AS month, sum(p.gross_pay) AS gross
      FROM (SELECT DISTINCT * FROM payroll_staff WHERE pay_status = 'PAID') p
      JOIN (SELECT DISTINCT locn_cd, dealer_map_cd FROM payroll_locations) l ON p.locn_cd = l.locn_cd GROUP BY 1, 2)
SELECT dealer_map_cd, month, coalesce(sales, 0) AS sales, gross, gross / nullif(sales, 0) AS cost_per_sale
FROM (SELECT * FROM s WHERE dealer_map_cd IS NOT NULL AND month IS NOT NULL)
FULL JOIN (SELECT * FROM g WHERE dealer_map_cd IS NOT NULL AND month IS NOT NULL) USING (dealer_map_cd, month)""")

PAYROLL_EMPLOYEE_LINKS = r"""
WITH s AS (SELECT emp_cd, dealer_map_cd, lower(regexp_replace(trim(emp_name), '\s+', ' ', 'g')) AS name
           FROM dealer_staff WHERE emp_cd IS NOT NULL),
p AS (SELECT *, lower(regexp_replace(trim(empl_name), '\s+', ' ', 'g')) AS name FROM payroll_staff WHERE empl_no IS NOT NULL),
linked AS (SELECT empl_no, count(DISTINCT s.emp_cd) AS n, min(s.emp_cd) AS code
           FROM p JOIN s ON p.dms_emp_cd = s.emp_cd AND p.name = s.name GROUP BY 1),
named AS (SELECT empl_no, count(DISTINCT s.emp_cd) AS n, min(s.emp_cd) AS code
          FROM p JOIN payroll_locations l ON p.locn_cd = l.locn_cd
          JOIN s ON s.dealer_map_cd = l.dealer_map_cd AND p.name = s.name
          WHERE empl_no NOT IN (SELECT empl_no FROM linked) GROUP BY 1)
SELECT e.empl_no, CASE WHEN coalesce(linked.n, named.n) = 1 THEN coalesce(linked.code, named.code) END AS emp_cd,
       CASE WHEN coalesce(linked.n, named.n) > 1 THEN 'ambiguous' WHEN linked.n = 1 THEN 'link'
            WHEN named.n = 1 THEN 'name' ELSE 'none' END AS method,
       coalesce(linked.n, named.n, 0) AS candidates
FROM (SELECT DISTINCT empl_no FROM p) e LEFT JOIN linked USING (empl_no) LEFT JOIN named USING (empl_no)"""

RURAL_EXECUTIVE_GAPS = f"""
WITH covered AS ({VILLAGE_COVERAGE_VIEW}), execs AS ({TEHSIL_EXECUTIVE_COUNT_VIEW}),
v AS (SELECT tehsil_cd, village_cd, max(households) AS households FROM geo_villages
      WHERE village_type = 'R' AND village_cd IN (SELECT village_cd FROM covered WHERE NOT covered) GROUP BY 1, 2),
t AS (SELECT e.tehsil_cd, any_value(e.executives) AS executives, count(v.village_cd) AS uncovered,
             coalesce(sum(v.households), 0)::BIGINT AS households
      FROM execs e LEFT JOIN v ON v.tehsil_cd = e.tehsil_cd GROUP BY 1)
SELECT *, households / (executives + 1) AS need,
       row_number() OVER (ORDER BY households / (executives + 1) DESC, tehsil_cd)::INT AS priority FROM t"""


BOOKING_WAIT_CURVE = _with("""
, first_invoice AS (SELECT parent_group, dealer_map_cd, loc_cd, comp_fa, order_num, min(inv_date) AS at
                    FROM sales WHERE inv_date IS NOT NULL GROUP BY ALL),
newest AS (SELECT max(t) AS t FROM (SELECT max(_commit_timestamp) AS t FROM order_feed
                                    UNION ALL SELECT max(_commit_timestamp) FROM invoice_feed)),
b AS (SELECT variant_cd, i.at IS NOT NULL AS done, greatest(0, (epoch_us(coalesce(
             i.at, CASE WHEN order_status = 'CANCELLED' THEN _commit_timestamp AT TIME ZONE 'UTC' END,
             newest.t AT TIME ZONE 'UTC')) - epoch_us(order_date)) // 86400000000) AS days
      FROM live_orders o CROSS JOIN newest
      LEFT JOIN first_invoice i USING (parent_group, dealer_map_cd, loc_cd, comp_fa, order_num)
      WHERE order_date >= TIMESTAMP '2000-01-01'),
d AS (SELECT variant_cd, days, count(*) AS n, count_if(done) AS invoiced FROM b GROUP BY 1, 2),
w AS (SELECT variant_cd, days, invoiced, sum(n) OVER (PARTITION BY variant_cd ORDER BY days DESC)::BIGINT AS waiting FROM d)
SELECT variant_cd, days, waiting, invoiced::BIGINT AS invoiced,
       product(1 - invoiced / waiting) OVER (PARTITION BY variant_cd ORDER BY days) AS still_waiting
FROM w WHERE invoiced > 0""")

# The state at every close is computed anew and compared with the one a month earlier.
SALES_RESTATEMENT_BY_CLOSE = """
WITH f AS (SELECT DISTINCT * FROM invoice_feed WHERE _change_type <> 'update_preimage'),
closes AS (SELECT unnest(generate_series(
             (SELECT date_trunc('month', min(_commit_timestamp) AT TIME ZONE 'UTC') FROM f),
             (SELECT date_trunc('month', max(_commit_timestamp) AT TIME ZONE 'UTC') + INTERVAL 1 MONTH FROM f),
             INTERVAL 1 MONTH)) AS c),
r AS (SELECT c, f.*, rank() OVER (PARTITION BY c, parent_group, dealer_map_cd, loc_cd, comp_fa, inv_num, inv_type
                                  ORDER BY _commit_version DESC) AS age
      FROM f JOIN closes ON f._commit_timestamp AT TIME ZONE 'UTC' < c),
s AS (SELECT c, dealer_map_cd, date_trunc('month', inv_date)::DATE AS month, count(*) AS sales
      FROM r WHERE age = 1 AND _change_type <> 'delete' AND cancel_date IS NULL GROUP BY ALL),
g AS (SELECT groups.*, closes.c, coalesce(s.sales, 0) AS sales
      FROM (SELECT DISTINCT dealer_map_cd, month FROM s) groups CROSS JOIN closes
      LEFT JOIN s ON s.c = closes.c AND s.dealer_map_cd IS NOT DISTINCT FROM groups.dealer_map_cd
                 AND s.month IS NOT DISTINCT FROM groups.month)
SELECT dealer_map_cd, month, c::DATE AS close_date, sales,
       sales - coalesce(lag(sales) OVER (PARTITION BY dealer_map_cd, month ORDER BY c), 0) AS change
FROM g QUALIFY change <> 0"""

VILLAGE_DEALER_ASSIGNMENT = _with("""
, v AS (SELECT village_cd, min(tehsil_cd) AS tehsil_cd, min(state_cd) AS state_cd
        FROM geo_villages WHERE village_cd IS NOT NULL GROUP BY 1),
p AS (SELECT v.*, dealer_map_cd FROM pairs JOIN v USING (village_cd)),
areas AS (SELECT 'village' AS level, village_cd AS area, dealer_map_cd, count(*) AS n FROM p GROUP BY ALL
          UNION ALL SELECT 'tehsil', tehsil_cd, dealer_map_cd, count(*) FROM p GROUP BY ALL
          UNION ALL SELECT 'state', state_cd, dealer_map_cd, count(*) FROM p GROUP BY ALL),
best AS (SELECT * FROM areas WHERE area IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY level, area ORDER BY n DESC, dealer_map_cd) = 1)
SELECT v.village_cd, coalesce(a.dealer_map_cd, b.dealer_map_cd, c.dealer_map_cd) AS dealer_map_cd,
       coalesce(a.level, b.level, c.level, 'none') AS level, coalesce(a.n, b.n, c.n, 0) AS sales
FROM v LEFT JOIN best a ON a.level = 'village' AND a.area = v.village_cd
LEFT JOIN best b ON b.level = 'tehsil' AND b.area = v.tehsil_cd
LEFT JOIN best c ON c.level = 'state' AND c.area = v.state_cd""")


# Query name -> reference SQL, for the jobs whose results SQL states exactly.
ORACLE_SQL = {
    "extract_invoice_latest_commit": EXTRACT_INVOICE_LATEST_COMMIT,
    "extract_order_latest_commit": EXTRACT_ORDER_LATEST_COMMIT,
    "apply_invoice_changes": APPLY_INVOICE_CHANGES,
    "apply_order_changes": APPLY_ORDER_CHANGES,
    "invoice_state_as_of": INVOICE_STATE_AS_OF_HALF,
    "change_feed_range_scan": CHANGE_FEED_RANGE_NEWER_HALF,
    "replay_commits_in_order": REPLAY_COMMITS_IN_ORDER,
    "latest_invoice_per_key": LATEST_INVOICE_PER_KEY,
    "commit_change_counts": COMMIT_CHANGE_COUNTS,
    "latest_commit_version": LATEST_COMMIT_VERSION,
    "commit_activity_by_hour": COMMIT_ACTIVITY_BY_HOUR,
    "invoice_detail_view": INVOICE_DETAIL_VIEW,
    "village_coverage_view": VILLAGE_COVERAGE_VIEW,
    "outlet_summary_view": OUTLET_SUMMARY_VIEW,
    "tehsil_executive_count_view": TEHSIL_EXECUTIVE_COUNT_VIEW,
    "state_report_summary": STATE_REPORT_SUMMARY,
    "region_report_summary": REGION_REPORT_SUMMARY,
    "monthly_invoices_by_dealer": MONTHLY_INVOICES_BY_DEALER,
    "cancellation_rate_by_outlet": CANCELLATION_RATE_BY_OUTLET,
    "order_to_invoice_lag": ORDER_TO_INVOICE_LAG,
    "village_penetration_by_tehsil": VILLAGE_PENETRATION_BY_TEHSIL,
    "top_villages_by_state": TOP_VILLAGES_BY_STATE,
    "new_villages_per_month": NEW_VILLAGES_PER_MONTH,
    "state_month_growth": STATE_MONTH_GROWTH,
    "dealer_running_totals": DEALER_RUNNING_TOTALS,
    "variant_mix_by_region": VARIANT_MIX_BY_REGION,
    "color_mix_by_variant": COLOR_MIX_BY_VARIANT,
    "invoices_by_designation_group": INVOICES_BY_DESIGNATION_GROUP,
    "sales_rollup_region_state_dealer": SALES_ROLLUP_REGION_STATE_DEALER,
    "village_type_mix": VILLAGE_TYPE_MIX,
    "dealer_group_share": DEALER_GROUP_SHARE,
    "booking_amount_by_status": BOOKING_AMOUNT_BY_STATUS,
    "repeated_delivery_report": REPEATED_DELIVERY_REPORT,
    "invoice_key_collisions": INVOICE_KEY_COLLISIONS,
    "order_village_check": ORDER_VILLAGE_CHECK,
    "orphan_outlet_invoices": ORPHAN_OUTLET_INVOICES,
    "duplicate_vin_report": DUPLICATE_VIN_REPORT,
    "invoices_without_order": INVOICES_WITHOUT_ORDER,
    "orders_without_invoice": ORDERS_WITHOUT_INVOICE,
    "late_invoice_entries": LATE_INVOICE_ENTRIES,
    "village_master_dedup": VILLAGE_MASTER_DEDUP,
    "designation_conflicts": DESIGNATION_CONFLICTS,
    "staff_master_check": STAFF_MASTER_CHECK,
    "headcount_by_designation": HEADCOUNT_BY_DESIGNATION,
    "payroll_cost_by_state": PAYROLL_COST_BY_STATE,
    "outlet_staff_coverage": OUTLET_STAFF_COVERAGE,
    "staff_payroll_reconciliation": STAFF_PAYROLL_RECONCILIATION,
    "feed_quarantine": FEED_QUARANTINE,
    "outlet_monthly_activity": OUTLET_MONTHLY_ACTIVITY,
    "stale_open_bookings": STALE_OPEN_BOOKINGS,
    "village_booking_funnel": VILLAGE_BOOKING_FUNNEL,
    "variant_cancellation_trend": VARIANT_CANCELLATION_TREND,
    "staff_productivity_by_outlet": STAFF_PRODUCTIVITY_BY_OUTLET,
    "order_history_table": ORDER_HISTORY_TABLE,
    "invoice_amendment_log": INVOICE_AMENDMENT_LOG,
    "payroll_cost_per_sale": PAYROLL_COST_PER_SALE,
    "payroll_employee_links": PAYROLL_EMPLOYEE_LINKS,
    "rural_executive_gaps": RURAL_EXECUTIVE_GAPS,
    "booking_wait_curve": BOOKING_WAIT_CURVE,
    "sales_restatement_by_close": SALES_RESTATEMENT_BY_CLOSE,
    "village_dealer_assignment": VILLAGE_DEALER_ASSIGNMENT,
}
