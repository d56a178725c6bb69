"""Reference SQL (DuckDB dialect) stating what several reports return.

Each constant is a plain SQL statement over views named like the tables
(categories, products, customers, order_headers, order_details). The tests
run them in DuckDB and compare the results with the Spark jobs row for row.
Line revenue is ``unit_price * quantity * (1 - discount)`` on decimals, so
the sums are exact in both engines.
"""

_LINE = "d.unit_price * d.quantity * (1 - d.discount)"


def _money(expr: str, precision: int = 12) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL({precision},2))"


def _days(start: str, end: str) -> str:
    return f"CAST(date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE)) AS INTEGER)"


REVENUE_BY_CATEGORY = f"""
SELECT c.category_name AS CategoryName, {_money(f"sum({_LINE})")} AS TotalRevenue
FROM order_details d
JOIN products p ON p.product_id = d.product_id
JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_name
ORDER BY TotalRevenue DESC NULLS LAST, CategoryName
"""

CUSTOMER_LIFETIME_VALUES = f"""
SELECT c.customer_id AS CustomerID, c.company_name AS CompanyName, c.contact_name AS ContactName,
       {_money(f"sum({_LINE})")} AS LifetimeOrderValue,
       CAST(max(o.order_date) AS DATE) AS MostRecentOrderDate,
       count(DISTINCT o.order_id) AS n_orders
FROM customers c
JOIN order_headers o ON o.customer_id = c.customer_id
JOIN order_details d ON d.order_id = o.order_id
GROUP BY c.customer_id, c.company_name, c.contact_name
"""

TOP_CUSTOMERS = f"""
SELECT CustomerID, CompanyName, ContactName, LifetimeOrderValue, MostRecentOrderDate
FROM ({CUSTOMER_LIFETIME_VALUES}) v
ORDER BY LifetimeOrderValue DESC NULLS LAST, CustomerID
LIMIT 10
"""


def _delayed(threshold: int) -> str:
    days = _days("o.order_date", "o.shipped_date")
    return f"""
SELECT o.order_id AS OrderID, o.customer_id AS CustomerID, c.company_name AS CompanyName,
       CAST(o.order_date AS DATE) AS OrderDate, CAST(o.shipped_date AS DATE) AS ShippedDate,
       {days} AS DaysToShip, 'DELAYED' AS ShipmentStatus
FROM order_headers o
JOIN customers c ON c.customer_id = o.customer_id
WHERE o.shipped_date IS NOT NULL AND {days} > {threshold}
ORDER BY DaysToShip DESC, OrderID
"""


DELAYED_ORDERS = _delayed(7)
DELAYED_ORDERS_THRESHOLD_10 = _delayed(10)

_CATEGORISED = """
FROM order_details d
JOIN products p ON p.product_id = d.product_id
JOIN categories c ON c.category_id = p.category_id
"""

REVENUE_BY_CATEGORY_MONTH = f"""
SELECT c.category_name AS CategoryName, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       {_money(f"sum({_LINE})")} AS revenue
{_CATEGORISED}
JOIN order_headers o ON o.order_id = d.order_id
GROUP BY 1, 2
ORDER BY 1, 2
"""

REVENUE_BY_PRODUCT = f"""
SELECT p.product_id, p.product_name, p.category_id, {_money(f"sum({_LINE})")} AS revenue,
       CAST(sum(d.quantity) AS BIGINT) AS units, count(*) AS n_lines
FROM order_details d JOIN products p ON p.product_id = d.product_id
GROUP BY p.product_id, p.product_name, p.category_id
ORDER BY revenue DESC NULLS LAST, p.product_id
"""

TOP_PRODUCTS_BY_REVENUE = f"""
WITH r AS (
  SELECT p.product_id, p.product_name, {_money(f"sum({_LINE})")} AS revenue
  FROM order_details d JOIN products p ON p.product_id = d.product_id
  GROUP BY p.product_id, p.product_name)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue
FROM r ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_PER_YEAR = f"""
WITH r AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, c.customer_id,
         {_money(f"sum({_LINE})")} AS revenue
  FROM customers c
  JOIN order_headers o ON o.customer_id = c.customer_id
  JOIN order_details d ON d.order_id = o.order_id
  GROUP BY 1, 2),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_year
                                    ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank
  FROM r)
SELECT order_year, rank, customer_id AS CustomerID, revenue FROM k WHERE rank <= 10
ORDER BY order_year, rank
"""

PRODUCT_RANK_WITHIN_CATEGORY = f"""
WITH r AS (
  SELECT c.category_name AS CategoryName, p.product_id, {_money(f"sum({_LINE})")} AS revenue
  {_CATEGORISED}
  GROUP BY 1, 2)
SELECT CategoryName, product_id, revenue,
       CAST(rank() OVER (PARTITION BY CategoryName ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM r ORDER BY CategoryName, rank, product_id
"""

RUNNING_DAILY_REVENUE = f"""
WITH t AS (
  SELECT CAST(o.order_date AS DATE) AS order_day, sum({_LINE}) AS exact
  FROM order_details d JOIN order_headers o ON o.order_id = d.order_id
  GROUP BY 1)
SELECT order_day, {_money("exact")} AS revenue,
       {_money("coalesce(sum(exact) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)", 18)} AS cumulative_revenue
FROM t ORDER BY order_day
"""

CATEGORY_REVENUE_YOY = f"""
WITH r AS (
  SELECT c.category_name AS CategoryName, CAST(year(o.order_date) AS INTEGER) AS order_year,
         {_money(f"sum({_LINE})")} AS revenue
  {_CATEGORISED}
  JOIN order_headers o ON o.order_id = d.order_id
  GROUP BY 1, 2)
SELECT a.CategoryName, a.order_year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100 END
         AS growth_pct
FROM r a LEFT JOIN r b ON b.CategoryName = a.CategoryName AND b.order_year = a.order_year - 1
ORDER BY 1, 2
"""

DISCOUNT_EFFECT_BY_CATEGORY = f"""
SELECT c.category_name AS CategoryName,
       {_money("sum(d.unit_price * d.quantity)")} AS gross_revenue,
       {_money(f"sum({_LINE})")} AS net_revenue,
       {_money(f"sum(d.unit_price * d.quantity) - sum({_LINE})")} AS discount_amount
{_CATEGORISED}
GROUP BY 1
ORDER BY net_revenue DESC NULLS LAST, CategoryName
"""

CUSTOMER_ORDER_STATS = """
SELECT customer_id, count(*) AS n_orders, count(shipped_date) AS n_shipped,
       count(*) - count(shipped_date) AS n_unshipped,
       CAST(min(order_date) AS DATE) AS first_order_date,
       CAST(max(order_date) AS DATE) AS last_order_date
FROM order_headers WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY customer_id
"""

REVENUE_ROLLUP_CATEGORY_PRODUCT = f"""
SELECT CASE grouping(c.category_name, p.product_id) WHEN 0 THEN 'product'
                                                     WHEN 1 THEN 'category' ELSE 'total' END AS level,
       c.category_name AS CategoryName, p.product_id,
       {_money(f"sum({_LINE})", 18)} AS revenue
{_CATEGORISED}
GROUP BY ROLLUP (c.category_name, p.product_id)
ORDER BY CategoryName NULLS LAST, product_id NULLS LAST
"""

_SHIPPED = f"""
SELECT order_id, customer_id, order_date, CAST(date_trunc('month', order_date) AS DATE) AS month,
       {_days("order_date", "shipped_date")} AS days
FROM order_headers WHERE shipped_date IS NOT NULL
"""

MEDIAN_DAYS_TO_SHIP_BY_MONTH = f"""
SELECT month, count(*) AS n_shipped, CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days
FROM ({_SHIPPED}) s GROUP BY month ORDER BY month
"""

DAYS_TO_SHIP_HISTOGRAM = f"""
SELECT days AS DaysToShip, count(*) AS n_orders FROM ({_SHIPPED}) s GROUP BY days ORDER BY days
"""

DELAYED_ORDERS_BY_CUSTOMER = f"""
SELECT c.customer_id AS CustomerID, c.company_name AS CompanyName, count(*) AS n_shipped,
       count(*) FILTER (WHERE s.days > 7) AS n_delayed, CAST(max(s.days) AS INTEGER) AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE s.days > 7) AS DOUBLE) / count(*) AS delayed_share
FROM ({_SHIPPED}) s JOIN customers c ON c.customer_id = s.customer_id
GROUP BY 1, 2 ORDER BY 1
"""

DELAY_RATE_BY_MONTH = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       count(shipped_date) AS n_shipped,
       count(*) FILTER (WHERE shipped_date IS NOT NULL
                          AND {_days("order_date", "shipped_date")} > 7) AS n_delayed,
       CASE WHEN count(shipped_date) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE shipped_date IS NOT NULL
                                          AND {_days("order_date", "shipped_date")} > 7) AS DOUBLE)
                 / count(shipped_date) END AS delayed_share
FROM order_headers GROUP BY 1 ORDER BY 1
"""

UNSHIPPED_ORDERS = f"""
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       {_days("order_date", "DATE '2026-01-01'")} AS days_open
FROM order_headers WHERE shipped_date IS NULL
ORDER BY days_open DESC, order_id
"""

ORDERS_SHIPPED_BEFORE_ORDERED = f"""
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       CAST(shipped_date AS DATE) AS shipped_date, {_days("order_date", "shipped_date")} AS days_to_ship
FROM order_headers
WHERE shipped_date IS NOT NULL AND CAST(shipped_date AS DATE) < CAST(order_date AS DATE)
ORDER BY order_id
"""

ORDERS_WITHOUT_LINES = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       shipped_date IS NOT NULL AS shipped
FROM order_headers o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_id = o.order_id)
ORDER BY order_id
"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT customer_id, company_name, country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)
ORDER BY customer_id
"""

REPEAT_ORDER_INTERVALS = f"""
WITH o AS (
  SELECT order_id, customer_id, order_date,
         lag(order_id) OVER w AS previous_order_id, lag(order_date) OVER w AS previous_date
  FROM order_headers WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
SELECT order_id, customer_id, previous_order_id,
       {_days("previous_date", "order_date")} AS days_since_previous
FROM o WHERE previous_order_id IS NOT NULL ORDER BY order_id
"""

CUSTOMER_COHORT_RETENTION = """
WITH a AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM order_headers WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n_orders,
       count(DISTINCT customer_id) AS active_customers
FROM order_headers GROUP BY 1 ORDER BY 1
"""

ORDER_TOTALS = f"""
SELECT d.order_id, count(*) AS n_lines, CAST(sum(d.quantity) AS BIGINT) AS units,
       {_money(f"sum({_LINE})")} AS order_revenue
FROM order_details d GROUP BY d.order_id ORDER BY d.order_id
"""

_LINE_REASON = """
CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = d.order_id) THEN 'unknown_order'
     WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id) THEN 'unknown_product'
"""

ORDER_LINE_QUARANTINE = f"""
SELECT * FROM (
  SELECT d.order_id, d.product_id, d.unit_price, d.quantity, d.discount,
         {_LINE_REASON}
              WHEN d.unit_price IS NULL THEN 'no_price'
              WHEN d.unit_price < 0 THEN 'bad_price'
              WHEN d.quantity <= 0 THEN 'bad_quantity'
              WHEN d.discount < 0 OR d.discount > 1 THEN 'bad_discount' END AS reason
  FROM order_details d) q
WHERE reason IS NOT NULL
"""

UNMATCHED_ORDER_LINES = f"""
SELECT reason, count(*) AS n_lines, {_money("sum(line)")} AS revenue FROM (
  SELECT {_LINE} AS line,
         {_LINE_REASON}
              WHEN (SELECT p.category_id FROM products p WHERE p.product_id = d.product_id) IS NULL
                THEN 'null_category'
              WHEN NOT EXISTS (SELECT 1 FROM products p JOIN categories c
                                 ON c.category_id = p.category_id
                               WHERE p.product_id = d.product_id) THEN 'unknown_category' END
           AS reason
  FROM order_details d) q
WHERE reason IS NOT NULL GROUP BY reason ORDER BY reason
"""

REPEATED_ORDER_LINES = """
SELECT order_id, product_id, unit_price, quantity, discount, count(*) AS copies
FROM order_details GROUP BY ALL HAVING count(*) > 1
ORDER BY order_id, product_id, unit_price, quantity, discount
"""

CUSTOMER_KEY_NEAR_MATCHES = r"""
WITH u AS (
  SELECT customer_id AS order_customer_id, count(*) AS n_orders FROM order_headers o
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  GROUP BY 1)
SELECT u.order_customer_id, c.customer_id, u.n_orders
FROM u JOIN customers c
  ON lower(regexp_replace(c.customer_id, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(u.order_customer_id, '^\s+|\s+$', '', 'g'))
ORDER BY 1, 2
"""

PRODUCT_PAIRS_IN_ORDERS = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_details)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_REVENUE = f"""
SELECT CAST(o.order_date AS DATE) AS order_day, count(*) AS n_lines,
       {_money(f"sum({_LINE})")} AS revenue
FROM order_details d JOIN order_headers o ON o.order_id = d.order_id
GROUP BY 1 ORDER BY 1
"""

CUSTOMER_REVENUE_PARETO = f"""
WITH v AS (
  SELECT c.customer_id, sum({_LINE}) AS value
  FROM customers c
  JOIN order_headers o ON o.customer_id = c.customer_id
  JOIN order_details d ON d.order_id = o.order_id
  GROUP BY c.customer_id),
t AS (SELECT sum(value) AS total FROM v)
SELECT row_number() OVER (ORDER BY value DESC NULLS LAST, customer_id) AS position,
       customer_id AS CustomerID, {_money("value")} AS LifetimeOrderValue,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(coalesce(sum(value) OVER (ORDER BY value DESC NULLS LAST, customer_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                               0) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS cumulative_share
FROM v, t
ORDER BY position
"""

CATEGORY_REVENUE_SHARE = f"""
WITH r AS (
  SELECT c.category_name AS CategoryName, sum({_LINE}) AS exact
  {_CATEGORISED}
  GROUP BY 1),
t AS (SELECT sum(exact) AS total FROM r)
SELECT CategoryName, {_money("exact")} AS revenue,
       CASE WHEN t.total IS NULL OR t.total = 0 THEN NULL
            ELSE CAST(exact AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM r, t
ORDER BY revenue DESC NULLS LAST, CategoryName
"""

CATEGORY_NAME_COLLISIONS = r"""
SELECT lower(regexp_replace(category_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       list(category_id ORDER BY category_id) AS category_ids,
       CAST(count(DISTINCT category_name) AS INTEGER) AS n_spellings
FROM categories
GROUP BY 1
HAVING count(DISTINCT category_id) >= 2
ORDER BY 1
"""

# Why a landed response failed (null when readable): request error, no body,
# not a JSON object, or a rates value that is present but not an object.
_FETCH_REASON = """
CASE WHEN error IS NOT NULL THEN 'fetch_error'
     WHEN body IS NULL THEN 'no_body'
     WHEN NOT json_valid(body) THEN 'bad_json'
     WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
     WHEN json_exists(body, '$.rates') AND json_type(body, '$.rates') <> 'OBJECT' THEN 'bad_rates'
END
"""

_FETCHES = f"""
SELECT DISTINCT ON (fetch_id) fetch_id, rate_date, fetched_at, {_FETCH_REASON} AS reason
FROM rate_fetches
"""

_SNAPSHOTS = f"""
SELECT DISTINCT ON (rate_date) rate_date, fetch_id, reason IS NOT NULL AS failed
FROM ({_FETCHES}) f ORDER BY rate_date, fetched_at DESC, fetch_id DESC
"""

PAYLOAD_QUARANTINE = f"""
SELECT fetch_id, rate_date, fetched_at, reason FROM ({_FETCHES}) f
WHERE reason IS NOT NULL ORDER BY fetch_id
"""

RATES_AS_OF = f"""
WITH s AS ({_SNAPSHOTS}),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(rate_date) AS TIMESTAMP),
                                           CAST(max(rate_date) AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM s),
m AS (SELECT c.calendar_date,
             (SELECT max(rate_date) FROM s WHERE s.rate_date <= c.calendar_date) AS snapshot_date
      FROM cal c)
SELECT m.calendar_date, m.snapshot_date, s.fetch_id, s.failed
FROM m JOIN s ON s.rate_date = m.snapshot_date ORDER BY 1
"""

FETCH_ATTEMPTS_BY_DATE = f"""
WITH f AS ({_FETCHES}), s AS ({_SNAPSHOTS})
SELECT f.rate_date, count(*) AS n_fetches, count(*) FILTER (WHERE f.reason IS NOT NULL) AS n_failed,
       min(f.fetched_at) AS first_fetched_at, max(f.fetched_at) AS last_fetched_at,
       any_value(s.fetch_id) AS snapshot_fetch_id, any_value(s.failed) AS snapshot_failed
FROM f JOIN s ON s.rate_date = f.rate_date
GROUP BY f.rate_date ORDER BY 1
"""

LATE_SNAPSHOTS = f"""
WITH f AS ({_FETCHES}), s AS ({_SNAPSHOTS})
SELECT f.fetch_id, f.rate_date, f.fetched_at,
       CAST(date_diff('day', f.rate_date, CAST(f.fetched_at AS DATE)) AS INTEGER) AS days_late,
       f.fetch_id = s.fetch_id AS chosen, f.reason IS NOT NULL AS failed
FROM f JOIN s ON s.rate_date = f.rate_date
WHERE date_diff('day', f.rate_date, CAST(f.fetched_at AS DATE)) > 1
ORDER BY 1
"""

STALE_REPORT_DAYS = """
WITH d AS (SELECT DISTINCT rate_date FROM rate_fetches),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(rate_date) AS TIMESTAMP) + INTERVAL 1 DAY,
                                           CAST(max(rate_date) AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS report_date FROM d),
s AS (SELECT c.report_date,
             (SELECT max(rate_date) FROM d WHERE d.rate_date <= c.report_date) AS t,
             (SELECT max(rate_date) FROM d WHERE d.rate_date <= c.report_date - 1) AS y
      FROM cal c)
SELECT report_date, t AS today_snapshot_date, y AS yesterday_snapshot_date,
       coalesce(t = y, false) AS same_snapshot
FROM s WHERE t < report_date OR y < report_date - 1
ORDER BY report_date
"""

# Tracked rates of every readable snapshot, pegs applied. (DuckDB keeps the
# first of a key repeated inside one object; the tested tables repeat none.)
_SNAPSHOT_ROWS = f"""
SELECT DISTINCT ON (rate_date) rate_date, fetch_id, body, error, {_FETCH_REASON} AS reason
FROM rate_fetches ORDER BY rate_date, fetched_at DESC, fetch_id DESC
"""

_TRACKED_RATES = f"""
SELECT s.rate_date, t.currency, t.position, s.fetch_id,
       coalesce(t.peg_rate,
                CASE WHEN json_type(s.body, '$.rates."' || t.currency || '"')
                          IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     THEN CAST(json_extract(s.body, '$.rates."' || t.currency || '"') AS DOUBLE)
                END) AS rate
FROM ({_SNAPSHOT_ROWS}) s CROSS JOIN tracked_currencies t
WHERE s.reason IS NULL
"""

DAILY_SNAPSHOTS = f"""
SELECT rate_date, currency, rate, fetch_id FROM ({_TRACKED_RATES}) r
WHERE rate IS NOT NULL AND isfinite(rate)
ORDER BY rate_date, currency
"""


def _rate_ctes(report_dates: str) -> str:
    """CTEs for the report dates selected by ``report_dates`` (a query of report_date):
    s snapshots, r tracked rates, a as-of dates, ok runnable dates, h report rows."""
    return f"""
WITH s AS ({_SNAPSHOT_ROWS}),
r AS (SELECT * FROM ({_TRACKED_RATES}) x WHERE rate IS NOT NULL AND isfinite(rate)),
cal AS ({report_dates}),
a AS (SELECT c.report_date,
             (SELECT max(rate_date) FROM s WHERE s.rate_date <= c.report_date) AS td,
             (SELECT max(rate_date) FROM s WHERE s.rate_date <= c.report_date - 1) AS yd
      FROM cal c),
ok AS (SELECT a.* FROM a JOIN s st ON st.rate_date = a.td JOIN s sy ON sy.rate_date = a.yd
       WHERE st.reason IS NULL AND sy.reason IS NULL),
m AS (SELECT ok.report_date, t.currency, t.position, t.rate AS t, y.rate AS y,
             CASE WHEN y.rate = 0 THEN 0.0 ELSE (t.rate - y.rate) / y.rate * 100 END AS ch
      FROM ok JOIN r t ON t.rate_date = ok.td
              JOIN r y ON y.rate_date = ok.yd AND y.currency = t.currency),
h AS (SELECT report_date, currency AS Currency,
             CAST(printf('%.6f', t) AS DOUBLE) + 0.0 AS Today_Rate_USD,
             CAST(printf('%.6f', y) AS DOUBLE) + 0.0 AS Yesterday_Rate_USD,
             CAST(printf('%.4f', ch) AS DOUBLE) + 0.0 AS Pct_Change,
             CASE WHEN abs(ch) > 0.5 THEN 'Yes' ELSE 'No' END AS Significant,
             position
      FROM m)"""


def _rate_rows(report_dates: str) -> str:
    return _rate_ctes(report_dates) + "\nSELECT * FROM h"


def _rate_errors(report_dates: str) -> str:
    """CTEs as in :func:`_rate_ctes` plus e: error records with an ordering key."""
    return _rate_ctes(report_dates) + """,
e AS (
  SELECT a.report_date, 'today_fetch' AS kind, CAST(NULL AS VARCHAR) AS currency,
         'Today fetch error: ' || coalesce(st.error, CASE WHEN a.td IS NULL THEN 'no snapshot'
                                                          ELSE 'unreadable body' END) AS message,
         0 AS seq
  FROM a LEFT JOIN s st ON st.rate_date = a.td
  WHERE a.td IS NULL OR st.reason IS NOT NULL
  UNION ALL
  SELECT a.report_date, 'yesterday_fetch', CAST(NULL AS VARCHAR),
         'Yesterday fetch error: ' || coalesce(sy.error, CASE WHEN a.yd IS NULL THEN 'no snapshot'
                                                              ELSE 'unreadable body' END),
         1
  FROM a LEFT JOIN s sy ON sy.rate_date = a.yd
  WHERE a.yd IS NULL OR sy.reason IS NOT NULL
  UNION ALL
  SELECT ok.report_date, 'missing', tc.currency, 'Missing data for ' || tc.currency,
         tc.position + 2
  FROM ok CROSS JOIN tracked_currencies tc
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.rate_date = ok.td AND r.currency = tc.currency)
     OR NOT EXISTS (SELECT 1 FROM r WHERE r.rate_date = ok.yd AND r.currency = tc.currency))"""


_HISTORY_DATES = """
SELECT CAST(unnest(generate_series(CAST(min(rate_date) AS TIMESTAMP) + INTERVAL 1 DAY,
                                   CAST(max(rate_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
       AS report_date FROM rate_fetches
"""

_REPORT_COLUMNS = "Currency, Today_Rate_USD, Yesterday_Rate_USD, Pct_Change, Significant"

RATE_HISTORY = f"""
SELECT report_date, {_REPORT_COLUMNS} FROM ({_rate_rows(_HISTORY_DATES)}) h
ORDER BY report_date, position
"""

SIGNIFICANT_MOVES = f"""
SELECT report_date, {_REPORT_COLUMNS} FROM ({_rate_rows(_HISTORY_DATES)}) h
WHERE Significant = 'Yes' ORDER BY report_date, position
"""

RATE_REPORT = f"""
SELECT {_REPORT_COLUMNS} FROM ({_rate_rows("SELECT DATE '2025-06-16' AS report_date")}) h
ORDER BY position
"""

RATE_REPORT_LATEST = f"""
SELECT {_REPORT_COLUMNS}
FROM ({_rate_rows("SELECT max(rate_date) AS report_date FROM rate_fetches")}) h
ORDER BY position
"""

RATE_ERRORS = f"""
{_rate_errors(_HISTORY_DATES)}
SELECT report_date, kind, currency, message FROM e ORDER BY report_date, seq
"""

def _run_summary(report_dates: str) -> str:
    return f"""
{_rate_errors(report_dates)}
SELECT a.report_date,
       CASE WHEN a.report_date IN (SELECT report_date FROM ok) THEN 'ok' ELSE 'aborted' END AS status,
       (SELECT count(*) FROM h WHERE h.report_date = a.report_date) AS n_rows,
       coalesce((SELECT string_agg(Currency, ', ' ORDER BY position) FROM h
                 WHERE h.report_date = a.report_date), 'None') AS currencies,
       coalesce((SELECT string_agg(Currency, ', ' ORDER BY position) FROM h
                 WHERE h.report_date = a.report_date AND Significant = 'Yes'), 'None')
         AS significant,
       coalesce((SELECT string_agg(message, ', ' ORDER BY seq) FROM e
                 WHERE e.report_date = a.report_date), 'None') AS errors
FROM a ORDER BY a.report_date
"""


RUN_SUMMARY = _run_summary(_HISTORY_DATES)
RUN_SUMMARY_LATEST = _run_summary("SELECT max(rate_date) AS report_date FROM rate_fetches")

PCT_CHANGE_HISTOGRAM = f"""
{_rate_ctes(_HISTORY_DATES)}
SELECT currency, floor(ch / 0.25) * 0.25 AS bucket_low, count(*) AS n_days
FROM m GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_SIGNIFICANT_COUNTS = f"""
{_rate_ctes(_HISTORY_DATES)}
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, currency, count(*) AS n_days,
       count(*) FILTER (WHERE abs(ch) > 0.5) AS n_significant
FROM m GROUP BY 1, 2 ORDER BY 1, 2
"""

LARGEST_DAILY_MOVES = f"""
{_rate_ctes(_HISTORY_DATES)},
k AS (SELECT currency, report_date, ch,
             row_number() OVER (PARTITION BY currency ORDER BY abs(ch) DESC, report_date) AS n
      FROM m)
SELECT currency, CAST(n AS INTEGER) AS rank, report_date,
       CAST(printf('%.4f', ch) AS DOUBLE) + 0.0 AS pct_change
FROM k WHERE n <= 5 ORDER BY 1, 2
"""

SIGNIFICANT_MOVE_STREAKS = f"""
{_rate_ctes(_HISTORY_DATES)},
g AS (SELECT currency, report_date,
             report_date - CAST(row_number() OVER (PARTITION BY currency ORDER BY report_date)
                                AS INTEGER) AS island
      FROM m WHERE abs(ch) > 0.5)
SELECT currency, min(report_date) AS start_date, max(report_date) AS end_date,
       CAST(count(*) AS INTEGER) AS n_days
FROM g GROUP BY currency, island ORDER BY 1, 2
"""

CROSS_RATES = f"""
{_rate_ctes(_HISTORY_DATES)}
SELECT b.rate_date, b.currency AS base, q.currency AS quote,
       CASE WHEN b.rate = 0 THEN NULL ELSE q.rate / b.rate END AS rate
FROM r b JOIN r q ON q.rate_date = b.rate_date AND q.currency <> b.currency
ORDER BY 1, 2, 3
"""

ORDER_VALUES_AS_OF_RATE = f"""
WITH s AS ({_SNAPSHOT_ROWS}),
o AS (SELECT d.order_id, CAST(any_value(h.order_date) AS DATE) AS order_day,
             sum({_LINE}) AS exact
      FROM order_details d JOIN order_headers h ON h.order_id = d.order_id
      GROUP BY d.order_id),
v AS (SELECT o.*, (SELECT max(rate_date) FROM s WHERE s.rate_date <= o.order_day) AS snapshot_date
      FROM o),
e AS (SELECT rate_date,
             CASE WHEN reason IS NULL AND json_type(body, '$.rates.EUR') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  THEN CAST(json_extract(body, '$.rates.EUR') AS DOUBLE) END AS x
      FROM s)
SELECT v.order_id, {_money("v.exact")} AS order_revenue, v.snapshot_date,
       CASE WHEN isfinite(e.x) THEN e.x END AS eur_rate,
       CAST({_money("v.exact")} AS DOUBLE) * CASE WHEN isfinite(e.x) THEN e.x END AS value_eur
FROM v LEFT JOIN e ON e.rate_date = v.snapshot_date
ORDER BY 1
"""

# Every finite numeric rates entry of every readable, distinct response.
_FETCH_ENTRIES = f"""
SELECT fetch_id, rate_date, fetched_at, currency, rate FROM (
  SELECT fetch_id, rate_date, fetched_at, currency,
         CASE WHEN json_type(body, '$.rates."' || currency || '"') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.rates."' || currency || '"') AS DOUBLE) END AS rate
  FROM (SELECT fetch_id, rate_date, fetched_at, body,
               unnest(json_keys(body, '$.rates')) AS currency
        FROM (SELECT DISTINCT ON (fetch_id) fetch_id, rate_date, fetched_at, body,
                     {_FETCH_REASON} AS reason
              FROM rate_fetches) f
        WHERE reason IS NULL AND json_exists(body, '$.rates')) k) v
WHERE rate IS NOT NULL AND isfinite(rate)
"""

RATE_PAYLOAD_INGEST = f"""
SELECT * FROM ({_FETCH_ENTRIES}) x ORDER BY fetch_id, currency
"""

PEG_OVERRIDE_AUDIT = f"""
SELECT x.fetch_id, x.rate_date, x.currency, x.rate AS received_rate, t.peg_rate
FROM ({_FETCH_ENTRIES}) x JOIN tracked_currencies t ON t.currency = x.currency
WHERE t.peg_rate IS NOT NULL AND x.rate <> t.peg_rate
ORDER BY 1, 3
"""

UNTRACKED_CURRENCY_COUNTS = f"""
SELECT currency, count(DISTINCT fetch_id) AS n_fetches, min(rate_date) AS first_date,
       max(rate_date) AS last_date
FROM ({_FETCH_ENTRIES}) x
WHERE currency NOT IN (SELECT currency FROM tracked_currencies)
GROUP BY currency ORDER BY currency
"""

SNAPSHOT_REFETCH_CONFLICTS = f"""
SELECT rate_date, currency, count(*) AS n_fetches, min(rate) AS min_rate, max(rate) AS max_rate,
       CASE WHEN min(rate) = 0 THEN NULL
            ELSE (max(rate) - min(rate)) / abs(min(rate)) * 100 END AS spread_pct
FROM ({_FETCH_ENTRIES}) x
GROUP BY rate_date, currency
HAVING count(*) >= 2 AND min(rate) <> max(rate)
ORDER BY 1, 2
"""


def _plain(x: str, places: int) -> str:
    """Plain text of a rounded double: one to ``places`` decimals, no exponent."""
    trimmed = f"rtrim(printf('%.{places}f', {x}), '0')"
    return f"CASE WHEN right({trimmed}, 1) = '.' THEN {trimmed} || '0' ELSE {trimmed} END"


_RENDERED = f"""
{_plain("Today_Rate_USD", 6)} AS Today_Rate_USD,
{_plain("Yesterday_Rate_USD", 6)} AS Yesterday_Rate_USD,
{_plain("Pct_Change", 4)} AS Pct_Change, Significant
"""

RATE_REPORT_CSV_EXPORT = f"""
SELECT Currency, {_RENDERED}
FROM ({_rate_rows("SELECT DATE '2025-06-16' AS report_date")}) h
ORDER BY position
"""

RATE_HISTORY_CSV_EXPORT = f"""
SELECT report_date, Currency, {_RENDERED}
FROM ({_rate_rows(_HISTORY_DATES)}) h
ORDER BY report_date, position
"""
