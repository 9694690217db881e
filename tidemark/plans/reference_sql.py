"""Reference SQL for the batch queries, in plain SQL over the landed tables.

Each constant states what one query returns, written independently of the
DataFrame plans (window functions and GROUP BY instead of the struct-max and
salting the plans use), over views named ``order_events``,
``customer_changes``, ``product_changes`` and ``feed_lines``. The tests run
them in DuckDB and compare the results with the Spark jobs. Surrogate keys
are left out because the SQL engine has no XXH64; ids stand in for them.
"""

from __future__ import annotations


def _ts(col: str) -> str:
    """Feed timestamp text to an instant; zone-less text is UTC, anything else NULL."""
    iso = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"
    zone = r"'(Z|[+-]\d{2}:\d{2})$'"
    return (
        f"(CASE WHEN regexp_matches({col}, {iso}) THEN TRY_CAST("
        f"CASE WHEN regexp_matches({col}, {zone}) THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ) END)"
    )


def _utc_date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def _key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


VALID_ORDER_EVENTS = f"""
valid_order_events AS (
  SELECT order_id, order_item_id, customer_id, product_id, CAST(quantity AS INTEGER) AS quantity,
         {_ts('order_date')} AS order_date, item_status, {_ts('event_time')} AS event_time, source_file, landed_at
  FROM order_events
  WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
    AND item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'))"""

VALID_CUSTOMER_CHANGES = f"""
valid_customer_changes AS (
  SELECT customer_id, name, email, region, operation, {_ts('change_time')} AS change_time, source_file, landed_at
  FROM customer_changes
  WHERE customer_id IS NOT NULL AND operation IN ('APPEND', 'UPDATE', 'DELETE'))"""

VALID_PRODUCT_CHANGES = f"""
valid_product_changes AS (
  SELECT product_id, product_name, category, TRY_CAST(list_price AS DECIMAL(10,2)) AS list_price, operation,
         {_ts('change_time')} AS change_time, source_file, landed_at
  FROM product_changes
  WHERE product_id IS NOT NULL AND TRY_CAST(list_price AS DECIMAL(10,2)) > 0 AND operation IN ('APPEND', 'UPDATE'))"""

SILVER_ORDER_ITEMS = """
silver_order_items AS (
  SELECT order_item_id, order_id, customer_id, product_id, quantity, order_date, item_status, event_time
  FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY event_time DESC NULLS LAST,
          item_status DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST,
          product_id DESC NULLS LAST, order_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM valid_order_events) WHERE rn = 1)"""

SILVER_ORDERS = """
silver_orders AS (
  SELECT order_id, customer_id, min(order_date) AS order_date, count(*) AS item_count,
         count(*) FILTER (WHERE item_status = 'Delivered') AS delivered_item_count, max(event_time) AS updated_at,
         CASE WHEN count(*) FILTER (WHERE item_status = 'Delivered') = count(*) THEN 'Completed'
              WHEN count(*) FILTER (WHERE item_status = 'Returned') > 0 THEN 'Partially Returned'
              ELSE 'In Progress' END AS order_status
  FROM silver_order_items GROUP BY order_id, customer_id)"""

CUSTOMER_HISTORY = """
customer_survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, change_time
          ORDER BY (operation = 'DELETE') DESC, operation DESC NULLS LAST, name DESC NULLS LAST,
          email DESC NULLS LAST, region DESC NULLS LAST) AS rn FROM valid_customer_changes) WHERE rn = 1),
customer_history AS (
  SELECT customer_id, name, email, region, change_time, change_time AS __START_AT, __END_AT
  FROM (SELECT *, lead(change_time) OVER (PARTITION BY customer_id ORDER BY change_time ASC NULLS FIRST) AS __END_AT
        FROM customer_survivors) WHERE operation <> 'DELETE')"""

PRODUCT_HISTORY = """
product_survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, change_time
          ORDER BY operation DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
          list_price DESC NULLS LAST) AS rn FROM valid_product_changes) WHERE rn = 1),
product_history AS (
  SELECT product_id, product_name, category, list_price, change_time, change_time AS __START_AT,
         lead(change_time) OVER (PARTITION BY product_id ORDER BY change_time ASC NULLS FIRST) AS __END_AT
  FROM product_survivors)"""

DIMENSIONS = f"""
dim_customer AS (SELECT customer_id, name, email, region FROM customer_history WHERE __END_AT IS NULL),
dim_product AS (SELECT product_id, product_name, category, list_price FROM product_history WHERE __END_AT IS NULL),
dim_date AS (
  SELECT CAST(d AS DATE) AS calendar_date, {_key('d')} AS date_key, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2020-01-01' + INTERVAL 3653 DAY, INTERVAL 1 DAY) t(d))"""

FACT_ROWS = f"""
fact_rows AS (
  SELECT i.order_item_id, i.order_id, i.customer_id, i.product_id, i.order_date, i.quantity, i.item_status,
         o.order_status, c.customer_id AS dim_customer_id, p.product_id AS dim_product_id, p.list_price,
         i.quantity * p.list_price AS line_amount, {_key(_utc_date('i.order_date'))} AS order_date_key
  FROM silver_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customer c ON i.customer_id = c.customer_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id)"""

MONTHLY = """
monthly_product_sales AS (
  SELECT d.year, d.month, d.month_name, p.product_id, p.product_name, p.category,
         CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, sum(f.line_amount) AS total_revenue
  FROM fact_rows f JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.dim_product_id = p.product_id
  WHERE f.item_status = 'Delivered'
  GROUP BY d.year, d.month, d.month_name, p.product_id, p.product_name, p.category)"""

PIT = """
pit_rows AS (
  SELECT f.*, h.list_price AS pit_price, f.quantity * h.list_price AS pit_amount
  FROM fact_rows f LEFT JOIN product_history h ON f.product_id = h.product_id
   AND (h.__START_AT IS NULL OR h.__START_AT <= f.order_date) AND (h.__END_AT IS NULL OR f.order_date < h.__END_AT)),
monthly_sales_point_in_time AS (
  SELECT d.year, d.month, p.product_id, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
         sum(f.pit_amount) AS total_revenue
  FROM pit_rows f JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.dim_product_id = p.product_id
  WHERE f.item_status = 'Delivered' GROUP BY d.year, d.month, p.product_id)"""

ORDER_MODEL = ",".join(
    [VALID_ORDER_EVENTS, VALID_CUSTOMER_CHANGES, VALID_PRODUCT_CHANGES, SILVER_ORDER_ITEMS, SILVER_ORDERS,
     CUSTOMER_HISTORY, PRODUCT_HISTORY, DIMENSIONS, FACT_ROWS, MONTHLY, PIT]
)


def _with(body: str) -> str:
    return f"WITH {ORDER_MODEL}\n{body}"


def last_month_sales(as_of: str = "current_date") -> str:
    """Delivered units and revenue per product in the calendar month before ``as_of``."""
    lo = f"date_trunc('month', {as_of}) - INTERVAL 1 MONTH"
    hi = f"date_trunc('month', {as_of})"
    return f"""
  SELECT p.product_id, p.product_name, p.category, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
         sum(f.line_amount) AS total_revenue
  FROM fact_rows f JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.dim_product_id = p.product_id
  WHERE f.item_status = 'Delivered' AND d.calendar_date >= CAST({lo} AS DATE) AND d.calendar_date < CAST({hi} AS DATE)
  GROUP BY p.product_id, p.product_name, p.category"""


QUERIES = {
    "valid_order_events": _with("SELECT * FROM valid_order_events"),
    "valid_customer_changes": _with("SELECT * FROM valid_customer_changes"),
    "valid_product_changes": _with("SELECT * FROM valid_product_changes"),
    "silver_order_items": _with("SELECT * FROM silver_order_items"),
    "silver_orders": _with("SELECT * FROM silver_orders"),
    "customer_history": _with("SELECT * FROM customer_history"),
    "product_history": _with("SELECT * FROM product_history"),
    "dim_date": _with("SELECT * FROM dim_date"),
    "monthly_product_sales": _with("SELECT * FROM monthly_product_sales"),
    "monthly_sales_point_in_time": _with("SELECT * FROM monthly_sales_point_in_time"),
    "product_units_last_month": _with(
        f"SELECT product_id, product_name, category, total_units_sold FROM ({last_month_sales()})"
    ),
    "most_sold_product_last_month": _with(
        f"SELECT product_id, product_name, category, total_units_sold FROM ({last_month_sales()}) "
        "ORDER BY total_units_sold DESC, product_id LIMIT 1"
    ),
    "top5_products_last_month": _with(
        "SELECT CAST(row_number() OVER (ORDER BY total_units_sold DESC, product_id) AS INTEGER) AS rank, "
        f"product_id, product_name, category, total_units_sold FROM ({last_month_sales()}) "
        "ORDER BY total_units_sold DESC, product_id LIMIT 5"
    ),
    "top_product_by_revenue_last_month": _with(
        f"SELECT product_id, product_name, total_revenue FROM ({last_month_sales()}) "
        "ORDER BY total_revenue DESC, product_id LIMIT 1"
    ),
    "monthly_leaderboard": _with(
        "SELECT row_number() OVER (ORDER BY year DESC, month DESC, total_units_sold DESC, product_id) AS position, "
        "* FROM monthly_product_sales"
    ),
    "latest_month_best_seller": _with(
        "SELECT * FROM monthly_product_sales WHERE (year * 100 + month) = "
        "(SELECT max(year * 100 + month) FROM monthly_product_sales) ORDER BY total_units_sold DESC, product_id LIMIT 1"
    ),
    "monthly_category_sales": _with(
        "SELECT year, month, category, count(*) AS products, CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold, "
        "sum(total_revenue) AS total_revenue FROM monthly_product_sales GROUP BY year, month, category"
    ),
    "product_month_over_month": _with(
        "SELECT c.year, c.month, c.product_id, c.total_units_sold, COALESCE(p.total_units_sold, 0) AS prev_units_sold, "
        "c.total_units_sold - COALESCE(p.total_units_sold, 0) AS units_change FROM monthly_product_sales c "
        "LEFT JOIN monthly_product_sales p ON p.product_id = c.product_id "
        "AND p.year * 12 + p.month = c.year * 12 + c.month - 1"
    ),
    "price_restatement_by_month": _with(
        "SELECT COALESCE(c.year, p.year) AS year, COALESCE(c.month, p.month) AS month, c.current_revenue, "
        "p.point_in_time_revenue, c.current_revenue - p.point_in_time_revenue AS restatement FROM "
        "(SELECT year, month, sum(total_revenue) AS current_revenue FROM monthly_product_sales GROUP BY 1, 2) c "
        "FULL JOIN (SELECT year, month, sum(total_revenue) AS point_in_time_revenue "
        "FROM monthly_sales_point_in_time GROUP BY 1, 2) p ON c.year = p.year AND c.month = p.month"
    ),
    "monthly_region_sales_point_in_time": _with(
        f"SELECT CAST(year({_utc_date('f.order_date')}) AS INTEGER) AS year, "
        f"CAST(month({_utc_date('f.order_date')}) AS INTEGER) AS month, h.region, "
        "count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS total_units_sold, "
        "sum(f.line_amount) AS total_revenue FROM fact_rows f LEFT JOIN customer_history h "
        "ON f.customer_id = h.customer_id AND (h.__START_AT IS NULL OR h.__START_AT <= f.order_date) "
        "AND (h.__END_AT IS NULL OR f.order_date < h.__END_AT) "
        "WHERE f.item_status = 'Delivered' AND f.order_date IS NOT NULL GROUP BY 1, 2, 3"
    ),
    "top_customers_by_revenue": _with(
        "SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank, * FROM ("
        "SELECT c.customer_id, c.name, c.region, count(DISTINCT f.order_id) AS orders, "
        "CAST(sum(f.quantity) AS BIGINT) AS units, sum(f.line_amount) AS total_revenue FROM fact_rows f "
        "JOIN dim_customer c ON f.dim_customer_id = c.customer_id WHERE f.item_status = 'Delivered' "
        "AND f.line_amount IS NOT NULL GROUP BY 1, 2, 3) ORDER BY total_revenue DESC, customer_id LIMIT 100"
    ),
    "item_status_funnel": _with(
        "SELECT item_status, count(*) AS items, CAST(sum(quantity) AS BIGINT) AS units, "
        "count(DISTINCT order_id) AS orders FROM silver_order_items GROUP BY item_status"
    ),
    "order_status_summary": _with(
        "SELECT order_status, count(*) AS orders, CAST(sum(item_count) AS BIGINT) AS items, "
        "CAST(sum(delivered_item_count) AS BIGINT) AS delivered_items FROM silver_orders GROUP BY order_status"
    ),
    "daily_order_intake": _with(
        f"SELECT {_utc_date('order_date')} AS order_day, count(DISTINCT order_id) AS orders, count(*) AS items, "
        "CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_id) AS customers "
        "FROM silver_order_items WHERE order_date IS NOT NULL GROUP BY 1"
    ),
    "monthly_returns_by_product": _with(
        f"SELECT CAST(year({_utc_date('order_date')}) AS INTEGER) AS year, "
        f"CAST(month({_utc_date('order_date')}) AS INTEGER) AS month, product_id, "
        "CAST(COALESCE(sum(quantity) FILTER (WHERE item_status = 'Delivered'), 0) AS BIGINT) AS delivered_units, "
        "CAST(COALESCE(sum(quantity) FILTER (WHERE item_status = 'Returned'), 0) AS BIGINT) AS returned_units, "
        "CAST(COALESCE(sum(quantity) FILTER (WHERE item_status = 'Returned'), 0) AS DOUBLE) / sum(quantity) "
        "AS return_rate FROM silver_order_items WHERE item_status IN ('Delivered', 'Returned') "
        "AND order_date IS NOT NULL GROUP BY 1, 2, 3"
    ),
    "orphaned_open_orders": _with(
        "SELECT order_id, customer_id, order_date, item_count, delivered_item_count FROM silver_orders o "
        "WHERE order_status = 'In Progress' AND NOT EXISTS "
        "(SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id)"
    ),
    "orders_with_many_customers": _with(
        "SELECT order_id, count(DISTINCT customer_id) AS customers, "
        "list_sort(list(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL)) AS customer_ids, "
        "count(*) AS items FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY order_id "
        "HAVING count(DISTINCT customer_id) > 1"
    ),
    "fulfillment_latency": _with(
        "SELECT l.order_item_id, i.product_id, l.placed_at, l.delivered_at, "
        "(epoch_us(l.delivered_at) - epoch_us(l.placed_at)) / 3600000000.0 AS hours FROM ("
        "SELECT order_item_id, min(event_time) FILTER (WHERE item_status = 'Placed') AS placed_at, "
        "min(event_time) FILTER (WHERE item_status = 'Delivered') AS delivered_at FROM valid_order_events "
        "WHERE event_time IS NOT NULL GROUP BY order_item_id) l "
        "LEFT JOIN silver_order_items i ON l.order_item_id = i.order_item_id "
        "WHERE l.placed_at IS NOT NULL AND l.delivered_at IS NOT NULL"
    ),
    "price_change_log": _with(
        "SELECT product_id, __START_AT AS changed_at, prev AS old_price, list_price AS new_price, "
        "100.0 * CAST(list_price - prev AS DOUBLE) / CAST(prev AS DOUBLE) AS change_pct FROM ("
        "SELECT *, lag(list_price) OVER w AS prev, row_number() OVER w AS rn FROM product_history "
        "WINDOW w AS (PARTITION BY product_id ORDER BY __START_AT ASC NULLS FIRST)) "
        "WHERE rn > 1 AND list_price IS DISTINCT FROM prev"
    ),
    "customer_region_moves": _with(
        f"SELECT CAST(year({_utc_date('__START_AT')}) AS INTEGER) AS year, "
        f"CAST(month({_utc_date('__START_AT')}) AS INTEGER) AS month, prev AS from_region, region AS to_region, "
        "count(*) AS moves FROM (SELECT *, lag(region) OVER w AS prev, row_number() OVER w AS rn "
        "FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY __START_AT ASC NULLS FIRST)) "
        "WHERE rn > 1 AND region IS DISTINCT FROM prev AND __START_AT IS NOT NULL GROUP BY 1, 2, 3, 4"
    ),
    "customer_version_history": _with(
        "SELECT CAST(row_number() OVER (ORDER BY __START_AT ASC NULLS FIRST) AS INTEGER) AS version_no, "
        "customer_id, name, email, region, __START_AT, __END_AT FROM customer_history "
        "WHERE customer_id = 'C0000000001'"
    ),
    "customers_as_of": _with(
        "SELECT customer_id, name, email, region, __START_AT, __END_AT FROM customer_history "
        "WHERE (__START_AT IS NULL OR __START_AT <= now()) AND (__END_AT IS NULL OR now() < __END_AT)"
    ),
    "products_as_of": _with(
        "SELECT product_id, product_name, category, list_price, __START_AT, __END_AT FROM product_history "
        "WHERE (__START_AT IS NULL OR __START_AT <= now()) AND (__END_AT IS NULL OR now() < __END_AT)"
    ),
    "fact_orphan_keys": _with(
        "SELECT 'customer' AS entity, r.customer_id AS business_id, CASE WHEN r.customer_id IS NULL THEN 'null' "
        "WHEN r.customer_id IN (SELECT customer_id FROM customer_history) THEN 'deleted' ELSE 'unknown' END AS reason, "
        "r.items FROM (SELECT customer_id, count(*) AS items FROM silver_order_items GROUP BY 1) r "
        "WHERE r.customer_id IS NULL OR r.customer_id NOT IN (SELECT customer_id FROM dim_customer) "
        "UNION ALL SELECT 'product', r.product_id, CASE WHEN r.product_id IS NULL THEN 'null' "
        "WHEN r.product_id IN (SELECT product_id FROM product_history) THEN 'deleted' ELSE 'unknown' END, r.items "
        "FROM (SELECT product_id, count(*) AS items FROM silver_order_items GROUP BY 1) r "
        "WHERE r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM dim_product)"
    ),
}


def _feed_union(select_order: str, select_customer: str, select_product: str) -> str:
    return (
        f"SELECT 'order_events' AS feed, {select_order} FROM order_events UNION ALL "
        f"SELECT 'customer_changes', {select_customer} FROM customer_changes UNION ALL "
        f"SELECT 'product_changes', {select_product} FROM product_changes"
    )


_LAG = "epoch_us(landed_at) - epoch_us({seq})"
_BAND = (
    "CASE WHEN lag IS NULL THEN 'no time' WHEN lag < 0 THEN 'negative' WHEN lag < 3600000000 THEN 'under 1h' "
    "WHEN lag < 86400000000 THEN '1h to 1d' WHEN lag < 604800000000 THEN '1d to 7d' ELSE '7d or more' END"
)

QUERIES["landing_lag_report"] = (
    f"SELECT feed, {_BAND} AS band, count(*) AS rows FROM ("
    + _feed_union(
        _LAG.format(seq=_ts("event_time")) + " AS lag",
        _LAG.format(seq=_ts("change_time")),
        _LAG.format(seq=_ts("change_time")),
    )
    + ") GROUP BY 1, 2"
)

QUERIES["ingested_file_log"] = (
    "SELECT feed, source_file, min(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE ok) AS valid_rows "
    "FROM ("
    + _feed_union(
        "source_file, landed_at, COALESCE(order_item_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND "
        "item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned'), false) AS ok",
        "source_file, landed_at, COALESCE(customer_id IS NOT NULL AND operation IN ('APPEND', 'UPDATE', 'DELETE'), "
        "false)",
        "source_file, landed_at, COALESCE(product_id IS NOT NULL AND TRY_CAST(list_price AS DECIMAL(10,2)) > 0 AND "
        "operation IN ('APPEND', 'UPDATE'), false)",
    )
    + ") GROUP BY 1, 2"
)


def _dupes(feed: str, payload: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_payloads, "
        "CAST(sum(n) AS BIGINT) - count(*) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS repeated_payloads, "
        "count(*) FILTER (WHERE files > 1) AS relanded_payloads, CAST(sum(n) - sum(files) AS BIGINT) AS same_file_copies "
        f"FROM (SELECT {payload}, count(*) AS n, count(DISTINCT source_file) AS files FROM {feed} GROUP BY ALL)"
    )


QUERIES["duplicate_event_audit"] = " UNION ALL ".join(
    [
        _dupes(
            "order_events",
            "order_id, order_item_id, customer_id, product_id, quantity, order_date, item_status, event_time",
        ),
        _dupes("customer_changes", "customer_id, name, email, region, operation, change_time"),
        _dupes("product_changes", "product_id, product_name, category, list_price, operation, change_time"),
    ]
)


def _late(feed: str, view: str, key: str, seq: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, {_utc_date('e.landed_at')} AS landing_date, count(*) AS events, "
        f"count(*) FILTER (WHERE e.{seq} IS NOT NULL AND EXISTS (SELECT 1 FROM {view} o WHERE o.{key} = e.{key} "
        f"AND o.{seq} > e.{seq} AND o.landed_at < e.landed_at)) AS late_events FROM {view} e GROUP BY 1, 2"
    )


QUERIES["late_event_audit"] = _with(
    " UNION ALL ".join(
        [
            _late("order_events", "valid_order_events", "order_item_id", "event_time"),
            _late("customer_changes", "valid_customer_changes", "customer_id", "change_time"),
            _late("product_changes", "valid_product_changes", "product_id", "change_time"),
        ]
    )
)

_ORDER_RULES = [
    ("valid_order_item_id", "drop", "order_item_id IS NOT NULL"),
    ("valid_product_id", "drop", "product_id IS NOT NULL"),
    ("valid_quantity", "drop", "quantity > 0"),
    ("valid_item_status", "drop", "item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned')"),
    ("has_event_time", "warn", f"{_ts('event_time')} IS NOT NULL"),
]
_CUSTOMER_RULES = [
    ("valid_customer_id", "drop", "customer_id IS NOT NULL"),
    ("valid_operation", "drop", "operation IN ('APPEND', 'UPDATE', 'DELETE')"),
    ("has_change_time", "warn", f"{_ts('change_time')} IS NOT NULL"),
]
_PRODUCT_RULES = [
    ("valid_product_id", "drop", "product_id IS NOT NULL"),
    ("valid_list_price", "drop", "TRY_CAST(list_price AS DECIMAL(10,2)) > 0"),
    ("valid_operation", "drop", "operation IN ('APPEND', 'UPDATE')"),
]
_ROLLUP_RULES = [
    ("rollup_consistency", "fail", "delivered_item_count <= item_count"),
    ("known_order_status", "warn", "order_status IN ('Completed', 'Partially Returned', 'In Progress')"),
]
_MONTHLY_RULES = [("non_negative_units", "fail", "total_units_sold >= 0")]


def _rule_rows(dataset: str, table: str, rules) -> str:
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, '{name}' AS rule, '{sev}' AS severity, "
        f"count(*) FILTER (WHERE COALESCE({pred}, false)) AS passed, "
        f"count(*) FILTER (WHERE NOT COALESCE({pred}, false)) AS failed FROM {table}"
        for name, sev, pred in rules
    )


QUERIES["expectation_report"] = _with(
    " UNION ALL ".join(
        [
            _rule_rows("order_events", "order_events", _ORDER_RULES),
            _rule_rows("customer_changes", "customer_changes", _CUSTOMER_RULES),
            _rule_rows("product_changes", "product_changes", _PRODUCT_RULES),
            _rule_rows("orders", "silver_orders", _ROLLUP_RULES),
            _rule_rows("monthly_product_sales", "monthly_product_sales", _MONTHLY_RULES),
        ]
    )
)


def _failed(rules) -> str:
    parts = ", ".join(f"CASE WHEN NOT COALESCE({pred}, false) THEN '{name}' END" for name, sev, pred in rules)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


_ORDER_DROP = [r for r in _ORDER_RULES if r[1] == "drop"]
QUERIES["rejected_order_events"] = (
    "SELECT * FROM (SELECT order_id, order_item_id, customer_id, product_id, quantity, order_date, item_status, "
    f"event_time, source_file, landed_at, {_failed(_ORDER_DROP)} AS failed_rules FROM order_events) "
    "WHERE len(failed_rules) > 0"
)
QUERIES["rejected_change_events"] = (
    "SELECT * FROM (SELECT 'customer_changes' AS feed, customer_id AS entity_id, operation, change_time, source_file, "
    f"landed_at, {_failed([r for r in _CUSTOMER_RULES if r[1] == 'drop'])} AS failed_rules FROM customer_changes "
    "UNION ALL SELECT 'product_changes', product_id, operation, change_time, source_file, landed_at, "
    f"{_failed(_PRODUCT_RULES)} FROM product_changes) WHERE len(failed_rules) > 0"
)


def _history_audit(entity: str, table: str, key: str, values: list[str], latest: str) -> str:
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM o.{c}" for c in values)
    return f"""
  SELECT '{entity}' AS entity,
    (SELECT count(DISTINCT {key}) FROM {table}) AS keys,
    (SELECT count(*) FROM {table}) AS versions,
    (SELECT count(DISTINCT {key}) FROM {table} WHERE __END_AT IS NULL) AS open_keys,
    (SELECT count(*) FROM {table} a JOIN {table} b ON a.{key} = b.{key} AND a.rowid_ < b.rowid_
       AND COALESCE(a.__START_AT, TIMESTAMPTZ '0001-01-01 00:00:00+00') < COALESCE(b.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND COALESCE(b.__START_AT, TIMESTAMPTZ '0001-01-01 00:00:00+00') < COALESCE(a.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND COALESCE(a.__START_AT, TIMESTAMPTZ '0001-01-01 00:00:00+00') < COALESCE(a.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')
       AND COALESCE(b.__START_AT, TIMESTAMPTZ '0001-01-01 00:00:00+00') < COALESCE(b.__END_AT, TIMESTAMPTZ '9999-12-31 00:00:00+00')) AS overlapping_pairs,
    (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE __END_AT IS NULL GROUP BY 1 HAVING count(*) > 1)) AS multi_open_keys,
    (SELECT count(DISTINCT COALESCE(l.{key}, o.{key})) FROM {latest} l
       FULL JOIN (SELECT * FROM {table} WHERE __END_AT IS NULL) o ON l.{key} = o.{key}
       WHERE (l.is_delete AND o.{key} IS NOT NULL) OR (NOT COALESCE(l.is_delete, false)
             AND (o.{key} IS NULL OR NOT ({same})))) AS current_mismatches"""


_LATEST = """
customer_latest AS (
  SELECT customer_id, name, email, region, operation = 'DELETE' AS is_delete FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_time DESC NULLS LAST,
      (operation = 'DELETE') DESC, operation DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
      region DESC NULLS LAST) AS rn FROM valid_customer_changes) WHERE rn = 1),
product_latest AS (
  SELECT product_id, product_name, category, list_price, false AS is_delete FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY change_time DESC NULLS LAST,
      operation DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
      list_price DESC NULLS LAST) AS rn FROM valid_product_changes) WHERE rn = 1),
ch AS (SELECT row_number() OVER () AS rowid_, * FROM customer_history),
ph AS (SELECT row_number() OVER () AS rowid_, * FROM product_history)"""

QUERIES["history_audit"] = (
    f"WITH {ORDER_MODEL},{_LATEST}\n"
    + _history_audit("customer", "ch", "customer_id", ["name", "email", "region"], "customer_latest")
    + " UNION ALL "
    + _history_audit("product", "ph", "product_id", ["product_name", "category", "list_price"], "product_latest")
)

def open_order_aging(as_of: str = "now()") -> str:
    """In-progress orders by age band in whole days at ``as_of`` (an SQL timestamp expression)."""
    return _with(
        "SELECT age_band, count(*) AS orders, CAST(sum(item_count) AS BIGINT) AS items, "
        "min(order_date) AS oldest_order_date FROM (SELECT *, CASE "
        "WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_band "
        f"FROM (SELECT *, floor((epoch_us({as_of}) - epoch_us(order_date)) / 86400000000) AS age FROM silver_orders "
        f"WHERE order_status = 'In Progress' AND order_date <= {as_of})) GROUP BY age_band"
    )


QUERIES["open_order_aging"] = open_order_aging()


ITEM_STATUS_HISTORY = """
item_survivors AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id, event_time
          ORDER BY item_status DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST,
          product_id DESC NULLS LAST, order_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
        FROM valid_order_events) WHERE rn = 1),
item_status_history AS (
  SELECT order_item_id, order_id, customer_id, product_id, quantity, order_date, item_status, event_time,
         event_time AS __START_AT,
         lead(event_time) OVER (PARTITION BY order_item_id ORDER BY event_time ASC NULLS FIRST) AS __END_AT
  FROM item_survivors)"""


def _with_item_history(body: str) -> str:
    return f"WITH {ORDER_MODEL},{ITEM_STATUS_HISTORY}{body}"


def orders_as_of(at: str = "TIMESTAMPTZ '2026-01-01 00:00:00+00'") -> str:
    """The order rollup over the item versions in force at ``at`` (an SQL timestamp expression)."""
    return _with_item_history(f"""
  SELECT order_id, customer_id, min(order_date) AS order_date, count(*) AS item_count,
         count(*) FILTER (WHERE item_status = 'Delivered') AS delivered_item_count, max(event_time) AS updated_at,
         CASE WHEN bool_and(item_status = 'Delivered') THEN 'Completed'
              WHEN bool_or(item_status = 'Returned') THEN 'Partially Returned' ELSE 'In Progress' END AS order_status
  FROM item_status_history
  WHERE (__START_AT IS NULL OR __START_AT <= {at}) AND (__END_AT IS NULL OR {at} < __END_AT)
  GROUP BY order_id, customer_id""")


QUERIES["item_status_history"] = _with_item_history(" SELECT * FROM item_status_history")
QUERIES["orders_as_of"] = orders_as_of()
QUERIES["item_status_dwell_times"] = _with_item_history(""",
timed AS (SELECT *, lag(item_status) OVER (PARTITION BY order_item_id ORDER BY __START_AT) AS before
          FROM item_status_history WHERE __START_AT IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE item_status IS DISTINCT FROM before)
               OVER (PARTITION BY order_item_id ORDER BY __START_AT) AS stay FROM timed),
stays AS (SELECT order_item_id, stay, min(item_status) AS item_status, min(__START_AT) AS since,
                 CASE WHEN count(*) = count(__END_AT) THEN max(__END_AT) END AS until
          FROM numbered GROUP BY order_item_id, stay),
followed AS (SELECT *, lead(item_status) OVER (PARTITION BY order_item_id ORDER BY stay) AS next_status,
               epoch_us(COALESCE(until, (SELECT max(__START_AT) FROM timed))) - epoch_us(since) AS micros FROM stays)
  SELECT item_status, next_status, count(*) AS stays, median(micros) / 3600000000.0 AS median_hours,
         max(micros) / 3600000000.0 AS max_hours FROM followed GROUP BY item_status, next_status""")
QUERIES["products_sold_together"] = _with("""
  , baskets AS (SELECT DISTINCT order_id, product_id FROM silver_order_items
              WHERE item_status = 'Delivered' AND order_id IS NOT NULL),
  sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
  pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
            FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
  SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
         CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
  FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b""")
QUERIES["customer_monthly_cohorts"] = _with(f"""
  , dated AS (SELECT *, CAST(date_trunc('month', {_utc_date('order_date')}) AS DATE) AS order_month FROM silver_order_items
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
  firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM dated GROUP BY customer_id)
  SELECT f.cohort_month, d.order_month,
         (SELECT count(*) FROM firsts g WHERE g.cohort_month = f.cohort_month) AS cohort_customers,
         count(DISTINCT d.customer_id) AS active_customers, sum(d.quantity * p.list_price) AS total_revenue
  FROM dated d JOIN firsts f USING (customer_id) LEFT JOIN dim_product p ON p.product_id = d.product_id
  WHERE d.item_status = 'Delivered' GROUP BY f.cohort_month, d.order_month""")
QUERIES["erase_deleted_customers"] = _with("""
  , ranked AS (SELECT customer_id, operation, row_number() OVER (PARTITION BY customer_id
               ORDER BY change_time DESC NULLS LAST, (operation = 'DELETE') DESC) AS rn FROM valid_customer_changes),
  erased AS (SELECT customer_id FROM ranked WHERE rn = 1 AND operation = 'DELETE')
  SELECT customer_id, CASE WHEN gone THEN NULL ELSE name END AS name, CASE WHEN gone THEN NULL ELSE email END AS email,
         region, operation, change_time, source_file
  FROM (SELECT *, COALESCE(customer_id IN (SELECT customer_id FROM erased), false) AS gone FROM customer_changes)""")
