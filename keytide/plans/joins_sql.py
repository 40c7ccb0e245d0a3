"""DuckDB reference queries for the jobs in ``joins``."""

from keytide.plans.rules_sql import last_value_steps
from keytide.sources.logs_sql import DEPOT_LOGS, LOGS

_PAYLOAD_COLUMNS = (
    "stock_product, checked_at, stock_quantity, order_product, order_quantity"
)

_UPDATES = f"""
WITH {LOGS}
SELECT side, seq, product_key, {_PAYLOAD_COLUMNS} FROM {last_value_steps("changes")}"""

INNER_UPDATES = f"{_UPDATES} WHERE stock_seq IS NOT NULL AND order_seq IS NOT NULL"
LEFT_UPDATES = f"{_UPDATES} WHERE stock_seq IS NOT NULL"
RIGHT_UPDATES = f"{_UPDATES} WHERE order_seq IS NOT NULL"
OUTER_UPDATES = f"{_UPDATES} WHERE stock_seq IS NOT NULL OR order_seq IS NOT NULL"

FINAL_STATE = f"""
WITH {LOGS}
SELECT product_key, stock_seq, order_seq, {_PAYLOAD_COLUMNS} FROM {last_value_steps("changes")}
WHERE is_final AND (stock_seq IS NOT NULL OR order_seq IS NOT NULL)"""

UNCOVERED_ORDERS = f"""
WITH {LOGS}
SELECT side, seq, product_key,
       CASE WHEN stock_seq IS NOT NULL THEN 'short' WHEN order_seq IS NOT NULL THEN 'unstocked'
            ELSE 'empty' END AS status,
       order_quantity - coalesce(stock_quantity, 0) AS missing
FROM {last_value_steps("changes")} WHERE stock_seq IS NULL OR order_quantity > stock_quantity"""

DEPOT_UPDATES = f"""
WITH {DEPOT_LOGS}
SELECT side, seq, depot_id, product_key, product, quantity
FROM {last_value_steps("changes", "depot_id, product_key")} WHERE product IS NOT NULL"""

LATEST_USER_EVENTS = """
WITH steps AS (
    SELECT user_id, event_id, event_type, {'amount': max(value)} AS payload,
           list_position(['view', 'click', 'purchase'], event_type) AS step
    FROM events WHERE user_id IS NOT NULL AND event_type IN ('view', 'click', 'purchase')
    GROUP BY user_id, event_id, event_type),
held AS (
    SELECT *, arg_max(payload, event_id) FILTER (step = 1) OVER history AS viewed,
           arg_max(payload, event_id) FILTER (step = 2) OVER history AS clicked,
           arg_max(payload, event_id) FILTER (step = 3) OVER history AS bought
    FROM steps WINDOW history AS (PARTITION BY user_id ORDER BY event_id, step))
SELECT user_id, event_id, event_type, viewed.amount AS view_value, clicked.amount AS click_value,
       bought.amount AS purchase_value
FROM held WHERE viewed IS NOT NULL AND clicked IS NOT NULL"""

ORDERS_WITH_AS_OF_READING = f"""
WITH {LOGS},
versions AS (FROM readings QUALIFY seq = max(seq) OVER (PARTITION BY product_key, checked_at))
SELECT p.seq, p.product_key, p.arrived_at, p.quantity AS order_quantity,
       v.seq AS stock_seq, v.checked_at, v.quantity AS stock_quantity
FROM placed p
ASOF LEFT JOIN versions v ON p.product_key = v.product_key AND p.arrived_at >= v.checked_at"""
