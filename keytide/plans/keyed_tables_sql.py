"""DuckDB reference queries for the jobs in ``keyed_tables``."""

from keytide.plans.rules_sql import cumulative_steps, last_value_steps
from keytide.sources.logs_sql import LOGS

MERGED_STREAM = """
SELECT 'stock' AS side, seq, product_key, arrived_at,
       payload IS NOT NULL AS has_stock, false AS has_order,
       payload.product AS stock_product, payload.checked_at, payload.quantity AS stock_quantity,
       NULL AS order_product, NULL AS order_quantity
FROM stock_log
UNION ALL
SELECT 'order', seq, product_key, arrived_at, false, payload IS NOT NULL,
       NULL, NULL, NULL, payload.product, payload.quantity
FROM order_log"""

LATEST_READINGS = f"""
WITH {LOGS}
SELECT product_key, seq, product, checked_at, quantity FROM readings
QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY checked_at DESC, seq DESC) = 1"""

STOCK_TABLE_CHANGELOG = f"""
WITH {LOGS}, offered AS (SELECT *, checked_at AS offered_at FROM readings)
SELECT seq, product_key, offered_at = checked_at AS accepted, product, checked_at, quantity
FROM {cumulative_steps("offered")}"""

ORDER_TOTALS = f"""
WITH {LOGS}
SELECT product_key, arg_max(product, seq) AS product, sum(quantity) AS quantity,
       count(*) AS order_count
FROM placed GROUP BY ALL"""

ORDER_TABLE_CHANGELOG = f"""
WITH {LOGS}
SELECT seq, product_key, product,
       sum(quantity) OVER (PARTITION BY product_key ORDER BY seq) AS quantity
FROM placed"""

TABLES_JOINED = f"""
SELECT product_key, s.product AS stock_product, checked_at, s.quantity AS stock_quantity,
       o.product AS order_product, o.quantity AS order_quantity
FROM ({LATEST_READINGS}) s LEFT JOIN ({ORDER_TOTALS}) o USING (product_key)"""

MERGED_SLOTS = f"""
WITH {LOGS}
SELECT product_key, stock_product, checked_at, stock_quantity, order_product, order_quantity
FROM {last_value_steps("records")} WHERE is_final"""

UPSERTED_TABLES = f"""
WITH {LOGS}
SELECT side, product_key, seq, product, checked_at, quantity FROM changes
QUALIFY seq = max(seq) OVER (PARTITION BY side, product_key) AND NOT is_tombstone"""

STOCK_MERGE_ACTIONS = f"""
WITH {LOGS},
deciding AS (
    SELECT *, product_key IN (SELECT product_key FROM opening_stock) AS was_saved
    FROM changes WHERE side = 'stock' QUALIFY seq = max(seq) OVER (PARTITION BY product_key))
SELECT product_key,
       CASE WHEN is_tombstone THEN 'deleted' WHEN was_saved THEN 'updated' ELSE 'inserted' END
           AS merge_action,
       product, checked_at, quantity
FROM deciding WHERE was_saved OR NOT is_tombstone
UNION ALL
SELECT product_key, 'kept', product, checked_at, quantity
FROM opening_stock ANTI JOIN deciding USING (product_key)"""

STOCK_VERSIONS = f"""
WITH {LOGS}
SELECT seq AS from_seq, product_key, product, checked_at, quantity, arrived_at AS valid_from,
       lead(seq) OVER history AS to_seq, lead(arrived_at) OVER history AS valid_to,
       CASE lead(is_tombstone) OVER history WHEN true THEN 'deleted' WHEN false THEN 'replaced'
            ELSE 'current' END AS status
FROM changes WHERE side = 'stock'
WINDOW history AS (PARTITION BY product_key ORDER BY seq)
QUALIFY NOT is_tombstone"""
