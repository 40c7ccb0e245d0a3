"""DuckDB reference queries for the output of the ``examples`` services on the typed logs."""

from keytide.plans.rules_sql import last_value_steps
from keytide.sources.logs_sql import DEPOT_LOGS, LOGS

# Assumes the depot logs are published with their arrival times as record timestamps.
DEPOT_COVERAGE_UPDATES = f"""
WITH {DEPOT_LOGS},
published AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY arrived_at, side_rank, seq) AS seq) FROM changes)
SELECT depot_id, product_key,
       row_number() OVER (PARTITION BY depot_id, product_key ORDER BY seq) AS update_no,
       depot_id || '|' || product_key AS key_text,
       CASE WHEN stock_quantity IS NOT NULL THEN 'short'
            WHEN order_quantity IS NOT NULL THEN 'unstocked' ELSE 'empty' END AS status,
       order_quantity - coalesce(stock_quantity, 0) AS missing
FROM {last_value_steps("published", "depot_id, product_key")}
WHERE stock_quantity IS NULL OR order_quantity > stock_quantity"""

DEADBAND_AVAILABILITY_TABLE = f"""
WITH {LOGS},
steady AS (
    SELECT product_key,
           list_reduce(list(struct_pack(product, checked_at, quantity) ORDER BY seq),
                       lambda held, next: if(abs(next.quantity - held.quantity) >= 5, next, held))
               AS kept
    FROM readings GROUP BY product_key),
totals AS (
    SELECT product_key, sum(if(product = product_key, quantity, 0)) AS own_quantity,
           sum(if(product = product_key, 0, quantity)) AS other_quantity
    FROM placed GROUP BY product_key)
SELECT product_key, kept.product, kept.checked_at, kept.quantity AS stock_quantity,
       own_quantity, other_quantity, kept.quantity - coalesce(own_quantity, 0) AS quantity
FROM steady LEFT JOIN totals USING (product_key)"""
