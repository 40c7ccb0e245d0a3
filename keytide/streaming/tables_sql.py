"""DuckDB reference queries for the final tables written by the jobs in ``tables``."""

from keytide.plans.rules_sql import cumulative_steps, last_value_steps
from keytide.sources.logs_sql import DEPOT_LOGS, LOGS
from keytide.sources.topics_sql import TOPICS

CURRENT_STOCK = f"""
WITH {TOPICS}
SELECT product_key, product, checked_at, quantity FROM changes WHERE side = 'stock'
QUALIFY seq = max(seq) OVER (PARTITION BY product_key) AND NOT is_tombstone"""

DEPOT_AVAILABILITY = f"""
WITH {DEPOT_LOGS}
SELECT depot_id, product_key, product, quantity
FROM {last_value_steps("changes", "depot_id, product_key")}
WHERE is_final AND product IS NOT NULL"""

AVAILABILITY_WITH_POSITIONS = f"""
WITH {LOGS}
SELECT product_key, product, stock_seq, order_seq, quantity
FROM {last_value_steps("changes")} WHERE is_final AND product IS NOT NULL"""

AVAILABILITY_FROM_SAVED_TABLES = f"""
WITH {LOGS},
newest AS (
    FROM (SELECT product_key, product, checked_at, quantity, seq FROM readings
          UNION ALL SELECT product_key, product, checked_at, quantity, NULL FROM opening_stock)
    QUALIFY row_number() OVER (
        PARTITION BY product_key ORDER BY checked_at DESC, seq DESC NULLS LAST) = 1),
totals AS (
    SELECT product_key, sum(quantity) AS ordered
    FROM (SELECT product_key, quantity FROM placed
          UNION ALL SELECT product_key, quantity FROM opening_orders)
    GROUP BY ALL)
SELECT product_key, product, checked_at, quantity - coalesce(ordered, 0) AS quantity
FROM newest LEFT JOIN totals USING (product_key)"""

TOTALS_OVER_DEPOTS = f"""
WITH {DEPOT_LOGS}
SELECT product_key, count(*) AS depots, count(*) FILTER (quantity < 0) AS short_depots,
       sum(quantity) AS quantity
FROM {cumulative_steps("records", "depot_id, product_key")}
WHERE is_final AND product IS NOT NULL GROUP BY product_key"""
