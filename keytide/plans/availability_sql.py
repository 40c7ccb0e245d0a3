"""DuckDB reference queries for the jobs in ``availability``."""

from keytide.plans.rules_sql import cumulative_steps, last_value_steps
from keytide.sources.logs_sql import LOGS

_LATEST_READING_CTE = """newest AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY checked_at DESC, seq DESC) = 1)"""

CUMULATIVE_TABLE = f"""
WITH {LOGS}, {_LATEST_READING_CTE}
SELECT product_key, product, quantity - coalesce(ordered, 0) AS quantity
FROM newest
LEFT JOIN (SELECT product_key, sum(quantity) AS ordered FROM placed GROUP BY ALL)
    USING (product_key)"""

CUMULATIVE_CHANGELOG = f"""
WITH {LOGS}
SELECT side, seq, product_key, product, quantity
FROM {cumulative_steps("records")} WHERE product IS NOT NULL"""

MERGED_TABLE = f"""
WITH {LOGS}
SELECT product_key, product, quantity
FROM {last_value_steps("records")} WHERE is_final AND product IS NOT NULL"""

MERGED_CHANGELOG = f"""
WITH {LOGS}
SELECT side, seq, product_key, product, quantity
FROM {last_value_steps("records")} WHERE product IS NOT NULL"""

SYMMETRIC_TABLE = f"""
WITH {LOGS}
SELECT product_key, product, quantity
FROM {last_value_steps("changes")} WHERE is_final AND product IS NOT NULL"""

SYMMETRIC_CHANGELOG = f"""
WITH {LOGS}
SELECT side, seq, product_key, product, quantity
FROM {last_value_steps("changes")} WHERE product IS NOT NULL"""

SYMMETRIC_TABLE_AS_OF = f"""
WITH {LOGS}, known AS (FROM changes WHERE arrived_at <= TIMESTAMPTZ '2024-04-01 02:00:00+00')
SELECT product_key, product, checked_at, quantity
FROM {last_value_steps("known")} WHERE is_final AND product IS NOT NULL"""

CHANGE_FEED = f"""
WITH {LOGS},
steps AS (
    SELECT side, seq, product_key, product AS new_product, quantity AS new_quantity,
           lag(product) OVER history AS old_product, lag(quantity) OVER history AS old_quantity
    FROM {last_value_steps("changes")}
    WINDOW history AS (PARTITION BY product_key ORDER BY seq, side_rank))
SELECT side, seq, product_key,
       CASE WHEN old_product IS NULL THEN 'insert' WHEN new_product IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       old_product, old_quantity, new_product, new_quantity
FROM steps
WHERE old_product IS DISTINCT FROM new_product OR old_quantity IS DISTINCT FROM new_quantity"""

VARIANT_COMPARISON = f"""
SELECT product_key, c.quantity AS cumulative_quantity, m.quantity AS merged_quantity,
       s.quantity AS symmetric_quantity,
       s.quantity IS NOT NULL AND greatest(c.quantity, m.quantity, s.quantity)
                                  - least(c.quantity, m.quantity, s.quantity) <= 1e-6 AS all_agree
FROM ({CUMULATIVE_TABLE}) c
JOIN ({MERGED_TABLE}) m USING (product_key)
LEFT JOIN ({SYMMETRIC_TABLE}) s USING (product_key)"""

SINCE_LAST_READING = f"""
WITH {LOGS}, {_LATEST_READING_CTE}
SELECT n.product_key, n.product, n.checked_at, count(p.seq) AS open_orders,
       n.quantity - coalesce(sum(p.quantity), 0) AS quantity
FROM newest n LEFT JOIN placed p ON p.product_key = n.product_key AND p.arrived_at > n.checked_at
GROUP BY n.product_key, n.product, n.checked_at, n.quantity"""

DAILY_CLOSE = f"""
WITH {LOGS},
dated AS (SELECT *, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date FROM records),
calendar AS (
    SELECT unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE
           AS close_date
    FROM dated),
closes AS (
    SELECT product_key, close_date,
           arg_max(quantity, (checked_at, seq)) FILTER (side = 'stock') AS stock_quantity,
           coalesce(sum(quantity) FILTER (side = 'order'), 0) AS ordered
    FROM dated JOIN calendar ON arrival_date <= close_date GROUP BY ALL)
SELECT *, stock_quantity - ordered AS quantity FROM closes WHERE stock_quantity IS NOT NULL"""
