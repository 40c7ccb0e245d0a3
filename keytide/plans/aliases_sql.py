"""DuckDB reference query for the job in ``aliases``."""

from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.logs_sql import LOGS

POOLED_AVAILABILITY = f"""
WITH RECURSIVE {LOGS},
links AS (
    SELECT product_key AS here, product AS there FROM records
    UNION SELECT product, product_key FROM records),
reached AS (
    SELECT product_key AS origin, product_key FROM records
    UNION SELECT origin, there FROM reached JOIN links ON here = product_key),
grouped AS (SELECT product_key, min(origin) AS group_key FROM reached GROUP BY ALL)
SELECT product_key, group_key, count(*) OVER pool AS group_size,
       sum(stock_quantity) OVER pool - coalesce(sum(order_quantity) OVER pool, 0) AS group_quantity
FROM {cumulative_steps("records")} JOIN grouped USING (product_key) WHERE is_final
WINDOW pool AS (PARTITION BY group_key)"""
