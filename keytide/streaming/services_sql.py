"""DuckDB reference queries for the projections published by ``services``."""

from keytide.plans.rules_sql import cumulative_steps, last_value_steps
from keytide.sources.topics_sql import TOPICS

LAST_CUMULATIVE_PROJECTIONS = f"""
WITH {TOPICS}
SELECT product_key, product, quantity
FROM {cumulative_steps("records")} WHERE is_final AND product IS NOT NULL"""

LAST_MERGED_PROJECTIONS = f"""
WITH {TOPICS}
SELECT product_key, product, quantity
FROM {last_value_steps("records")} WHERE is_final AND product IS NOT NULL"""

ALL_SYMMETRIC_PROJECTIONS = f"""
WITH {TOPICS}
SELECT product_key, row_number() OVER (PARTITION BY product_key ORDER BY seq) AS update_no,
       product, quantity
FROM {last_value_steps("changes")} WHERE product IS NOT NULL"""
