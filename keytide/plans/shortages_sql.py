"""DuckDB SQL equivalent of the job in ``shortages``."""

from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.logs_sql import LOGS

SHORTAGE_EPISODES = f"""
WITH {LOGS},
steps AS (
    SELECT product_key, arrived_at, quantity, row_number() OVER history AS place,
           lead(arrived_at) OVER history AS next_at,
           count(*) FILTER (quantity >= 0) OVER history AS recoveries
    FROM {cumulative_steps("records")}
    WINDOW history AS (PARTITION BY product_key ORDER BY seq, side_rank))
SELECT product_key, row_number() OVER (PARTITION BY product_key ORDER BY recoveries) AS episode_no,
       first(arrived_at ORDER BY place) AS started_at, last(next_at ORDER BY place) AS ended_at,
       count(*) AS updates, min(quantity) AS lowest_quantity
FROM steps WHERE quantity < 0 GROUP BY product_key, recoveries"""
