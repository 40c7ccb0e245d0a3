"""DuckDB reference queries for the output of the ``changelogs`` jobs."""

from keytide.plans.availability_sql import CUMULATIVE_CHANGELOG
from keytide.plans.folds_sql import ALLOCATION_STEPS
from keytide.plans.joins_sql import OUTER_UPDATES
from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.logs_sql import LOGS

JOIN_UPDATES = OUTER_UPDATES

CUMULATIVE_UPDATES = CUMULATIVE_CHANGELOG

SHORTAGE_ALERTS = f"""
WITH {LOGS}
SELECT side, seq, product_key, arrived_at, if(quantity < 0, 'short', 'recovered') AS alert, quantity
FROM {cumulative_steps("records")} WHERE product IS NOT NULL
QUALIFY (quantity < 0)
        <> lag(quantity < 0, 1, false) OVER (PARTITION BY product_key ORDER BY seq, side_rank)"""

ORDER_DECISIONS = f"""
WITH {ALLOCATION_STEPS}
SELECT seq, product_key, quantity AS order_quantity, accepted, balance
FROM steps WHERE accepted IS NOT NULL"""
