"""DuckDB reference queries for the jobs in ``forecasts``, excluding the prediction columns."""

from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.logs_sql import LOGS

_WEEK_BEFORE = "TIMESTAMPTZ '2024-04-15 00:00:00+00'"
_CUTOFF = "TIMESTAMPTZ '2024-04-22 00:00:00+00'"
_WEEK_AFTER = "TIMESTAMPTZ '2024-04-29 00:00:00+00'"

WEEKLY_DEMAND = f"""
WITH {LOGS}, wanted AS (SELECT *, greatest(quantity, 0) AS demand FROM placed)
SELECT product_key,
       sum(if(arrived_at >= {_WEEK_BEFORE} AND arrived_at < {_CUTOFF}, demand, 0)) AS last_week,
       sum(if(arrived_at >= {_CUTOFF} AND arrived_at < {_WEEK_AFTER}, demand, 0)) AS actual
FROM wanted GROUP BY product_key HAVING min(arrived_at) < {_CUTOFF}"""

SHORTAGE_OUTCOMES = f"""
WITH {LOGS},
at_cutoff AS (FROM records WHERE arrived_at < {_CUTOFF}),
week_later AS (FROM records WHERE arrived_at < {_WEEK_AFTER})
SELECT product_key, a.quantity, b.quantity < 0 AS went_short
FROM {cumulative_steps("at_cutoff")} a JOIN {cumulative_steps("week_later")} b USING (product_key)
WHERE a.is_final AND b.is_final AND a.quantity >= 0"""
