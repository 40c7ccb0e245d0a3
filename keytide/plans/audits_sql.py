"""DuckDB reference queries for the jobs in ``audits``."""

from keytide.plans.rules_sql import last_value_steps
from keytide.sources.logs_sql import LOGS

LOG_FINDINGS = f"""
WITH {LOGS}
SELECT side, seq, 'null_key' AS problem, product_key FROM logged WHERE product_key IS NULL
UNION ALL SELECT side, seq, 'broken_payload', product_key FROM logged WHERE is_broken
UNION ALL SELECT side, seq, 'product_mismatch', product_key FROM logged WHERE product <> product_key
UNION ALL SELECT side, seq, 'future_reading', product_key FROM logged WHERE checked_at > arrived_at
UNION ALL SELECT side, seq, 'seq_clash', product_key FROM logged
          QUALIFY count(product_key) OVER (PARTITION BY seq, product_key) > 1"""

UNSTOCKED_DEMAND = f"""
WITH {LOGS}
SELECT product_key, count(*) AS order_count, sum(quantity) AS quantity,
       min(arrived_at) AS first_order_at, max(arrived_at) AS last_order_at
FROM placed ANTI JOIN readings USING (product_key) GROUP BY ALL"""

DANGLING_PROJECTIONS = f"""
WITH {LOGS},
published AS (
    FROM {last_value_steps("changes")} WHERE product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY seq DESC, side_rank DESC) = 1)
SELECT p.product_key, p.product, p.quantity, min(c.seq) AS deleted_seq,
       arg_min(c.arrived_at, c.seq) AS deleted_at
FROM published p
JOIN changes c ON c.product_key = p.product_key AND c.side = 'stock' AND c.seq > p.stock_seq
GROUP BY ALL"""

STALE_READINGS = f"""
WITH {LOGS},
lagging AS (
    SELECT product_key, seq,
           epoch_us(max(checked_at) OVER (PARTITION BY product_key ORDER BY seq))
           - epoch_us(checked_at) AS behind
    FROM readings)
SELECT product_key, count(*) AS readings, count(*) FILTER (behind > 0) AS stale_readings,
       max(behind) // 1000 AS max_behind_ms, arg_max(behind > 0, seq) AS ends_stale
FROM lagging GROUP BY product_key HAVING max(behind) > 0"""

RESEND_IMPACT = f"""
WITH {LOGS},
judged AS (
    SELECT *, coalesce(abs(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (
               PARTITION BY product_key, product, quantity ORDER BY seq))) <= 5000000, false)
           AS is_resend
    FROM placed)
SELECT product_key, count(*) FILTER (is_resend) AS resends, sum(quantity) AS ordered,
       sum(quantity) FILTER (NOT is_resend) AS ordered_once
FROM judged GROUP BY product_key HAVING bool_or(is_resend)"""

LOOKALIKE_KEYS = f"""
WITH {LOGS},
counted AS (
    SELECT product_key, count(*) FILTER (side = 'stock') AS stock_rows,
           count(*) FILTER (side = 'order') AS order_rows,
           translate(trim(nfc_normalize(product_key), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_key
    FROM logged WHERE product_key IS NOT NULL GROUP BY product_key)
SELECT product_key, folded_key, count(*) OVER (PARTITION BY folded_key) AS spellings,
       stock_rows, order_rows
FROM counted QUALIFY spellings > 1"""
