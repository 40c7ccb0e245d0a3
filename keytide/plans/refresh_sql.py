"""DuckDB reference query for the job in ``refresh``."""

from keytide.sources.logs_sql import LOGS

AVAILABILITY_PER_LOAD = f"""
WITH {LOGS},
entries AS (
    SELECT side, product_key, product, checked_at, quantity, true AS is_logged, seq,
           CASE WHEN arrived_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 1
                WHEN arrived_at < TIMESTAMPTZ '2024-04-22 00:00:00+00' THEN 2 ELSE 3 END AS loaded
    FROM records
    UNION ALL
    SELECT 'stock', product_key, product, checked_at, quantity, false, 0, 0 FROM opening_stock
    UNION ALL
    SELECT 'order', product_key, product, NULL, quantity, false, 0, 0 FROM opening_orders),
states AS (
    SELECT load_no, product_key, bool_or(loaded = load_no) AS touched,
           arg_max({{'product': product, 'quantity': quantity}}, (checked_at, is_logged, seq))
               FILTER (side = 'stock') AS newest,
           coalesce(sum(quantity) FILTER (side = 'order'), 0) AS ordered
    FROM entries JOIN (VALUES (1), (2), (3)) loads(load_no) ON loaded <= load_no
    GROUP BY load_no, product_key)
SELECT load_no, product_key, newest.product, newest.quantity - ordered AS quantity, touched
FROM states WHERE newest IS NOT NULL"""
