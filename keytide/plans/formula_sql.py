"""DuckDB reference queries for the jobs in ``formula``."""

TAGGED_DEPOT_RECORDS = """
SELECT 'stock' AS side, seq, depot_id, product_key, payload IS NULL AS is_tombstone,
       payload.product AS stock_product, payload.checked_at, payload.quantity AS stock_quantity,
       NULL AS order_product, NULL AS order_quantity
FROM depot_stock_log
UNION ALL
SELECT 'order', seq, depot_id, product_key, payload IS NULL,
       NULL, NULL, NULL, payload.product, payload.quantity
FROM depot_order_log"""

OPENING_FORMULA = """
SELECT product_key, s.quantity AS stock_quantity, o.quantity AS ordered, s.product,
       s.quantity - coalesce(o.quantity, 0) AS quantity
FROM opening_stock s FULL JOIN opening_orders o USING (product_key)"""

OPENING_PROJECTIONS = """
SELECT product_key, s.product, s.quantity - coalesce(o.quantity, 0) AS quantity
FROM opening_stock s LEFT JOIN opening_orders o USING (product_key)"""
