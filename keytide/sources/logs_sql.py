"""The typed logs as DuckDB common table expressions, shared by the jobs' SQL statements.

``logged`` contains every row, ``changes`` excludes null keys and invalid payloads, and ``records``
also excludes tombstones. ``readings`` and ``placed`` are the stock and order sides of ``records``.
"""

_TEMPLATE = """
flattened AS (
    SELECT 'stock' AS side, 0 AS side_rank, * EXCLUDE (payload), payload IS NULL AS is_tombstone,
           payload.product, payload.checked_at, payload.quantity
    FROM {prefix}stock_log
    UNION ALL BY NAME
    SELECT 'order' AS side, 1 AS side_rank, * EXCLUDE (payload), payload IS NULL AS is_tombstone,
           payload.product, payload.quantity
    FROM {prefix}order_log),
logged AS (
    SELECT *, NOT is_tombstone AND (product IS NULL OR quantity IS NULL OR NOT isfinite(quantity)
                                    OR side = 'stock' AND checked_at IS NULL) AS is_broken
    FROM flattened),
changes AS (FROM logged WHERE {keyed} AND NOT is_broken),
records AS (FROM changes WHERE NOT is_tombstone),
readings AS (FROM records WHERE side = 'stock'),
placed AS (FROM records WHERE side = 'order')"""

LOGS = _TEMPLATE.format(prefix="", keyed="product_key IS NOT NULL")

DEPOT_LOGS = _TEMPLATE.format(
    prefix="depot_", keyed="product_key IS NOT NULL AND depot_id IS NOT NULL"
)
