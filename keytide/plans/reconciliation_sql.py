"""DuckDB reference query for ``reconciliation`` on the trial topics under the cumulative rule."""

from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.topics_sql import TOPICS

# Projections are decoded like orders, so the projection topic is aliased as the order topic.
FINDINGS_PER_KEY = f"""
WITH updates AS (
    WITH stock_topic AS (FROM trial_stock_topic), order_topic AS (FROM trial_order_topic), {TOPICS}
    SELECT product_key, product, quantity, is_final
    FROM {cumulative_steps("records")} WHERE product IS NOT NULL),
projections AS (
    WITH stock_topic AS (FROM projection_topic LIMIT 0), order_topic AS (FROM projection_topic),
         {TOPICS}
    SELECT product_key, product, quantity, seq FROM records),
checked AS (
    SELECT *, EXISTS (FROM updates u WHERE u.product_key = p.product_key AND u.product = p.product
                                       AND abs(u.quantity - p.quantity) <= 1e-6) AS explained
    FROM projections p),
published AS (
    SELECT product_key, arg_max(product, seq) AS product, arg_max(quantity, seq) AS quantity,
           arg_max(explained, seq) AS last_explained, count(*) AS total,
           count(*) FILTER (NOT explained) AS unexplained
    FROM checked GROUP BY product_key)
SELECT product_key,
       CASE WHEN p.product IS NULL THEN 'missing'
            WHEN u.product IS NULL THEN 'unexpected'
            WHEN u.product = p.product AND abs(u.quantity - p.quantity) <= 1e-6 THEN 'match'
            WHEN last_explained THEN 'stale' ELSE 'wrong' END AS status,
       u.product AS expected_product, u.quantity AS expected_quantity,
       p.product AS published_product, p.quantity AS published_quantity,
       coalesce(total, 0) AS published_records, coalesce(unexplained, 0) AS unexplained_records
FROM (FROM updates WHERE is_final) u FULL JOIN published p USING (product_key)"""
