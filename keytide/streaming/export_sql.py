"""DuckDB reference query for the output of ``export`` after a run over both topics."""

from keytide.sources.topics_sql import TOPICS

EXPORTED_STATE_TABLES = f"""
WITH {TOPICS}
SELECT side || '-table' AS store, product_key, product, checked_at,
       if(side = 'stock', quantity, sum(quantity) OVER (PARTITION BY side, product_key)) AS quantity
FROM records
QUALIFY row_number() OVER (PARTITION BY side, product_key ORDER BY checked_at DESC, seq DESC) = 1"""
