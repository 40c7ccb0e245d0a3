"""DuckDB reference queries for the exact reports in ``capacity``."""

from keytide.sources.topics_sql import RAW_TOPICS, TOPICS

PARTITION_VOLUMES = f"""
WITH {RAW_TOPICS}
SELECT side, topic_partition, count(DISTINCT record_offset) AS records,
       count(*) - count(DISTINCT record_offset) AS redelivered,
       count(DISTINCT record_offset) FILTER (record_value IS NULL) AS tombstones,
       count(DISTINCT record_offset) FILTER (record_key IS NULL) AS null_keys,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS resume_offset,
       max(record_ts) AS last_ts
FROM delivered GROUP BY side, topic_partition"""

SCATTERED_KEYS = f"""
WITH {TOPICS}
SELECT product_key,
       array_to_string(list_sort(list(DISTINCT topic_partition) FILTER (side = 'stock')), ',')
           AS stock_partitions,
       array_to_string(list_sort(list(DISTINCT topic_partition) FILTER (side = 'order')), ',')
           AS order_partitions,
       count(DISTINCT record_key) AS key_spellings, count(*) AS records
FROM decoded WHERE product_key IS NOT NULL
GROUP BY product_key HAVING count(DISTINCT topic_partition) > 1"""
