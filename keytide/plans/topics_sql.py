"""DuckDB SQL equivalents of the jobs in ``topics``."""

from keytide.plans.rules_sql import cumulative_steps
from keytide.sources.topics_sql import TOPICS

DECODED_RECORDS = f"""
WITH {TOPICS}
SELECT side, topic_partition, record_offset, record_ts, product_key, is_tombstone,
       product, checked_at, quantity
FROM decoded WHERE reason IS NULL"""

UNDECODABLE_RECORDS = f"""
WITH {TOPICS}
SELECT side, topic_partition, record_offset, if(key_fault IS NULL, 'value', 'key') AS bad_part,
       reason, record_key, record_value
FROM decoded WHERE reason IS NOT NULL"""

ARRIVAL_SEQUENCE = f"""
WITH {TOPICS}
SELECT seq, side, topic_partition, record_offset, product_key, record_ts AS arrived_at, is_tombstone
FROM changes"""

LAST_RECORDS = f"""
WITH {TOPICS}
SELECT side, product_key, topic_partition, record_offset, record_ts, record_key, record_value,
       count(*) OVER same_key - 1 AS superseded
FROM changes WINDOW same_key AS (PARTITION BY side, product_key)
QUALIFY seq = max(seq) OVER same_key"""

REPLAYED_PROJECTIONS = f"""
WITH {TOPICS}
SELECT product_key, row_number() OVER (PARTITION BY product_key ORDER BY seq) AS update_no,
       product, quantity, record_ts
FROM {cumulative_steps("records")} WHERE product IS NOT NULL"""
