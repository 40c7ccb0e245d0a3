"""DuckDB reference query for the output of the ``archive`` job."""

from keytide.sources.topics_sql import RAW_TOPICS

ARCHIVED_RECORDS = f"""
WITH {RAW_TOPICS}
SELECT side, topic_partition, record_offset, record_ts, record_key, record_value FROM raw"""
