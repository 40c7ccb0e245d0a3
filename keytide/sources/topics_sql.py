"""DuckDB common table expressions over the raw topics, shared by the jobs' SQL queries.

``delivered`` unions all rows, ``raw`` deduplicates them, ``decoded`` adds the typed fields or error
reason, and ``changes`` keeps valid records with a key, numbered by ``seq`` in arrival order.
"""

RAW_TOPICS = """
delivered AS (
    SELECT 'stock' AS side, 0 AS side_rank, * FROM stock_topic
    UNION ALL
    SELECT 'order', 1, * FROM order_topic),
raw AS (SELECT DISTINCT * FROM delivered)"""

TOPICS = f"""{RAW_TOPICS},
documents AS (
    SELECT *, try_cast(try(decode(record_key)) AS JSON) AS k,
           try_cast(try(decode(record_value)) AS JSON) AS v
    FROM raw),
typed AS (
    SELECT *, coalesce(json_type(k, '$.product'), 'NULL') AS key_type,
           coalesce(json_type(v, '$.product'), 'NULL') AS product_type,
           coalesce(json_type(v, '$.quantity'), 'NULL') AS quantity_type,
           if(side = 'stock', coalesce(json_type(v, '$.checkedAt'), 'NULL'), 'BIGINT') AS time_type,
           if(side = 'stock', try_cast(v ->> '$.checkedAt' AS BIGINT), 0) AS millis,
           v ->> '$.product' AS product,
           try_cast(v ->> '$.quantity' AS DOUBLE) AS quantity
    FROM documents),
judged AS (
    SELECT *,
           CASE WHEN record_key IS NULL THEN NULL
                WHEN octet_length(record_key) = 0 THEN 'empty'
                WHEN json_type(k) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN key_type = 'NULL' THEN 'missing_member'
                WHEN key_type <> 'VARCHAR' THEN 'wrong_type' END AS key_fault,
           CASE WHEN record_value IS NULL THEN NULL
                WHEN octet_length(record_value) = 0 THEN 'empty'
                WHEN json_type(v) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN 'NULL' IN (product_type, quantity_type, time_type) THEN 'missing_member'
                WHEN (product_type = 'VARCHAR' AND time_type IN ('BIGINT', 'UBIGINT')
                      AND quantity_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(quantity)
                      AND millis BETWEEN -62135596800000 AND 253402300799999) IS NOT TRUE
                     THEN 'wrong_type' END AS value_fault
    FROM typed),
decoded AS (
    SELECT *, coalesce(key_fault, value_fault) AS reason,
           if(key_fault IS NULL, k ->> '$.product', NULL) AS product_key,
           record_value IS NULL AS is_tombstone,
           CASE WHEN side = 'stock' AND value_fault IS NULL
                THEN make_timestamptz(millis * 1000) END AS checked_at
    FROM judged),
changes AS (
    SELECT *, row_number() OVER (
               ORDER BY record_ts, side_rank, topic_partition, record_offset) AS seq
    FROM decoded WHERE reason IS NULL AND product_key IS NOT NULL),
records AS (FROM changes WHERE NOT is_tombstone)"""
