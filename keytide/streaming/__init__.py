"""Structured Streaming jobs. Each takes ``(spark, data_dir, app)`` and returns its stored output.

Every job keeps one row per key in Spark's state store, with no TTL. Jobs that need only the latest
value per key are streaming aggregations. Jobs that emit a result for every record run the batch
operators seeded with that state; see ``keytide.streaming.per_record``.
"""
