"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that also write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Unless documented otherwise, records with a null key or an invalid
payload are skipped and keys are matched exactly.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
