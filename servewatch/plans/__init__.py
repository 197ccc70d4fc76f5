"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. Each module
has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests use as a reference.
"""
