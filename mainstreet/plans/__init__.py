"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``NAME.parquet`` per table and is treated as read-only. Queries that run
a write job direct its output to a new scratch directory, then read it back and return it.

Each module has a companion ``MODULE_sql`` with equivalent DuckDB SQL for the tests.
"""
