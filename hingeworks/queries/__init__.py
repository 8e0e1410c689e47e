"""Named queries over a directory of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write tables also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``_SQL`` constant is a DuckDB reference implementation of the query above it, using views
named after the tables. The tests compare their results.
"""
