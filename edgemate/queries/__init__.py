"""Predefined jobs over a folder of Parquet tables (see ``edgemate.sources.tables.SCHEMAS``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files or tables also
take an ``output_dir``, which defaults to scratch space that is removed when the application exits.

A ``<NAME>_SQL`` constant next to a job is the equivalent DuckDB query, used as a test reference.
"""
