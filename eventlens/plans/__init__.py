"""Ready-made jobs over the raw event tables.

Each job is a function ``job(spark, base_dir)`` that reads the tables it needs from
``<base_dir>/<table>.parquet`` and returns its result as a DataFrame. Where a job's result can be stated
in SQL, the statement sits beside it as a constant ending in ``_SQL``, written for DuckDB over views
named after the tables; the tests compare the two.
"""
