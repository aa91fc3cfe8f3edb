"""Named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder of ``<table>.parquet`` tables.  Where a job's result
can be stated in SQL, the statement is kept beside it as an upper-case
``*_SQL`` constant (DuckDB dialect, tables registered as views by name); the
tests run both and compare.
"""
