"""The domain jobs. Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Each module also keeps, beside
the jobs, reference SQL (DuckDB dialect, over views named like the tables) that states the
same result independently; the tests compare the two.
"""
