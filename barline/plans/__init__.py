"""Jobs: each function reads the tables in a data folder and returns the job's DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables (``bar_store.parquet``, ``kline_pulls.parquet``, ``ticks.parquet``,
``catalog_docs.parquet``, ``backtest_runs.parquet``).
"""
