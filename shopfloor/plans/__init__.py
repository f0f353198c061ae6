"""Named end-to-end queries: functions of ``(spark, folder)``.

``folder`` holds the raw tables as ``<name>.parquet``.  Each function reads
the tables it needs and returns a DataFrame; where a query can be stated in
SQL, the module keeps that statement beside it (DuckDB dialect, over views
named after the tables) as an independent check of the DataFrame plan.
"""
