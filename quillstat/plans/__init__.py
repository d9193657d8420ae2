"""Named study jobs.  Each takes ``(spark, folder)``: a session and a folder of
Parquet tables (``store_sales.parquet`` and so on), and returns a DataFrame."""
