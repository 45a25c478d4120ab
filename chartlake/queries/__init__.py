"""Ready-to-run queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the chart tables as Parquet
(``chart_entries.parquet``, ``chart_feed.parquet``, ``chart_archives.parquet``).
Each function reads what it needs, applies the cleaning rules and the
operator, and returns the lazy result; nothing is collected.
"""
