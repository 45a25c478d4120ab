"""Readers: the Parquet chart tables, plain and zipped CSV, SQL text."""
