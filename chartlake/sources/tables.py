"""Readers for the chart tables stored as Parquet.

``chart_entries`` holds raw chart rows as text, ``chart_feed`` the daily
drops delivered after the history, ``chart_archives`` the zipped CSV uploads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.cleaning import clean_chart_rows
from chartlake.schema import NULL_TOKENS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chart rows: nine nullable text columns, exactly as the source held them."""
    return spark.read.parquet(table_path(data_dir, "chart_entries"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered chart drops: ids, arrival time and the nine raw text fields."""
    return spark.read.parquet(table_path(data_dir, "chart_feed"))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipped CSV uploads: id, landing path, upload time and the zip bytes."""
    return spark.read.parquet(table_path(data_dir, "chart_archives"))


def exact_text_filter(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose raw ``column`` is exactly one of ``values``.

    Used before cleaning so the predicate reaches the Parquet scan. It is
    equivalent to filtering the cleaned column because none of the values is
    a missing-value token (checked here).
    """
    if values is None:
        return df
    values = list(values)
    bad = [v for v in values if v is None or v in NULL_TOKENS]
    if bad:
        raise ValueError(f"cannot pre-filter {column} on missing-value tokens {bad!r}")
    if len(values) == 1:
        return df.where(F.col(column) == values[0])
    return df.where(F.col(column).isin(values))


def clean_entries(
    raw: DataFrame,
    charts: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cleaned chart rows, optionally limited to exact chart and region values."""
    raw = exact_text_filter(raw, "chart", charts)
    raw = exact_text_filter(raw, "region", regions)
    return clean_chart_rows(raw, keep=keep)


def chart_rows(
    spark: SparkSession,
    data_dir: str,
    charts: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Cleaned rows of ``chart_entries`` (the fact-table rules), pre-filtered at the scan."""
    return clean_entries(read_entries(spark, data_dir), charts=charts, regions=regions)
