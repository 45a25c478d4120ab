"""SQL text over catalog tables, with bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_query_source(spark: SparkSession, query: str, **params: Any) -> DataFrame:
    """Run ``query`` with named parameters bound (``:name``), never spliced into the text.

    Table names are passed as parameters too and used through
    ``IDENTIFIER(:table)``, so a value holding quotes is only ever a value.
    """
    return spark.sql(query, args=params)
