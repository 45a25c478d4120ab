"""Row filters that select number-one entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.schema import GLOBAL_REGION, TOP200


def filter_number_ones(df: DataFrame, chart: str = TOP200, rank: int = 1) -> DataFrame:
    """First places (``rank``) on ``chart``; text compares exactly."""
    return df.where((F.col("rank") == F.lit(rank)) & (F.col("chart") == F.lit(chart)))


def filter_global_number_ones(
    df: DataFrame, region: str = GLOBAL_REGION, chart: str = TOP200, rank: int = 1
) -> DataFrame:
    """First places on ``chart`` in exactly ``region`` ('global' is another region)."""
    return filter_number_ones(df, chart, rank).where(F.col("region") == F.lit(region))
