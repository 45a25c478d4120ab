"""Region graphs and track similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import graph as G
from chartlake.operators import similarity as SIM
from chartlake.schema import TOP200
from chartlake.session import use_utc
from chartlake.sources.tables import chart_rows


def region_similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions clustered by shared number-one tracks (connected components)."""
    return G.region_similarity_components(chart_rows(spark, data_dir, charts=[TOP200]))


def region_trendsetter_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of regions over the graph of which regions chart tracks first."""
    use_utc(spark)
    return G.region_trendsetter_rank(chart_rows(spark, data_dir, charts=[TOP200]))


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most similar long-charting tracks by regional chart footprint."""
    use_utc(spark)
    return SIM.similar_tracks(chart_rows(spark, data_dir, charts=[TOP200]), k=5)
