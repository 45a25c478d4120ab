"""Approximate aggregates and the streams-versus-rank model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import stats as S
from chartlake.queries.sqltext import with_cleaned
from chartlake.schema import TOP200
from chartlake.session import use_utc
from chartlake.sources.tables import chart_rows


def approx_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tracks per region and month on the top200 chart."""
    use_utc(spark)
    return S.approx_distinct_tracks(chart_rows(spark, data_dir, charts=[TOP200]))


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of top200 streams per region."""
    return S.approx_stream_quantiles(chart_rows(spark, data_dir, charts=[TOP200]))


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist credits with the largest shares of number-one slots, in one bounded pass."""
    return S.approx_top_artists(chart_rows(spark, data_dir, charts=[TOP200]))


def streams_rank_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, how streams fall with chart position (log-log least squares)."""
    return S.streams_rank_fit(chart_rows(spark, data_dir, charts=[TOP200]))


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """top200 entries far off their region's fitted streams-versus-rank line."""
    use_utc(spark)
    return S.stream_anomalies(chart_rows(spark, data_dir, charts=[TOP200]))


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

STREAMS_RANK_FIT_SQL = with_cleaned(
    """, f AS (SELECT region, ln(rank) AS x, ln(streams) AS y FROM cleaned
  WHERE chart = 'top200' AND region IS NOT NULL AND rank BETWEEN 1 AND 200 AND streams > 0)
SELECT region, count(*) AS rows,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(DISTINCT x) >= 2 THEN regr_slope(y, x) END AS slope,
  CASE WHEN count(DISTINCT x) >= 2 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM f GROUP BY region"""
)

STREAM_ANOMALIES_SQL = with_cleaned(
    """, f AS (SELECT chart_date, region, rank, url, streams, ln(rank) AS x, ln(streams) AS y FROM cleaned
  WHERE chart = 'top200' AND region IS NOT NULL AND rank BETWEEN 1 AND 200 AND streams > 0),
m AS (SELECT region, regr_intercept(y, x) AS a, regr_slope(y, x) AS b FROM f GROUP BY region
  HAVING count(DISTINCT x) >= 2)
SELECT f.chart_date, f.region, f.rank, f.url, f.streams, f.y - (m.a + m.b * f.x) AS residual
FROM f JOIN m USING (region) WHERE abs(f.y - (m.a + m.b * f.x)) > 1.0"""
)
