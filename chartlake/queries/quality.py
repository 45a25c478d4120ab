"""Data-quality queries over the chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import quality as QC
from chartlake.queries.sqltext import TOKENS_SQL_LIST, with_cleaned
from chartlake.schema import CHART_FIELDS, TOP200, VIRAL50
from chartlake.session import use_utc
from chartlake.sources.tables import chart_rows, read_entries


def raw_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and longest values of each raw column."""
    return QC.raw_value_profile(read_entries(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return QC.duplicate_row_report(read_entries(spark, data_dir))


def chart_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily charts with missing, repeated or out-of-range ranks."""
    use_utc(spark)
    return QC.chart_integrity_check(chart_rows(spark, data_dir, charts=[TOP200, VIRAL50]))


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region names that differ only by case or surrounding spaces."""
    return QC.region_spelling_variants(chart_rows(spark, data_dir))


def trend_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose trend label disagrees with the previous day's position."""
    use_utc(spark)
    return QC.trend_consistency_check(chart_rows(spark, data_dir, charts=[TOP200, VIRAL50]))


def rank_streams_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """top200 charts where a lower position shows more streams than the one above."""
    use_utc(spark)
    return QC.rank_streams_inversions(chart_rows(spark, data_dir, charts=[TOP200]))


def song_url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs that chart under more than one track url."""
    use_utc(spark)
    return QC.song_url_variants(chart_rows(spark, data_dir))


def chart_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and chart, the chart days present and missing between the first and last."""
    use_utc(spark)
    return QC.chart_day_gaps(chart_rows(spark, data_dir, charts=[TOP200, VIRAL50]))


def masked_token_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles and artists lost to cleaning because they equal a missing-value token."""
    return QC.masked_token_titles(read_entries(spark, data_dir))


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

RAW_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({TOKENS_SQL_LIST})) AS missing,
  count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({TOKENS_SQL_LIST})) AS distinct_values,
  CAST(max(length({c})) FILTER (WHERE {c} NOT IN ({TOKENS_SQL_LIST})) AS BIGINT) AS max_length
FROM chart_entries"""
    for c in CHART_FIELDS
)

DUPLICATE_ROW_REPORT_SQL = f"""SELECT {', '.join(CHART_FIELDS)}, count(*) AS copies FROM chart_entries
GROUP BY ALL HAVING count(*) > 1"""

CHART_INTEGRITY_CHECK_SQL = with_cleaned(
    """, c AS (SELECT *, CASE chart WHEN 'top200' THEN 200 ELSE 50 END AS len FROM cleaned
  WHERE chart IN ('top200', 'viral50') AND chart_date IS NOT NULL AND region IS NOT NULL),
r AS (SELECT chart_date, region, chart, any_value(len) AS len, count(*) AS rows,
  count(DISTINCT rank) FILTER (WHERE rank BETWEEN 1 AND len) AS present,
  count(*) FILTER (WHERE rank IS NULL OR rank NOT BETWEEN 1 AND len) AS out_of_range
  FROM c GROUP BY 1, 2, 3),
rep AS (SELECT chart_date, region, chart, count(*) AS repeated_ranks FROM (
  SELECT chart_date, region, chart, rank FROM c WHERE rank BETWEEN 1 AND len
  GROUP BY 1, 2, 3, 4 HAVING count(*) > 1) GROUP BY 1, 2, 3)
SELECT r.chart_date, r.region, r.chart, r.rows, r.len - r.present AS missing_ranks,
  coalesce(rep.repeated_ranks, 0) AS repeated_ranks, r.out_of_range
FROM r LEFT JOIN rep USING (chart_date, region, chart)
WHERE r.len - r.present > 0 OR coalesce(rep.repeated_ranks, 0) > 0 OR r.out_of_range > 0"""
)

REGION_SPELLING_VARIANTS_SQL = with_cleaned(
    """, r AS (SELECT region, lower(trim(region, ' ')) AS region_key, count(*) AS rows FROM cleaned
  WHERE region IS NOT NULL GROUP BY region)
SELECT region_key, region, rows FROM r QUALIFY count(*) OVER (PARTITION BY region_key) > 1"""
)

TREND_CONSISTENCY_CHECK_SQL = with_cleaned(
    """, c AS (SELECT chart_date, region, chart, rank, url, trend FROM cleaned
  WHERE chart IN ('top200', 'viral50') AND chart_date IS NOT NULL AND region IS NOT NULL
    AND url IS NOT NULL AND rank IS NOT NULL),
d AS (SELECT region, chart, url, chart_date, min(rank) AS day_rank FROM c GROUP BY ALL),
e AS (SELECT c.*, CASE WHEN d.day_rank IS NULL THEN 'NEW_ENTRY' WHEN c.rank < d.day_rank THEN 'MOVE_UP'
    WHEN c.rank > d.day_rank THEN 'MOVE_DOWN' ELSE 'SAME_POSITION' END AS expected_trend
  FROM c LEFT JOIN d ON d.region = c.region AND d.chart = c.chart AND d.url = c.url
    AND d.chart_date = c.chart_date - 1)
SELECT * FROM e WHERE trend IS DISTINCT FROM expected_trend"""
)

RANK_STREAMS_INVERSIONS_SQL = with_cleaned(
    """, p AS (SELECT chart_date, region, rank, min(streams) AS lo, max(streams) AS hi FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL AND rank IS NOT NULL
    AND streams IS NOT NULL GROUP BY ALL)
SELECT a.chart_date, a.region, count(*) AS inversions, min(a.rank) AS first_rank
FROM p a JOIN p b ON a.chart_date = b.chart_date AND a.region = b.region AND b.rank = a.rank + 1
WHERE b.hi > a.lo GROUP BY 1, 2"""
)

SONG_URL_VARIANTS_SQL = with_cleaned(
    """SELECT title, artist, count(DISTINCT url) AS urls, count(*) AS rows, min(chart_date) AS first_date
FROM cleaned WHERE title IS NOT NULL AND artist IS NOT NULL AND url IS NOT NULL
GROUP BY title, artist HAVING count(DISTINCT url) >= 2"""
)

MASKED_TOKEN_TITLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows,
  count(DISTINCT CASE WHEN url IN ({TOKENS_SQL_LIST}) THEN NULL ELSE url END) AS urls
FROM chart_entries WHERE {c} IN ({TOKENS_SQL_LIST}) AND {c} <> '' GROUP BY {c}"""
    for c in ("title", "artist")
)

CHART_DAY_GAPS_SQL = with_cleaned(
    """SELECT region, chart, min(chart_date) AS first_date, max(chart_date) AS last_date,
  count(DISTINCT chart_date) AS days,
  CAST(max(chart_date) - min(chart_date) + 1 - count(DISTINCT chart_date) AS BIGINT) AS missing_days
FROM cleaned WHERE chart IN ('top200', 'viral50') AND chart_date IS NOT NULL AND region IS NOT NULL
GROUP BY region, chart"""
)
