"""Number-one reports over the cleaned chart history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import reports as R
from chartlake.queries.sqltext import with_cleaned
from chartlake.schema import GLOBAL_REGION, TOP200
from chartlake.session import use_utc
from chartlake.sinks.writers import ensure_database, overwrite_table_sink, qualified
from chartlake.sources.tables import chart_rows


# Database the single reports are saved to.
DATABASE = "chartlake_reports"


def _number_one_rows(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    use_utc(spark)
    return chart_rows(spark, data_dir, charts=[TOP200], regions=[region] if region else None)


def _saved(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Save ``report`` as ``DATABASE.name`` (replacing it) and return the saved rows, highest count first."""
    ensure_database(spark, DATABASE)
    table = qualified(DATABASE, name)
    overwrite_table_sink(report, table)
    return R.order_by_top_count(spark.table(table))


def global_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each track was number one on the Global top200 chart; saved as a table."""
    report = R.global_top_songs(_number_one_rows(spark, data_dir, GLOBAL_REGION), ordered=False)
    return _saved(spark, report, "global_top_songs")


def global_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each artist credit held number one on the Global top200 chart; saved as a table."""
    report = R.global_top_artists(_number_one_rows(spark, data_dir, GLOBAL_REGION), ordered=False)
    return _saved(spark, report, "global_top_artists")


def regional_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each track was number one in each region, Global included; saved as a table."""
    report = R.regional_top_songs(_number_one_rows(spark, data_dir), ordered=False)
    return _saved(spark, report, "regional_top_songs")


def regional_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each artist credit held number one in each region, Global included; saved as a table."""
    report = R.regional_top_artists(_number_one_rows(spark, data_dir), ordered=False)
    return _saved(spark, report, "regional_top_artists")


def song_totals_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-one counts of each song summed over all regions and urls."""
    return R.song_totals_all_regions(_number_one_rows(spark, data_dir))


def artist_totals_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-one counts of each artist credit summed over all regions."""
    return R.artist_totals_all_regions(_number_one_rows(spark, data_dir))


def top_songs_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest number-one counts of songs in each region, ties kept."""
    return R.top_songs_per_region(_number_one_rows(spark, data_dir), k=10)


def top_artists_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest number-one counts of artist credits in each region, ties kept."""
    return R.top_artists_per_region(_number_one_rows(spark, data_dir), k=10)


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).
GLOBAL_TOP_SONGS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist || ' - ' || title AS song FROM cleaned
WHERE region = 'Global' AND rank = 1 AND chart = 'top200'
GROUP BY title, artist, url"""
)
GLOBAL_TOP_ARTISTS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist FROM cleaned
WHERE region = 'Global' AND rank = 1 AND chart = 'top200' GROUP BY artist"""
)
REGIONAL_TOP_SONGS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist || ' - ' || title AS song, artist, title, region FROM cleaned
WHERE rank = 1 AND chart = 'top200' GROUP BY title, artist, url, region"""
)
REGIONAL_TOP_ARTISTS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist, region FROM cleaned
WHERE rank = 1 AND chart = 'top200' GROUP BY artist, region"""
)
SONG_TOTALS_ALL_REGIONS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist || ' - ' || title AS song, artist, title FROM cleaned
WHERE rank = 1 AND chart = 'top200' GROUP BY artist, title"""
)
ARTIST_TOTALS_ALL_REGIONS_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist FROM cleaned
WHERE rank = 1 AND chart = 'top200' GROUP BY artist"""
)
TOP_SONGS_PER_REGION_SQL = with_cleaned(
    """SELECT region, position, top_count, song, artist, title FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY top_count DESC) AS position FROM (
    SELECT count(*) AS top_count, artist || ' - ' || title AS song, artist, title, region FROM cleaned
    WHERE rank = 1 AND chart = 'top200' GROUP BY title, artist, url, region))
WHERE position <= 10"""
)
TOP_ARTISTS_PER_REGION_SQL = with_cleaned(
    """SELECT region, position, artist, top_count FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY top_count DESC) AS position FROM (
    SELECT count(*) AS top_count, artist, region FROM cleaned
    WHERE rank = 1 AND chart = 'top200' GROUP BY artist, region))
WHERE position <= 10"""
)
