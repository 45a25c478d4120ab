"""Streaming queries over the chart feed; each runs its stream to completion and returns the result.

Tables and streaming checkpoints are written below the session's shared
checkpoint folder, one fresh folder per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.labels import song_label
from chartlake.operators.feed import FEED_KEYS
from chartlake.queries.sqltext import CLEANED_FEED_SQL
from chartlake.schema import FACT_FIELDS, TOP200
from chartlake.session import scratch_path, use_utc
from chartlake.streaming import feed as S
from chartlake.streaming import publication

# A glob, so that the table may be one file or a folder of files.
FEED_TABLE = "chart_feed[.]parquet"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    S.use_disk_state(spark)
    return S.feed_stream(spark, f"{data_dir.rstrip('/')}/{FEED_TABLE}")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered feed row exactly once, cleaned, appended by a stream to a day-partitioned table."""
    out = scratch_path(spark, "feed-rows")
    S.ingest_feed(_stream(spark, data_dir), out, scratch_path(spark, "feed-rows-checkpoint"))
    return spark.read.parquet(out).select(*FEED_KEYS, *FACT_FIELDS)


def feed_current_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the current drop of each day, region and chart, kept current by a stateful stream."""
    out = scratch_path(spark, "current-rows")
    S.track_current_drops(_stream(spark, data_dir), out, scratch_path(spark, "current-rows-checkpoint"))
    return S.current_rows(spark, out)


def _number_ones(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("chart") == TOP200) & (F.col("rank") == 1))


def _daily_song_counts(rows: DataFrame) -> DataFrame:
    return _number_ones(rows).groupBy("chart_date", "title", "artist", "url", "region").agg(
        F.count(F.lit(1)).alias("n")
    )


def _follow_days(spark: SparkSession, data_dir: str, compute, lookback_days: int = 0, keep=None) -> DataFrame:
    """Run the feed stream with a daily result of its current drops; return that result."""
    rows, daily, state = (scratch_path(spark, n) for n in ("current-rows", "daily-results", "current-rows-checkpoint"))
    derivations = [S.refresh_days(daily, compute, lookback_days)]
    S.track_current_drops(_stream(spark, data_dir), rows, state, derivations, keep)
    return S.daily_results(spark, daily)


def streaming_regional_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-one counts per track and region, kept current as drops and restatements stream in."""
    daily = _follow_days(spark, data_dir, _daily_song_counts)
    totals = daily.groupBy("title", "artist", "url", "region").agg(F.sum("n").cast("bigint").alias("top_count"))
    return totals.select("top_count", song_label().alias("song"), "artist", "title", "region")


def streaming_regional_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-one counts per artist credit and region, kept current as drops stream in."""
    daily = _follow_days(spark, data_dir, _daily_song_counts)
    totals = daily.groupBy("artist", "region").agg(F.sum("n").cast("bigint").alias("top_count"))
    return totals.select("top_count", "artist", "region")


def _alerts(rows: DataFrame) -> DataFrame:
    top = rows.where(F.col("chart") == TOP200)
    ones = _number_ones(top).where(F.col("url").isNotNull()).select("chart_date", "region", "url").distinct()
    charted = top.select("chart_date", "region").distinct()
    prev_ones = ones.select(F.date_add("chart_date", 1).alias("chart_date"), "region", "url")
    prev_charted = charted.select(F.date_add("chart_date", 1).alias("chart_date"), "region")
    return ones.join(prev_charted, ["chart_date", "region"], "left_semi").join(
        prev_ones, ["chart_date", "region", "url"], "left_anti"
    )


def new_number_one_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a region's top200 gets a number one it did not have the day before."""
    return _follow_days(spark, data_dir, _alerts, lookback_days=1).select("chart_date", "region", "url")


def _daily_streams(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("chart") == TOP200).groupBy("chart_date", "region").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("total_streams"),
        F.count(F.lit(1)).alias("rows"),
    )


def streaming_daily_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top200 stream totals per region from drops received within a week of the day's end.

    Whether a drop counts depends on its own arrival time alone, so files may
    be processed in any order.
    """
    totals = _follow_days(spark, data_dir, _daily_streams, keep=S.arrived_within(7))
    return totals.select("chart_date", "region", "total_streams", "rows")


def hourly_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows, drops and regions received per hour (one-hour tumbling windows)."""
    counts = scratch_path(spark, "hourly-counts")
    S.hourly_volume_stream(_stream(spark, data_dir), counts, scratch_path(spark, "hourly-checkpoint"))
    return S.hourly_volume(spark, counts).select("window_start", "rows", "drops", "regions")


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

def final_chart_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final rows of every chart of the feed that has closed; later deliveries go to a table of their own."""
    published, late = scratch_path(spark, "published-charts"), scratch_path(spark, "late-drops")
    publication.publish_closed_charts(_stream(spark, data_dir), published, scratch_path(spark, "published-charts-checkpoint"))
    publication.set_late_drops_aside(_stream(spark, data_dir), late, scratch_path(spark, "late-drops-checkpoint"))
    return spark.read.schema(publication.PUBLISHED_SCHEMA).parquet(published)


_CURRENT = f"""WITH f AS ({CLEANED_FEED_SQL}),
cur AS (SELECT chart_date, region, chart, arg_max(drop_id, (received_at, drop_id)) AS drop_id
  FROM (SELECT DISTINCT drop_id, chart_date, region, chart, received_at FROM f) GROUP BY ALL),
c AS (SELECT * FROM f WHERE drop_id IN (SELECT drop_id FROM cur))
"""

FEED_STREAM_INGEST_SQL = f"WITH f AS ({CLEANED_FEED_SQL}) SELECT * FROM f"
FEED_CURRENT_DROPS_SQL = _CURRENT + "SELECT * FROM c"
STREAMING_REGIONAL_TOP_SONGS_SQL = _CURRENT + """SELECT count(*) AS top_count, artist || ' - ' || title AS song,
  artist, title, region FROM c WHERE rank = 1 AND chart = 'top200' GROUP BY title, artist, url, region"""
STREAMING_REGIONAL_TOP_ARTISTS_SQL = _CURRENT + """SELECT count(*) AS top_count, artist, region FROM c
WHERE rank = 1 AND chart = 'top200' GROUP BY artist, region"""
NEW_NUMBER_ONE_ALERTS_SQL = _CURRENT + """, o AS (SELECT DISTINCT chart_date, region, url FROM c
  WHERE chart = 'top200' AND rank = 1 AND url IS NOT NULL),
t AS (SELECT DISTINCT chart_date, region FROM c WHERE chart = 'top200')
SELECT o.* FROM o WHERE EXISTS (SELECT 1 FROM t WHERE t.region = o.region AND t.chart_date = o.chart_date - 1)
  AND NOT EXISTS (SELECT 1 FROM o p WHERE p.region = o.region AND p.url = o.url AND p.chart_date = o.chart_date - 1)"""
STREAMING_DAILY_REGION_STREAMS_SQL = f"""WITH f AS ({CLEANED_FEED_SQL}),
k AS (SELECT * FROM f WHERE received_at < CAST(chart_date + 8 AS TIMESTAMP)),
cur AS (SELECT chart_date, region, chart, arg_max(drop_id, (received_at, drop_id)) AS drop_id
  FROM (SELECT DISTINCT drop_id, chart_date, region, chart, received_at FROM k) GROUP BY ALL)
SELECT chart_date, region, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams, count(*) AS rows
FROM k WHERE chart = 'top200' AND drop_id IN (SELECT drop_id FROM cur) GROUP BY chart_date, region"""
HOURLY_FEED_VOLUME_SQL = """SELECT date_trunc('hour', CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP)) AS window_start,
  count(DISTINCT feed_id) AS rows,
  count(DISTINCT drop_id) AS drops, count(DISTINCT region) AS regions FROM chart_feed GROUP BY 1"""

FINAL_CHART_PUBLICATION_SQL = f"""WITH f AS (SELECT *, CAST(chart_date + 8 AS TIMESTAMP) AS closed_at FROM ({CLEANED_FEED_SQL})),
drops AS (SELECT drop_id, chart_date, region, chart, closed_at, max(received_at) AS received_at FROM f GROUP BY ALL),
final AS (SELECT drop_id FROM drops WHERE received_at < closed_at AND closed_at <= (SELECT max(received_at) FROM f)
  QUALIFY row_number() OVER (PARTITION BY chart_date, region, chart ORDER BY received_at DESC, drop_id DESC) = 1)
SELECT feed_id, drop_id, closed_at, chart_date, region, chart, rank, title, artist, url, trend, streams FROM f JOIN final USING (drop_id)"""
