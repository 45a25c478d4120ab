"""Queries over the cleaned chart history: number-one runs, track life, streams, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators import history as H
from chartlake.operators import lifecycle as L
from chartlake.operators import periods as P
from chartlake.operators.filters import filter_number_ones
from chartlake.queries.sqltext import with_cleaned
from chartlake.schema import TOP200, VIRAL50
from chartlake.session import use_utc
from chartlake.sinks.writers import ensure_database, overwrite_table_sink, qualified
from chartlake.sources.tables import chart_rows

DATABASE = "chartlake"


def _rows(spark: SparkSession, data_dir: str, *charts: str) -> DataFrame:
    use_utc(spark)
    return chart_rows(spark, data_dir, charts=list(charts) if charts else None)


def daily_number_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's number-one tracks per region on the top200 chart."""
    return H.daily_number_ones(_rows(spark, data_dir, TOP200))


def number_one_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days a track held number one in a region."""
    return H.number_one_streaks(_rows(spark, data_dir, TOP200))


def longest_number_one_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the longest number-one runs (ties kept)."""
    return H.longest_number_one_runs(_rows(spark, data_dir, TOP200))


def track_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debut, peak, last day and days on chart of each track per chart and region."""
    return H.track_chart_summary(_rows(spark, data_dir, TOP200, VIRAL50))


def artist_stream_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total top200 streams per artist credit and region."""
    return H.artist_stream_totals(_rows(spark, data_dir, TOP200))


def monthly_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly top200 streams, rows and distinct tracks per region."""
    return H.monthly_region_streams(_rows(spark, data_dir, TOP200))


def global_regional_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's daily tracks that are also on the Global chart that day."""
    return H.global_regional_overlap(_rows(spark, data_dir, TOP200))


def cross_region_number_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that were number one in two or more regions besides Global."""
    return H.cross_region_number_ones(_rows(spark, data_dir, TOP200))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart and day, how many tracks were not on it the day before."""
    return H.chart_turnover(_rows(spark, data_dir, TOP200, VIRAL50))


def artist_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist credit with most top200 slots per region and day, with its share."""
    return H.artist_daily_share(_rows(spark, data_dir, TOP200))


def weekly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-streamed tracks per region and week."""
    return H.weekly_top_tracks(_rows(spark, data_dir, TOP200), k=10)


def year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-streamed tracks per region and calendar year."""
    return H.year_end_chart(_rows(spark, data_dir, TOP200), k=100)


def chart_points_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists ranked per region and year by chart points."""
    return H.chart_points_ranking(_rows(spark, data_dir, TOP200), k=20)


def rank_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of day-over-day rank moves per region and chart."""
    return H.rank_change_distribution(_rows(spark, data_dir, TOP200, VIRAL50))


def rank_band_stream_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's top200 streams by rank band."""
    return H.rank_band_stream_share(_rows(spark, data_dir, TOP200))


def artist_regional_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions each artist credit charted in and reached number one in, besides Global."""
    return H.artist_regional_reach(_rows(spark, data_dir, TOP200))


def debut_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region's top200 debuts still charting after each week."""
    return L.debut_survival(_rows(spark, data_dir, TOP200))


def viral_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, how often tracks enter viral50 before top200, and by how many days."""
    return L.viral_crossover(_rows(spark, data_dir, TOP200, VIRAL50))



def period_leaders(spark: SparkSession, data_dir: str, lengths: Sequence[int] = (7, 28, 91, 364)) -> DataFrame:
    """Per region, the artists most often number one in the week, four weeks, quarter and year ending on each day.

    The counts per block of days are saved as ``number_one_blocks``, which answers any other period too.
    """
    ensure_database(spark, DATABASE)
    firsts = filter_number_ones(_rows(spark, data_dir, TOP200))
    name = qualified(DATABASE, "number_one_blocks")
    overwrite_table_sink(P.block_counts(firsts, ["region", "artist"]), name)
    blocks = spark.table(name)
    ends = blocks.where("level = 0").agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day")).select(F.date_from_unix_date(F.col("day").cast("int")).alias("last_day"))
    return P.period_leaders(blocks, days.withColumn("days", F.explode(F.array(*map(F.lit, lengths)))))


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

DAILY_NUMBER_ONES_SQL = with_cleaned(
    """SELECT chart_date, region, url, title, artist, count(*) AS rows, max(streams) AS streams
FROM cleaned WHERE rank = 1 AND chart = 'top200' AND chart_date IS NOT NULL
GROUP BY chart_date, region, url, title, artist"""
)

NUMBER_ONE_STREAKS_SQL = with_cleaned(
    """, d AS (SELECT DISTINCT region, url, chart_date FROM cleaned
  WHERE rank = 1 AND chart = 'top200' AND region IS NOT NULL AND url IS NOT NULL AND chart_date IS NOT NULL),
g AS (SELECT *, chart_date - CAST(row_number() OVER (PARTITION BY region, url ORDER BY chart_date) AS INTEGER) AS grp FROM d)
SELECT region, url, min(chart_date) AS start_date, max(chart_date) AS end_date,
  CAST(max(chart_date) - min(chart_date) + 1 AS BIGINT) AS days
FROM g GROUP BY region, url, grp"""
)

LONGEST_NUMBER_ONE_RUNS_SQL = with_cleaned(
    """, ones AS (SELECT * FROM cleaned
  WHERE rank = 1 AND chart = 'top200' AND region IS NOT NULL AND url IS NOT NULL AND chart_date IS NOT NULL),
d AS (SELECT DISTINCT region, url, chart_date FROM ones),
g AS (SELECT *, chart_date - CAST(row_number() OVER (PARTITION BY region, url ORDER BY chart_date) AS INTEGER) AS grp FROM d),
s AS (SELECT region, url, min(chart_date) AS start_date, max(chart_date) AS end_date,
  CAST(max(chart_date) - min(chart_date) + 1 AS BIGINT) AS days FROM g GROUP BY region, url, grp),
b AS (SELECT * FROM s QUALIFY days = max(days) OVER (PARTITION BY region))
SELECT b.region, b.url, b.start_date, b.end_date, b.days,
  (SELECT min(o.title COLLATE "C") FROM ones o WHERE o.region = b.region AND o.url = b.url
     AND o.chart_date BETWEEN b.start_date AND b.end_date) AS title,
  (SELECT min(o.artist COLLATE "C") FROM ones o WHERE o.region = b.region AND o.url = b.url
     AND o.chart_date BETWEEN b.start_date AND b.end_date) AS artist
FROM b"""
)

TRACK_CHART_SUMMARY_SQL = with_cleaned(
    """, c AS (SELECT * FROM cleaned WHERE chart IN ('top200', 'viral50')
  AND url IS NOT NULL AND region IS NOT NULL AND chart_date IS NOT NULL AND rank IS NOT NULL),
a AS (SELECT url, region, chart, min(chart_date) AS first_date, max(chart_date) AS last_date,
  count(DISTINCT chart_date) AS days_on_chart, min(rank) AS peak_rank FROM c GROUP BY url, region, chart)
SELECT a.url, a.region, a.chart, a.first_date, a.last_date, a.days_on_chart, a.peak_rank,
  (SELECT min(chart_date) FROM c WHERE c.url = a.url AND c.region = a.region AND c.chart = a.chart
     AND c.rank = a.peak_rank) AS peak_date,
  (SELECT min(rank) FROM c WHERE c.url = a.url AND c.region = a.region AND c.chart = a.chart
     AND c.chart_date = a.first_date) AS debut_rank
FROM a"""
)

ARTIST_STREAM_TOTALS_SQL = with_cleaned(
    """SELECT artist, region, CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams, count(*) AS rows,
  count(DISTINCT chart_date) AS days
FROM cleaned WHERE chart = 'top200' GROUP BY artist, region"""
)

MONTHLY_REGION_STREAMS_SQL = with_cleaned(
    """SELECT CAST(date_trunc('month', chart_date) AS DATE) AS month, region,
  CAST(coalesce(sum(streams), 0) AS BIGINT) AS total_streams, count(*) AS rows,
  count(DISTINCT url) AS distinct_tracks
FROM cleaned WHERE chart = 'top200' AND chart_date IS NOT NULL GROUP BY 1, 2"""
)

GLOBAL_REGIONAL_OVERLAP_SQL = with_cleaned(
    """, d AS (SELECT DISTINCT chart_date, region, url FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL),
g AS (SELECT chart_date, url FROM d WHERE region = 'Global')
SELECT d.chart_date, d.region, count(*) AS tracks, count(g.url) AS shared, count(g.url) / count(*) AS share
FROM d LEFT JOIN g ON d.chart_date = g.chart_date AND d.url = g.url
WHERE d.region <> 'Global' GROUP BY d.chart_date, d.region"""
)

CROSS_REGION_NUMBER_ONES_SQL = with_cleaned(
    """SELECT url, count(DISTINCT region) AS regions, count(*) AS number_one_rows, min(chart_date) AS first_date
FROM cleaned WHERE rank = 1 AND chart = 'top200' AND url IS NOT NULL AND region IS NOT NULL
  AND region <> 'Global'
GROUP BY url HAVING count(DISTINCT region) >= 2"""
)

CHART_TURNOVER_SQL = with_cleaned(
    """, d AS (SELECT DISTINCT chart_date, region, chart, url FROM cleaned WHERE chart IN ('top200', 'viral50')
  AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL)
SELECT d.chart_date, d.region, d.chart, count(*) AS tracks, count(*) - count(p.url) AS new_tracks
FROM d LEFT JOIN d p ON p.region = d.region AND p.chart = d.chart AND p.url = d.url
  AND p.chart_date = d.chart_date - 1
GROUP BY d.chart_date, d.region, d.chart"""
)

ARTIST_DAILY_SHARE_SQL = with_cleaned(
    """, s AS (SELECT chart_date, region, artist, count(*) AS slots FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL GROUP BY chart_date, region, artist)
SELECT chart_date, region, artist, slots, slots / sum(slots) OVER (PARTITION BY chart_date, region) AS share
FROM s QUALIFY slots = max(slots) OVER (PARTITION BY chart_date, region)"""
)

WEEKLY_TOP_TRACKS_SQL = with_cleaned(
    """, s AS (SELECT CAST(date_trunc('week', chart_date) AS DATE) AS week_start, region, url,
  CAST(coalesce(sum(streams), 0) AS BIGINT) AS week_streams FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY week_start, region ORDER BY week_streams DESC) AS position FROM s)
WHERE position <= 10"""
)

YEAR_END_CHART_SQL = with_cleaned(
    """, s AS (SELECT CAST(year(chart_date) AS INTEGER) AS year, region, url,
  CAST(coalesce(sum(streams), 0) AS BIGINT) AS year_streams FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY year, region ORDER BY year_streams DESC) AS position FROM s)
WHERE position <= 100"""
)

CHART_POINTS_RANKING_SQL = with_cleaned(
    """, s AS (SELECT CAST(year(chart_date) AS INTEGER) AS year, region, artist,
  CAST(sum(201 - rank) AS BIGINT) AS points FROM cleaned
  WHERE chart = 'top200' AND chart_date IS NOT NULL AND region IS NOT NULL AND rank BETWEEN 1 AND 200
  GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY year, region ORDER BY points DESC) AS position FROM s)
WHERE position <= 20"""
)

RANK_CHANGE_DISTRIBUTION_SQL = with_cleaned(
    """, d AS (SELECT region, chart, url, chart_date, min(rank) AS day_rank FROM cleaned
  WHERE chart IN ('top200', 'viral50') AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL
    AND rank IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT d.region, d.chart, p.day_rank - d.day_rank AS change, count(*) AS moves
FROM d JOIN d p ON p.region = d.region AND p.chart = d.chart AND p.url = d.url AND p.chart_date = d.chart_date - 1
GROUP BY 1, 2, 3"""
)

RANK_BAND_STREAM_SHARE_SQL = with_cleaned(
    """, s AS (SELECT region, CASE WHEN rank <= 10 THEN '1-10' WHEN rank <= 50 THEN '11-50' ELSE '51-200' END AS band,
  CAST(sum(streams) AS BIGINT) AS streams FROM cleaned
  WHERE chart = 'top200' AND region IS NOT NULL AND streams IS NOT NULL AND rank BETWEEN 1 AND 200 GROUP BY 1, 2)
SELECT region, band, streams,
  CASE WHEN sum(streams) OVER (PARTITION BY region) <> 0 THEN streams / sum(streams) OVER (PARTITION BY region) END
    AS share
FROM s"""
)

ARTIST_REGIONAL_REACH_SQL = with_cleaned(
    """SELECT artist,
  count(DISTINCT region) FILTER (WHERE region <> 'Global') AS regions,
  count(DISTINCT region) FILTER (WHERE region <> 'Global' AND rank = 1) AS number_one_regions,
  min(chart_date) AS first_date
FROM cleaned WHERE chart = 'top200' AND artist IS NOT NULL GROUP BY artist"""
)

DEBUT_SURVIVAL_SQL = with_cleaned(
    """, t AS (SELECT region, url, min(chart_date) AS debut, max(chart_date) AS last FROM cleaned
  WHERE chart = 'top200' AND url IS NOT NULL AND region IS NOT NULL AND chart_date IS NOT NULL GROUP BY region, url),
k AS (SELECT region, (last - debut) // 7 AS life, last < max(last) OVER (PARTITION BY region) AS over FROM t
  QUALIFY debut > min(debut) OVER (PARTITION BY region)),
w AS (SELECT region, unnest(range(max(life) + 1)) AS week FROM k GROUP BY region),
n AS (SELECT w.region, w.week, count(*) AS at_risk, count(*) FILTER (WHERE k.life = w.week AND k.over) AS ended
  FROM w JOIN k ON k.region = w.region AND k.life >= w.week GROUP BY w.region, w.week)
SELECT region, week, at_risk, ended,
  product(1 - ended / at_risk) OVER (PARTITION BY region ORDER BY week) AS survival FROM n"""
)

VIRAL_CROSSOVER_SQL = with_cleaned(
    """, e AS (SELECT region, url, chart, min(chart_date) AS day FROM cleaned WHERE chart IN ('top200', 'viral50')
  AND url IS NOT NULL AND region IS NOT NULL AND chart_date IS NOT NULL GROUP BY ALL),
k AS (SELECT *, day = min(day) OVER (PARTITION BY region, chart) AS unknown FROM e),
t AS (SELECT region, url, min(day) FILTER (WHERE chart = 'viral50') AS v, min(day) FILTER (WHERE chart = 'top200') AS t
  FROM k GROUP BY region, url HAVING NOT bool_or(unknown)),
r AS (SELECT *, row_number() OVER (PARTITION BY region, v < t ORDER BY t - v) AS pos,
  count(*) OVER (PARTITION BY region, v < t) AS n FROM t WHERE v IS NOT NULL)
SELECT region, count(*) AS viral_tracks, count(*) FILTER (WHERE v < t) AS viral_first,
  count(*) FILTER (WHERE v = t) AS same_day, count(*) FILTER (WHERE v > t) AS top200_first,
  max(t - v) FILTER (WHERE v < t AND pos = ceil(n / 2)) AS median_lead_days
FROM r GROUP BY region"""
)

PERIOD_LEADERS_SQL = with_cleaned(
    """, firsts AS (SELECT chart_date, region, artist, count(*) AS n FROM cleaned
  WHERE rank = 1 AND chart = 'top200' AND chart_date IS NOT NULL GROUP BY ALL),
periods AS (SELECT CAST(unnest(generate_series(min(chart_date), max(chart_date), INTERVAL 1 DAY)) AS DATE) AS last_day FROM firsts),
counts AS (SELECT last_day, days, region, artist, CAST(sum(n) AS BIGINT) AS top_count
  FROM periods, (VALUES (7), (28), (91), (364)) AS l(days), firsts
  WHERE chart_date <= last_day AND chart_date > last_day - days GROUP BY ALL)
SELECT * FROM counts QUALIFY rank() OVER (PARTITION BY last_day, days, region ORDER BY top_count DESC) = 1"""
)
