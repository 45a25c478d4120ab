"""Batch queries over the chart feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators import feed as FD
from chartlake.operators.changes import change_log
from chartlake.operators.sheet import chart_sheet
from chartlake.plans import jobs
from chartlake.queries.sqltext import CLEANED_FEED_SQL, with_cleaned
from chartlake.session import use_utc
from chartlake.sinks.writers import ensure_database, overwrite_table_sink, qualified
from chartlake.sources.tables import chart_rows, read_entries, read_feed

DATABASE = "chartlake_upsert"
CHANGE_FIELDS = ("chart_date", "region", "chart", "rank", "url", "title", "artist", "trend", "streams")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return FD.clean_feed(read_feed(spark, data_dir))


def late_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops that arrived more than a day after their chart day ended."""
    return FD.late_drop_report(_clean(spark, data_dir))


def delivery_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, median, 95th percentile and maximum delivery delay of drops."""
    return FD.delivery_latency_stats(_clean(spark, data_dir))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose rank or streams changed when a drop was restated."""
    return FD.restatement_changes(_clean(spark, data_dir))


def drop_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered drop: rows, and ranks missing, repeated or out of range for its chart."""
    return FD.drop_completeness(_clean(spark, data_dir))


def feed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after merging the feed's current drops into it."""
    jobs.build_fact_table(spark, read_entries(spark, data_dir), DATABASE)
    return jobs.feed_upsert_job(spark, read_feed(spark, data_dir), DATABASE)


def chart_position_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chart position the feed ever stated, with the time it was valid, saved as a table."""
    ensure_database(spark, DATABASE)
    name = qualified(DATABASE, "chart_position_versions")
    overwrite_table_sink(FD.chart_position_versions(_clean(spark, data_dir)), name)
    return spark.table(name)


def refresh_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rows of the fact table the feed removed or added, with their copies before and after, saved as a table."""
    facts = feed_upsert_job(spark, data_dir)
    name = qualified(DATABASE, "fact_changes")
    overwrite_table_sink(change_log(chart_rows(spark, data_dir), facts, CHANGE_FIELDS, part="chart_date"), name)
    return spark.table(name)


def chart_sheet_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed chart of every day, with the feed merged into the history, saved as a table."""
    name = qualified(DATABASE, "chart_sheet")
    overwrite_table_sink(chart_sheet(feed_upsert_job(spark, data_dir)), name)
    return spark.table(name)


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

_DROPS = f"""WITH f AS ({CLEANED_FEED_SQL}),
d AS (SELECT drop_id, any_value(chart_date) AS chart_date, any_value(region) AS region,
  any_value(chart) AS chart, max(received_at) AS received_at, count(*) AS rows FROM f GROUP BY drop_id),
dl AS (SELECT *, epoch_us(received_at - CAST(chart_date + 1 AS TIMESTAMP)) / 3600000000.0 AS hours FROM d)
"""

LATE_DROP_REPORT_SQL = _DROPS + """SELECT drop_id, chart_date, region, chart, received_at, hours AS late_hours, rows
FROM dl WHERE hours > 24"""

DELIVERY_LATENCY_STATS_SQL = _DROPS + """, r AS (SELECT region, hours,
  row_number() OVER (PARTITION BY region ORDER BY hours) AS pos, count(*) OVER (PARTITION BY region) AS n FROM dl)
SELECT region, any_value(n) AS drops,
  max(hours) FILTER (WHERE pos = ceil(0.5 * n)) AS median_hours,
  max(hours) FILTER (WHERE pos = ceil(0.95 * n)) AS p95_hours,
  max(hours) AS max_hours
FROM r GROUP BY region"""

RESTATEMENT_CHANGES_SQL = _DROPS + """, k AS (SELECT chart_date, region, chart,
  arg_min(drop_id, (received_at, drop_id)) AS first_id, arg_max(drop_id, (received_at, drop_id)) AS current_id
  FROM d GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT drop_id, url, min(rank) AS rank FROM f WHERE url IS NOT NULL GROUP BY ALL),
s AS (SELECT b.drop_id, b.url, b.rank, (SELECT max(streams) FROM f WHERE f.drop_id = b.drop_id AND f.url = b.url
  AND f.rank IS NOT DISTINCT FROM b.rank) AS streams FROM b),
o AS (SELECT k.chart_date, k.region, k.chart, s.url, s.rank, s.streams FROM k JOIN s ON s.drop_id = k.first_id),
n AS (SELECT k.chart_date, k.region, k.chart, s.url, s.rank, s.streams FROM k JOIN s ON s.drop_id = k.current_id)
SELECT coalesce(o.chart_date, n.chart_date) AS chart_date, coalesce(o.region, n.region) AS region,
  coalesce(o.chart, n.chart) AS chart, coalesce(o.url, n.url) AS url,
  o.rank AS old_rank, n.rank AS new_rank, o.streams AS old_streams, n.streams AS new_streams
FROM o FULL OUTER JOIN n ON o.chart_date = n.chart_date AND o.region = n.region AND o.chart = n.chart AND o.url = n.url
WHERE o.rank IS DISTINCT FROM n.rank OR o.streams IS DISTINCT FROM n.streams"""

FEED_UPSERT_JOB_SQL = with_cleaned(
    f""", f AS ({CLEANED_FEED_SQL}),
cur AS (SELECT chart_date, region, chart, arg_max(drop_id, (received_at, drop_id)) AS drop_id
  FROM (SELECT DISTINCT drop_id, chart_date, region, chart, received_at FROM f) GROUP BY ALL)
SELECT * FROM cleaned c WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.chart_date = c.chart_date
  AND cur.region = c.region AND cur.chart = c.chart)
UNION ALL
SELECT title, rank, date, artist, url, region, chart, trend, streams, chart_date FROM f
WHERE drop_id IN (SELECT drop_id FROM cur)"""
)

DROP_COMPLETENESS_SQL = f"""WITH f AS ({CLEANED_FEED_SQL}),
k AS (SELECT *, CASE chart WHEN 'top200' THEN 200 ELSE 50 END AS len FROM f WHERE chart IN ('top200', 'viral50')),
r AS (SELECT drop_id, chart_date, region, chart, any_value(len) AS len, max(received_at) AS received_at,
  count(*) AS rows, count(DISTINCT rank) FILTER (WHERE rank BETWEEN 1 AND len) AS present,
  count(*) FILTER (WHERE rank IS NULL OR rank NOT BETWEEN 1 AND len) AS out_of_range
  FROM k GROUP BY drop_id, chart_date, region, chart),
rep AS (SELECT drop_id, count(*) AS repeated_ranks FROM (
  SELECT drop_id, rank FROM k WHERE rank BETWEEN 1 AND len GROUP BY drop_id, rank HAVING count(*) > 1) GROUP BY drop_id)
SELECT r.drop_id, r.chart_date, r.region, r.chart, r.received_at, r.rows, r.len - r.present AS missing_ranks,
  coalesce(rep.repeated_ranks, 0) AS repeated_ranks, r.out_of_range
FROM r LEFT JOIN rep USING (drop_id)"""


CHART_POSITION_VERSIONS_SQL = _DROPS + """, c AS (SELECT chart_date, region, chart, received_at, max(drop_id) AS drop_id
  FROM d GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS pos, lead(received_at) OVER w AS next_at FROM c
  WINDOW w AS (PARTITION BY chart_date, region, chart ORDER BY received_at)),
h AS (SELECT o.*, f.url, f.rank, f.streams FROM o JOIN f USING (drop_id) WHERE f.url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY drop_id, f.url ORDER BY f.rank NULLS LAST, f.streams DESC NULLS LAST) = 1),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY chart_date, region, chart, url, rank, streams ORDER BY pos) AS run
  FROM h)
SELECT chart_date, region, chart, url, rank, streams, min(received_at) AS valid_from,
  arg_max_null(next_at, pos) AS valid_to
FROM g GROUP BY chart_date, region, chart, url, rank, streams, run"""

_CHANGED = ", ".join(CHANGE_FIELDS)
REFRESH_CHANGE_LOG_SQL = f"""WITH merged AS ({FEED_UPSERT_JOB_SQL}), history AS ({with_cleaned("SELECT * FROM cleaned")}),
counts AS (SELECT {_CHANGED}, count(*) FILTER (WHERE old) AS old_copies, count(*) FILTER (WHERE NOT old) AS new_copies
  FROM (SELECT *, true AS old FROM history UNION ALL SELECT *, false FROM merged) GROUP BY {_CHANGED})
SELECT * FROM counts WHERE old_copies <> new_copies"""

CHART_SHEET_BUILD_SQL = f"""WITH merged AS ({FEED_UPSERT_JOB_SQL}),
m AS (SELECT * FROM merged WHERE chart IN ('top200', 'viral50') AND chart_date IS NOT NULL AND region IS NOT NULL AND url IS NOT NULL AND rank IS NOT NULL),
b AS (SELECT chart_date, region, chart, url, min(rank) AS rank FROM m GROUP BY ALL),
d AS (SELECT b.*, (SELECT min(title) FROM m WHERE m.chart_date = b.chart_date AND m.region = b.region AND m.chart = b.chart AND m.url = b.url AND m.rank = b.rank) AS title,
  (SELECT min(artist) FROM m WHERE m.chart_date = b.chart_date AND m.region = b.region AND m.chart = b.chart AND m.url = b.url AND m.rank = b.rank) AS artist FROM b)
SELECT d.*, p.rank AS previous_rank, min(d.rank) OVER w AS peak_rank, count(*) OVER w AS days_on_chart,
  CASE WHEN count(*) OVER w = 1 THEN 'NEW' WHEN p.rank IS NULL THEN 'RETURN' ELSE 'STAYED' END AS status
FROM d LEFT JOIN b p ON p.chart_date = d.chart_date - 1 AND p.region = d.region AND p.chart = d.chart AND p.url = d.url
WINDOW w AS (PARTITION BY d.region, d.chart, d.url ORDER BY d.chart_date)"""
