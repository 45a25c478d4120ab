"""The building blocks, each applied on its own to the chart tables.

These show and check single operators of the pipeline (cleaning rules,
filters, ordering, labels, casts, top-k, totals, SQL with parameters)
over whole tables, without the surrounding jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import cleaning as C
from chartlake.functions.labels import song_label as label
from chartlake.operators import filters as FL
from chartlake.operators import reports as R
from chartlake.queries.pipeline import SONG_REPORT_SQL
from chartlake.queries.sqltext import TOKENS_SQL_LIST, day_sql, with_cleaned
from chartlake.schema import CHART_FIELDS, GLOBAL_REGION, TOP200
from chartlake.session import use_utc
from chartlake.sources import sql as sql_source
from chartlake.sources.tables import chart_rows, read_entries


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chart rows with every missing-value token turned into NULL."""
    return C.normalize_nulls(read_entries(spark, data_dir).select(*CHART_FIELDS))


def clean_nullable_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rank and streams text read as exact 64-bit integers."""
    raw = read_entries(spark, data_dir)
    return raw.select(
        C.clean_nullable_int(C.missing_to_null("rank"), "rank").alias("rank"),
        C.clean_nullable_int(C.missing_to_null("streams"), "streams").alias("streams"),
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw day text and the DATE it parses to (NULL when missing)."""
    raw = read_entries(spark, data_dir)
    return raw.select(F.col("date").alias("date_text"), C.parse_date(C.missing_to_null("date")).alias("day"))


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine chart fields bound by name from rows carrying an extra column."""
    raw = read_entries(spark, data_dir).select(F.lit(0).alias("row_number"), *reversed(CHART_FIELDS))
    return C.typed_projection(raw)


def filter_number_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows ranked first on the top200 chart, any region."""
    use_utc(spark)
    return FL.filter_number_ones(chart_rows(spark, data_dir, charts=[TOP200]))


def filter_global_number_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows ranked first on the Global top200 chart."""
    use_utc(spark)
    return FL.filter_global_number_ones(chart_rows(spark, data_dir, charts=[TOP200], regions=[GLOBAL_REGION]))


def order_by_top_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-artist, per-region report by falling count, ties broken by the other columns."""
    rows = chart_rows(spark, data_dir, charts=["top200"])
    return R.order_by_top_count(R.regional_top_artists(rows, ordered=False))


def song_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist, title and their ``artist - title`` label for every cleaned row."""
    rows = chart_rows(spark, data_dir)
    return rows.select("artist", "title", label().alias("song"))


def strict_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart day cast to midnight UTC and streams to 64 bits, from cleaned rows."""
    use_utc(spark)
    rows = chart_rows(spark, data_dir).select(F.col("chart_date").alias("date"), "streams")
    return C.strict_casts(rows, "date", "streams")


def partition_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned timestamp and its UTC calendar day."""
    use_utc(spark)
    return chart_rows(spark, data_dir).select("date", C.partition_day("date").alias("chart_date"))


def top_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three leading artist credits of each region by number-one count, ties kept."""
    rows = chart_rows(spark, data_dir, charts=["top200"])
    return R.top_leaders(R.regional_top_artists(rows, ordered=False), k=3, per=("region",))


def all_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-one counts per artist credit summed over regions, leaving out Global."""
    rows = chart_rows(spark, data_dir, charts=["top200"])
    return R.all_region_totals(R.regional_top_artists(rows, ordered=False), ["artist"], include_global=False)


def sql_query_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Global top200 song report run as SQL text with bound parameters."""
    use_utc(spark)
    C.clean_chart_rows(read_entries(spark, data_dir)).createOrReplaceTempView("chart_facts")
    return sql_source.sql_query_source(
        spark, SONG_REPORT_SQL, table="chart_facts", region="Global", chart="top200", rank=1
    )


# SQL for the DuckDB cross-check (see chartlake.queries.sqltext).

NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({TOKENS_SQL_LIST}) THEN NULL ELSE {c} END AS {c}" for c in CHART_FIELDS
) + " FROM chart_entries"
CLEAN_NULLABLE_INT_SQL = with_cleaned("SELECT rank, streams FROM cleaned")
PARSE_DATE_SQL = f"SELECT date AS date_text, {day_sql('date')} AS day FROM chart_entries"
TYPED_PROJECTION_SQL = f"SELECT {', '.join(CHART_FIELDS)} FROM chart_entries"
FILTER_NUMBER_ONES_SQL = with_cleaned("SELECT * FROM cleaned WHERE rank = 1 AND chart = 'top200'")
FILTER_GLOBAL_NUMBER_ONES_SQL = with_cleaned(
    "SELECT * FROM cleaned WHERE rank = 1 AND chart = 'top200' AND region = 'Global'"
)
ORDER_BY_TOP_COUNT_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist, region FROM cleaned WHERE rank = 1 AND chart = 'top200'
GROUP BY artist, region ORDER BY top_count DESC, artist ASC NULLS LAST, region ASC NULLS LAST"""
)
SONG_LABEL_SQL = with_cleaned("SELECT artist, title, artist || ' - ' || title AS song FROM cleaned")
STRICT_CASTS_SQL = with_cleaned("SELECT CAST(chart_date AS TIMESTAMP) AS date, streams FROM cleaned")
PARTITION_DAY_SQL = with_cleaned("SELECT date, chart_date FROM cleaned")
TOP_LEADERS_SQL = with_cleaned(
    """SELECT * FROM (SELECT *, rank() OVER (PARTITION BY region ORDER BY top_count DESC) AS position FROM (
  SELECT count(*) AS top_count, artist, region FROM cleaned WHERE rank = 1 AND chart = 'top200'
  GROUP BY artist, region)) WHERE position <= 3"""
)
ALL_REGION_TOTALS_SQL = with_cleaned(
    """SELECT artist, count(*) AS top_count FROM cleaned WHERE rank = 1 AND chart = 'top200'
  AND (region IS NULL OR region <> 'Global') GROUP BY artist"""
)
SQL_QUERY_SOURCE_SQL = with_cleaned(
    """SELECT count(*) AS top_count, artist || ' - ' || title AS song FROM cleaned
WHERE region = 'Global' AND chart = 'top200' AND rank = 1 GROUP BY title, artist, url"""
)
