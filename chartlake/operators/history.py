"""Analytics over the cleaned chart history: runs, summaries, turnover, shares.

Inputs are cleaned chart rows (the fact-table columns). Counting distinct
values is done as two grouped aggregations, first on the fine key and then
on the coarse one, so map-side partial aggregation shrinks the data before
each shuffle and a hot coarse key (one region, one artist) never has to hold
its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.topk import top_k_per_group
from chartlake.schema import CHART_LENGTHS, GLOBAL_REGION, TOP200, VIRAL50


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def _charts(df: DataFrame, *charts: str) -> DataFrame:
    return df.where(F.col("chart").isin(list(charts)))


def not_global(region: str | Column = "region") -> Column:
    """True for a non-NULL region other than exactly 'Global'."""
    r = F.col(region) if isinstance(region, str) else region
    return r.isNotNull() & (r != F.lit(GLOBAL_REGION))


def week_start(day: str | Column = "chart_date") -> Column:
    """The Monday on or before a day."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def month_start(day: str | Column = "chart_date") -> Column:
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "month")


def daily_number_ones(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per day and region, each number-one track with its row count and top streams."""
    ones = _not_null(rows.where((F.col("rank") == 1) & (F.col("chart") == chart)), "chart_date")
    return ones.groupBy("chart_date", "region", "url", "title", "artist").agg(
        F.count(F.lit(1)).alias("rows"), F.max("streams").alias("streams")
    )


def _number_one_days(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Distinct (region, url, chart_date) with a number one, with the least title and artist."""
    ones = _not_null(rows.where((F.col("rank") == 1) & (F.col("chart") == chart)), "region", "url", "chart_date")
    return ones.groupBy("region", "url", "chart_date").agg(
        F.min("title").alias("title"), F.min("artist").alias("artist")
    )


def _islands(days: DataFrame, keys: list[str], day: str = "chart_date") -> DataFrame:
    """Label runs of consecutive days per key: days minus their ordinal is constant in a run."""
    w = Window.partitionBy(*keys).orderBy(day)
    return days.withColumn("_run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))


def number_one_streaks(rows: DataFrame, chart: str = TOP200, with_labels: bool = False) -> DataFrame:
    """Maximal runs of consecutive days a track (url) held number one in a region."""
    days = _islands(_number_one_days(rows, chart), ["region", "url"])
    aggs = [
        F.min("chart_date").alias("start_date"),
        F.max("chart_date").alias("end_date"),
    ]
    if with_labels:
        aggs += [F.min("title").alias("title"), F.min("artist").alias("artist")]
    out = days.groupBy("region", "url", "_run").agg(*aggs).drop("_run")
    out = out.withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("bigint"))
    cols = ["region", "url", "start_date", "end_date", "days"] + (["title", "artist"] if with_labels else [])
    return out.select(*cols)


def longest_number_one_runs(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per region, the streaks of maximal length (all ties), with the track's title and artist."""
    streaks = number_one_streaks(rows, chart, with_labels=True)
    w = Window.partitionBy("region")
    return (
        streaks.withColumn("_best", F.max("days").over(w))
        .where(F.col("days") == F.col("_best"))
        .select("region", "url", "start_date", "end_date", "days", "title", "artist")
    )


def track_chart_summary(rows: DataFrame) -> DataFrame:
    """Each track's life per region and chart: debut, peak, last day, days on chart."""
    base = _not_null(_charts(rows, TOP200, VIRAL50), "url", "region", "chart_date", "rank")
    per_day = base.groupBy("url", "region", "chart", "chart_date").agg(F.min("rank").alias("day_rank"))
    out = per_day.groupBy("url", "region", "chart").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_on_chart"),
        F.min(F.struct("day_rank", "chart_date")).alias("_peak"),
        F.min(F.struct("chart_date", "day_rank")).alias("_debut"),
    )
    return out.select(
        "url",
        "region",
        "chart",
        "first_date",
        "last_date",
        "days_on_chart",
        F.col("_peak.day_rank").alias("peak_rank"),
        F.col("_peak.chart_date").alias("peak_date"),
        F.col("_debut.day_rank").alias("debut_rank"),
    )


def artist_stream_totals(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Streams, rows and distinct chart days per artist credit and region."""
    base = rows.where(F.col("chart") == chart)
    per_day = base.groupBy("artist", "region", "chart_date").agg(
        F.sum("streams").alias("s"), F.count(F.lit(1)).alias("n")
    )
    return per_day.groupBy("artist", "region").agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_streams"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("chart_date").alias("days"),
    )


def monthly_region_streams(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Monthly stream volume, rows and distinct tracks per region."""
    base = _not_null(rows.where(F.col("chart") == chart), "chart_date").withColumn("month", month_start())
    per_url = base.groupBy("month", "region", "url").agg(F.sum("streams").alias("s"), F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("month", "region").agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total_streams"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count("url").alias("distinct_tracks"),
    )


def global_regional_overlap(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per day and region, the share of its tracks also on that day's Global chart.

    Distinct (day, url, region) come from a grouped aggregation, so repeated
    rows collapse map-side; a window over (day, url), at most one row per
    region, then flags tracks that are on the Global chart that day.
    """
    base = _not_null(rows.where(F.col("chart") == chart), "chart_date", "region", "url")
    tracks = (
        base.groupBy("chart_date", "url", "region")
        .agg(F.lit(1).alias("_one"))
        .withColumn(
            "_on_global",
            F.max((F.col("region") == GLOBAL_REGION).cast("int")).over(Window.partitionBy("chart_date", "url")),
        )
    )
    out = (
        tracks.where(F.col("region") != GLOBAL_REGION)
        .groupBy("chart_date", "region")
        .agg(F.count(F.lit(1)).alias("tracks"), F.sum("_on_global").cast("bigint").alias("shared"))
    )
    return out.withColumn("share", F.col("shared") / F.col("tracks"))


def cross_region_number_ones(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Tracks that were number one in at least two regions other than Global."""
    ones = _not_null(rows.where((F.col("rank") == 1) & (F.col("chart") == chart)), "url", "region").where(
        not_global()
    )
    per_region = ones.groupBy("url", "region").agg(
        F.count(F.lit(1)).alias("n"), F.min("chart_date").alias("first")
    )
    out = per_region.groupBy("url").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("n").cast("bigint").alias("number_one_rows"),
        F.min("first").alias("first_date"),
    )
    return out.where(F.col("regions") >= 2)


def chart_turnover(rows: DataFrame) -> DataFrame:
    """Per day, region and chart: distinct tracks and those not on the chart the day before."""
    base = _not_null(_charts(rows, TOP200, VIRAL50), "chart_date", "region", "url")
    days = base.groupBy("region", "chart", "url", "chart_date").agg(F.lit(1).alias("_one"))
    prev = F.lag("chart_date").over(Window.partitionBy("region", "chart", "url").orderBy("chart_date"))
    flagged = days.withColumn(
        "_new", F.when(prev == F.date_sub(F.col("chart_date"), 1), F.lit(0)).otherwise(F.lit(1))
    )
    return flagged.groupBy("chart_date", "region", "chart").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("_new").cast("bigint").alias("new_tracks")
    )


def artist_daily_share(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per day and region, the artist credit(s) with the most slots and their share."""
    base = _not_null(rows.where(F.col("chart") == chart), "chart_date", "region")
    slots = base.groupBy("chart_date", "region", "artist").agg(F.count(F.lit(1)).alias("slots"))
    w = Window.partitionBy("chart_date", "region")
    ranked = slots.withColumn("_max", F.max("slots").over(w)).withColumn("_total", F.sum("slots").over(w))
    return ranked.where(F.col("slots") == F.col("_max")).select(
        "chart_date", "region", "artist", "slots", (F.col("slots") / F.col("_total")).alias("share")
    )


def _top_streams(rows: DataFrame, period: Column, period_name: str, k: int, value_name: str, chart: str) -> DataFrame:
    base = _not_null(rows.where(F.col("chart") == chart), "chart_date", "region", "url")
    sums = base.groupBy(period.alias(period_name), "region", "url").agg(
        F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias(value_name)
    )
    return top_k_per_group(sums, [period_name, "region"], value_name, k, item=["url"])


def weekly_top_tracks(rows: DataFrame, k: int = 10, chart: str = TOP200) -> DataFrame:
    """Per Monday-based week and region, the ``k`` tracks with most streams (ties kept)."""
    return _top_streams(rows, week_start(), "week_start", k, "week_streams", chart).select(
        "week_start", "region", "url", "week_streams", "position"
    )


def year_end_chart(rows: DataFrame, k: int = 100, chart: str = TOP200) -> DataFrame:
    """Per calendar year and region, the ``k`` tracks with most streams (ties kept)."""
    return _top_streams(rows, F.year("chart_date"), "year", k, "year_streams", chart).select(
        "year", "region", "url", "year_streams", "position"
    )


def chart_points_ranking(rows: DataFrame, k: int = 20, chart: str = TOP200) -> DataFrame:
    """Artists ranked per region and year by chart points (length + 1 - rank per entry)."""
    length = CHART_LENGTHS[chart]
    base = _not_null(rows.where(F.col("chart") == chart), "chart_date", "region").where(
        F.col("rank").between(1, length)
    )
    points = base.groupBy(F.year("chart_date").alias("year"), "region", "artist").agg(
        F.sum(F.lit(length + 1) - F.col("rank")).cast("bigint").alias("points")
    )
    ranked = top_k_per_group(points, ["year", "region"], "points", k, item=["artist"])
    return ranked.select("year", "region", "artist", "points", "position")


def rank_change_distribution(rows: DataFrame) -> DataFrame:
    """How often tracks moved by each number of places from one day to the next.

    A track's rows are shuffled and sorted once, by day and rank, so the first of
    a day holds its best rank and no groups are held in memory.
    """
    base = _not_null(_charts(rows, TOP200, VIRAL50), "chart_date", "region", "url", "rank")
    base = base.select("region", "chart", "url", "chart_date", F.col("rank").alias("day_rank")).repartition("region", "chart", "url")
    place = F.row_number().over(Window.partitionBy("region", "chart", "url", "chart_date").orderBy("day_rank"))
    w = Window.partitionBy("region", "chart", "url").orderBy("chart_date")
    moves = (
        base.withColumn("_place", place)
        .where("_place = 1")
        .withColumn("_prev_day", F.lag("chart_date").over(w))
        .withColumn("_prev_rank", F.lag("day_rank").over(w))
        .where(F.col("_prev_day") == F.date_sub(F.col("chart_date"), 1))
    )
    return moves.groupBy("region", "chart", (F.col("_prev_rank") - F.col("day_rank")).alias("change")).agg(
        F.count(F.lit(1)).alias("moves")
    )


def rank_band_stream_share(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Share of each region's streams going to ranks 1-10, 11-50 and 51-200."""
    base = _not_null(rows.where(F.col("chart") == chart), "region", "streams").where(
        F.col("rank").between(1, CHART_LENGTHS[chart])
    )
    band = F.when(F.col("rank") <= 10, "1-10").when(F.col("rank") <= 50, "11-50").otherwise("51-200")
    sums = base.groupBy("region", band.alias("band")).agg(F.sum("streams").cast("bigint").alias("streams"))
    total = F.sum("streams").over(Window.partitionBy("region"))
    return sums.withColumn("share", F.when(total != 0, F.col("streams") / total))


def artist_regional_reach(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per artist credit: regions charted in and reached number one in (besides Global), first day."""
    base = _not_null(rows.where(F.col("chart") == chart), "artist")
    per_region = base.groupBy("artist", "region").agg(
        F.max((F.col("rank") == 1).cast("int")).alias("_one"), F.min("chart_date").alias("_first")
    )
    counted = not_global()
    return per_region.groupBy("artist").agg(
        F.count(F.when(counted, F.lit(1))).alias("regions"),
        F.count(F.when(counted & (F.col("_one") == 1), F.lit(1))).alias("number_one_regions"),
        F.min("_first").alias("first_date"),
    )
