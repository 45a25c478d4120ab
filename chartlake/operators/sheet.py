"""The chart as it is printed: each position with yesterday's, the peak so far and the days on the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schema import CHART_LENGTHS

_LIST = ("chart_date", "region", "chart", "url")


def chart_sheet(facts: DataFrame) -> DataFrame:
    """One row per day, region, chart and track, with its best position that day.

    ``previous_rank`` is the position on the calendar day before; ``peak_rank`` and
    ``days_on_chart`` cover all days up to this one. ``status`` is ``NEW`` on the first
    day, ``RETURN`` after a gap, else ``STAYED``. Repeated rows change nothing, and
    later days never change earlier ones. Rows without a day, region, url or rank and
    other charts are left out.
    """
    rows = facts.where(F.col("chart").isin(list(CHART_LENGTHS))).dropna(subset=[*_LIST, "rank"])
    rows = rows.repartition("region", "chart", "url")  # one shuffle serves all steps below
    named = rows.groupBy(*_LIST, "rank").agg(F.min("title").alias("title"), F.min("artist").alias("artist"))
    best = named.groupBy(*_LIST).agg(F.min("rank").alias("rank"), F.min_by(F.struct("title", "artist"), "rank").alias("named"))
    track = Window.partitionBy("region", "chart", "url").orderBy("chart_date")
    so_far = track.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stayed = F.coalesce(F.lag("chart_date").over(track) == F.date_sub("chart_date", 1), F.lit(False))
    day = F.row_number().over(track).cast("long")
    return best.select(
        *_LIST, "rank", "named.title", "named.artist", F.when(stayed, F.lag("rank").over(track)).alias("previous_rank"),
        F.min("rank").over(so_far).alias("peak_rank"), day.alias("days_on_chart"),
        F.when(day == 1, "NEW").when(stayed, "STAYED").otherwise("RETURN").alias("status"),
    )
