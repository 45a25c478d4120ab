"""How long tracks stay on a chart, and which chart they enter first.

Both reports reduce the chart rows to one row per region and track before
anything else, so later steps only see tracks, then (region, week) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schema import TOP200, VIRAL50


def _charted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("url").isNotNull() & F.col("region").isNotNull() & F.col("chart_date").isNotNull())


def debut_survival(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per region and full week since debut: tracks at risk, tracks that ended, and the share surviving.

    A track lives from its first to its last chart day; gaps do not end it.
    Tracks already charting on a region's first day are left out (their debut
    is unknown), and tracks charting on its last day count as still alive.
    ``survival`` is the Kaplan-Meier product over the weeks so far.
    """
    tracks = _charted(rows).where(F.col("chart") == chart).groupBy("region", "url").agg(
        F.min("chart_date").alias("debut"), F.max("chart_date").alias("last")
    )
    span = tracks.groupBy("region").agg(F.min("debut").alias("opened"), F.max("last").alias("closed"))
    lives = (
        tracks.join(span, "region")
        .where(F.col("debut") > F.col("opened"))
        .groupBy("region", F.floor(F.datediff("last", "debut") / 7).alias("week"))
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("last") < F.col("closed"), 1)).alias("ended"))
    )
    weeks = lives.groupBy("region").agg(F.explode(F.sequence(F.lit(0).cast("bigint"), F.max("week"))).alias("week"))
    filled = weeks.join(lives, ["region", "week"], "left").na.fill(0, ["n", "ended"])
    by_week = Window.partitionBy("region").orderBy("week")
    at_risk = F.sum("n").over(by_week.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("at_risk", at_risk).select(
        "region", "week", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival")
    )


def viral_crossover(rows: DataFrame, viral: str = VIRAL50, main: str = TOP200) -> DataFrame:
    """Per region: tracks entering the viral chart before, with or after the main chart, and the median lead in days.

    A track's entry is its first day on a chart in the region. Tracks whose
    entry falls on the region's first day of that chart are left out, as they
    may have charted before.
    """
    entries = _charted(rows).groupBy("region", "url").agg(
        F.min(F.when(F.col("chart") == viral, F.col("chart_date"))).alias("viral_day"),
        F.min(F.when(F.col("chart") == main, F.col("chart_date"))).alias("main_day"),
    )
    opened = entries.groupBy("region").agg(F.min("viral_day").alias("viral_open"), F.min("main_day").alias("main_open"))
    known = entries.join(opened, "region").where(
        (F.col("viral_day") > F.col("viral_open"))
        & (F.col("main_day").isNull() | (F.col("main_day") > F.col("main_open")))
    )
    lead = F.datediff("main_day", "viral_day")
    return known.withColumn("lead", F.when(lead > 0, lead)).groupBy("region").agg(
        F.count(F.lit(1)).alias("viral_tracks"),
        F.count("lead").alias("viral_first"),
        F.count(F.when(lead == 0, 1)).alias("same_day"),
        F.count(F.when(lead < 0, 1)).alias("top200_first"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lead)").cast("bigint").alias("median_lead_days"),
    )
