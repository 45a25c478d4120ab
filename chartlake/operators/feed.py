"""Batch operators over the chart feed: drops, restatements, latency, upserts.

The feed delivers each chart list (one date, region and chart) as a drop;
a later drop for the same triple restates it. Delivery is at least once, so
a row may arrive again with the same ``feed_id``; such copies count once.
The current drop of a triple is the one received last (ties: larger id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.cleaning import clean_chart_rows, day_start_utc
from chartlake.schema import CHART_LENGTHS, FACT_FIELDS

FEED_KEYS = ("feed_id", "drop_id", "received_at")
TRIPLE = ("chart_date", "region", "chart")


def distinct_feed_rows(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``; the copies are identical, and collapse map-side."""
    return feed.dropDuplicates(["feed_id"])


def clean_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with the nine fields cleaned as in the fact table, plus chart_date."""
    return clean_chart_rows(distinct_feed_rows(feed), keep=FEED_KEYS)


def drops(clean: DataFrame) -> DataFrame:
    """One row per drop: its triple, arrival time and number of distinct rows."""
    return clean.groupBy("drop_id").agg(
        F.first("chart_date").alias("chart_date"),
        F.first("region").alias("region"),
        F.first("chart").alias("chart"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def current_drops(drop_table: DataFrame) -> DataFrame:
    """Per (chart_date, region, chart): the drop received last, ties to the larger id."""
    latest = drop_table.groupBy(*TRIPLE).agg(F.max(F.struct("received_at", "drop_id")).alias("_c"))
    return latest.select(*TRIPLE, F.col("_c.drop_id").alias("drop_id"), F.col("_c.received_at").alias("received_at"))


def current_feed_rows(clean: DataFrame) -> DataFrame:
    """Rows of the current drop of each triple (superseded drops removed)."""
    current = current_drops(drops(clean)).select("drop_id")
    return clean.join(current, "drop_id", "left_semi").select(*FEED_KEYS, *FACT_FIELDS)


def _hours_after_day_end(day_col: str = "chart_date", ts_col: str = "received_at"):
    day_end = day_start_utc(F.date_add(F.col(day_col), 1))
    return (F.unix_micros(F.col(ts_col)) - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)


def late_drop_report(clean: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Drops received more than ``threshold_hours`` after their chart day ended."""
    d = drops(clean).withColumn("late_hours", _hours_after_day_end())
    return d.where(F.col("late_hours") > threshold_hours).select(
        "drop_id", "chart_date", "region", "chart", "received_at", "late_hours", "rows"
    )


def delivery_latency_stats(clean: DataFrame) -> DataFrame:
    """Per region: drops, and nearest-rank median, 95th percentile and maximum delay in hours."""
    d = drops(clean).withColumn("delay_hours", _hours_after_day_end())

    def nearest_rank(q: float):
        return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY delay_hours)")

    return d.groupBy("region").agg(
        F.count("delay_hours").alias("drops"),
        nearest_rank(0.5).alias("median_hours"),
        nearest_rank(0.95).alias("p95_hours"),
        F.max("delay_hours").alias("max_hours"),
    )


def _best_rank_per_url(rows: DataFrame) -> DataFrame:
    per_rank = rows.where(F.col("url").isNotNull()).groupBy("drop_id", "url", "rank").agg(
        F.max("streams").alias("streams")
    )
    best = F.min("rank").over(Window.partitionBy("drop_id", "url"))
    return (
        per_rank.withColumn("_best", best)
        .where(F.col("rank").eqNullSafe(F.col("_best")))
        .select("drop_id", "url", "rank", "streams")
    )


def restatement_changes(clean: DataFrame) -> DataFrame:
    """Tracks whose rank or streams differ between a triple's first and current drop."""
    d = drops(clean)
    ends = (
        d.groupBy(*TRIPLE)
        .agg(
            F.count(F.lit(1)).alias("_drops"),
            F.min(F.struct("received_at", "drop_id")).alias("_first"),
            F.max(F.struct("received_at", "drop_id")).alias("_current"),
        )
        .where(F.col("_drops") >= 2)
        .select(*TRIPLE, F.col("_first.drop_id").alias("first_id"), F.col("_current.drop_id").alias("current_id"))
    )
    best = _best_rank_per_url(clean.join(
        ends.select(F.explode(F.array("first_id", "current_id")).alias("drop_id")).distinct(), "drop_id", "left_semi"
    ))
    old = ends.join(best, best.drop_id == ends.first_id).select(
        *TRIPLE, "url", F.col("rank").alias("old_rank"), F.col("streams").alias("old_streams")
    )
    new = ends.join(best, best.drop_id == ends.current_id).select(
        *TRIPLE, "url", F.col("rank").alias("new_rank"), F.col("streams").alias("new_streams")
    )
    both = old.join(new, [*TRIPLE, "url"], "full_outer")
    changed = ~F.col("old_rank").eqNullSafe(F.col("new_rank")) | ~F.col("old_streams").eqNullSafe(F.col("new_streams"))
    return both.where(changed).select(*TRIPLE, "url", "old_rank", "new_rank", "old_streams", "new_streams")


def chart_position_versions(clean: DataFrame) -> DataFrame:
    """Each track's rank and streams on a day's chart, with the time from and to which the feed said so.

    A version spans consecutive drops of one chart list that hold the track
    with the same rank and streams; ``valid_to`` is the arrival of the first
    drop after it, NULL while it still holds. Of drops that arrived together
    only the one with the largest id counts.
    """
    counted = drops(clean).groupBy(*TRIPLE, "received_at").agg(F.max("drop_id").alias("drop_id"))
    in_order = Window.partitionBy(*TRIPLE).orderBy("received_at")
    timeline = counted.select(
        "*", F.row_number().over(in_order).alias("seq"), F.lead("received_at").over(in_order).alias("next_at")
    )
    held = _best_rank_per_url(clean).join(timeline, "drop_id")
    per_url = Window.partitionBy(*TRIPLE, "url").orderBy("seq")
    same = (
        (F.lag("seq").over(per_url) == F.col("seq") - 1)
        & F.lag("rank").over(per_url).eqNullSafe(F.col("rank"))
        & F.lag("streams").over(per_url).eqNullSafe(F.col("streams"))
    )
    numbered = held.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(per_url))
    return numbered.groupBy(*TRIPLE, "url", "version").agg(
        F.first("rank").alias("rank"),
        F.first("streams").alias("streams"),
        F.min("received_at").alias("valid_from"),
        F.max_by("next_at", "seq").alias("valid_to"),
    ).drop("version")


def drop_completeness(clean: DataFrame) -> DataFrame:
    """Per drop of a known chart: distinct rows, and ranks missing, repeated or out of range.

    The chart length is 200 for top200 and 50 for viral50; a complete drop
    holds each rank 1..length once. Counting is done per (drop, rank) first,
    then per drop.
    """
    known = clean.where(F.col("chart").isin(list(CHART_LENGTHS)))
    length = F.coalesce(*[F.when(F.col("chart") == c, F.lit(n)) for c, n in CHART_LENGTHS.items()])
    per_rank = known.groupBy("drop_id", "chart_date", "region", "chart", "received_at", "rank").agg(
        F.count(F.lit(1)).alias("n")
    )
    in_range = F.col("rank").isNotNull() & (F.col("rank") >= 1) & (F.col("rank") <= length)
    return per_rank.groupBy("drop_id", "chart_date", "region", "chart").agg(
        F.max("received_at").alias("received_at"),
        F.sum("n").cast("bigint").alias("rows"),
        (F.first(length) - F.count(F.when(in_range, F.lit(1)))).cast("bigint").alias("missing_ranks"),
        F.count(F.when(in_range & (F.col("n") > 1), F.lit(1))).alias("repeated_ranks"),
        F.coalesce(F.sum(F.when(~in_range, F.col("n"))), F.lit(0)).cast("bigint").alias("out_of_range"),
    )
