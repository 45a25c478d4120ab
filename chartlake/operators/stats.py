"""Approximate aggregates and the streams-versus-rank fit.

The approximate operators keep bounded state per group: HyperLogLog++
(``approx_count_distinct``), a quantile summary (``percentile_approx``) and a
frequent-items sketch (``approx_top_k``). All merge across partitions, so each
runs as one scan with map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.history import month_start
from chartlake.schema import CHART_LENGTHS, TOP200
from chartlake.session import with_known_size


def approx_distinct_tracks(rows: DataFrame, rsd: float = 0.01, chart: str = TOP200) -> DataFrame:
    """Per month and region: exact rows and an HLL++ estimate of distinct urls."""
    base = rows.where(
        (F.col("chart") == chart) & F.col("chart_date").isNotNull() & F.col("url").isNotNull()
    )
    return base.groupBy(month_start().alias("month"), "region").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", rsd).alias("approx_tracks")
    )


def approx_stream_quantiles(rows: DataFrame, accuracy: int = 10000, chart: str = TOP200) -> DataFrame:
    """Per region: rows and approximate median and 95th percentile of streams."""
    base = rows.where(
        (F.col("chart") == chart) & F.col("region").isNotNull() & F.col("streams").isNotNull()
    )
    q = F.percentile_approx("streams", [0.5, 0.95], accuracy)
    return base.groupBy("region").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "region",
        "rows",
        F.col("_q")[0].cast("bigint").alias("approx_median"),
        F.col("_q")[1].cast("bigint").alias("approx_p95"),
    )


def approx_top_artists(
    rows: DataFrame, support: float = 0.005, error: float = 0.001, chart: str = TOP200
) -> DataFrame:
    """Artist credits holding at least ``support`` of all number-one slots, approximately.

    Every artist at or above ``support * N`` is reported, none below
    ``(support - error) * N``, and counts are within ``error * N``, N being
    all number-one rows. One scan fills a frequent-items sketch per task.
    """
    ones = rows.where((F.col("rank") == 1) & (F.col("chart") == chart))
    # The sketch errs by at most 3.5 / size, so this size keeps it below a quarter of ``error``.
    tracked = math.ceil(16 / error)
    reported = math.ceil(1 / (support - error)) + 1
    top = ones.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(artist, {reported}, {tracked}) FILTER (WHERE artist IS NOT NULL)").alias("top"),
    )
    return top.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= (support - error / 2) * F.col("n")
    ).select(F.col("t.item").alias("artist"), F.col("t.count").alias("approx_count"))


def _fit_rows(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    return rows.where(
        (F.col("chart") == chart)
        & F.col("region").isNotNull()
        & F.col("rank").between(1, CHART_LENGTHS[chart])
        & (F.col("streams") > 0)
    ).select(
        "chart_date",
        "region",
        "rank",
        "url",
        "streams",
        F.log(F.col("rank").cast("double")).alias("_x"),
        F.log(F.col("streams").cast("double")).alias("_y"),
    )


def streams_rank_fit(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Per region, least-squares line of ln(streams) against ln(rank), with R^2."""
    fit = _fit_rows(rows, chart).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_r2("_y", "_x").alias("_r2"),
        F.var_pop("_y").alias("_vy"),
    )
    return fit.select(
        "region",
        "rows",
        "intercept",
        "slope",
        F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
    )


def stream_anomalies(rows: DataFrame, threshold: float = 1.0, chart: str = TOP200) -> DataFrame:
    """Rows whose ln(streams) is more than ``threshold`` away from their region's fitted line.

    The per-region fit is stored first, so that the planner knows its size and
    broadcasts it (one row per region) instead of shuffling the chart rows.
    """
    base = _fit_rows(rows, chart)
    fit = streams_rank_fit(rows, chart).where(F.col("slope").isNotNull()).select("region", "intercept", "slope")
    fit = with_known_size(fit, "rank-fit")
    joined = base.join(fit, "region")
    residual = F.col("_y") - (F.col("intercept") + F.col("slope") * F.col("_x"))
    return (
        joined.withColumn("residual", residual)
        .where(F.abs("residual") > threshold)
        .select("chart_date", "region", "rank", "url", "streams", "residual")
    )
