"""The number-one reports and the rankings built on them.

A track is identified by ``(title, artist, url)``: ``url`` is a group key
that is never output, so one song released under two links gives two rows,
which may look identical. Counts are row counts; repeated rows count again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.labels import song_label
from chartlake.operators.filters import filter_global_number_ones, filter_number_ones
from chartlake.operators.topk import top_k_per_group
from chartlake.schema import GLOBAL_REGION, TOP200



def _count() -> Column:
    return F.count(F.lit(1)).alias("top_count")


def order_by_top_count(df: DataFrame, tie_breakers: Sequence[str] | None = None) -> DataFrame:
    """Highest ``top_count`` first; remaining columns break ties, ascending, NULLs last."""
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c != "top_count"]
    return df.orderBy(F.desc("top_count"), *[F.asc_nulls_last(c) for c in tie_breakers])


def global_top_songs(
    rows: DataFrame, region: str = GLOBAL_REGION, chart: str = TOP200, rank: int = 1, ordered: bool = True
) -> DataFrame:
    """Per track, how often it was number one in ``region``: ``(top_count, song)``."""
    out = (
        filter_global_number_ones(rows, region, chart, rank)
        .groupBy("title", "artist", "url")
        .agg(_count())
        .select("top_count", song_label().alias("song"))
    )
    return order_by_top_count(out) if ordered else out


def global_top_artists(
    rows: DataFrame, region: str = GLOBAL_REGION, chart: str = TOP200, rank: int = 1, ordered: bool = True
) -> DataFrame:
    """Per artist credit, how often it held number one in ``region``: ``(top_count, artist)``."""
    out = filter_global_number_ones(rows, region, chart, rank).groupBy("artist").agg(_count()).select(
        "top_count", "artist"
    )
    return order_by_top_count(out) if ordered else out


def regional_top_songs(rows: DataFrame, chart: str = TOP200, rank: int = 1, ordered: bool = True) -> DataFrame:
    """Per track and region, number-one count: ``(top_count, song, artist, title, region)``."""
    out = (
        filter_number_ones(rows, chart, rank)
        .groupBy("title", "artist", "url", "region")
        .agg(_count())
        .select("top_count", song_label().alias("song"), "artist", "title", "region")
    )
    return order_by_top_count(out) if ordered else out


def regional_top_artists(rows: DataFrame, chart: str = TOP200, rank: int = 1, ordered: bool = True) -> DataFrame:
    """Per artist credit and region, number-one count: ``(top_count, artist, region)``."""
    out = filter_number_ones(rows, chart, rank).groupBy("artist", "region").agg(_count()).select(
        "top_count", "artist", "region"
    )
    return order_by_top_count(out) if ordered else out


def top_leaders(
    report: DataFrame,
    k: int = 10,
    per: Sequence[str] = ("region",),
    with_ties: bool = True,
    position_col: str = "position",
) -> DataFrame:
    """The leading ``k`` rows of a report by ``top_count``, per group of ``per`` columns.

    ``position`` is 1 plus the number of rows of the group with a strictly
    larger count (``rank()``), so rows tied at the boundary all stay when
    ``with_ties`` (ranked in two stages, see ``top_k_per_group``); otherwise
    exactly ``k`` rows by ``row_number()`` with the other columns as
    tie-breakers. With no ``per`` columns this is a global top-k.
    """
    others = [c for c in report.columns if c not in ("top_count", *per)]
    if with_ties:
        return top_k_per_group(report, list(per), "top_count", k, item=others, position=position_col)
    order: list[Column] = [F.desc("top_count")] + [F.asc_nulls_last(c) for c in others]
    w = Window.partitionBy(*per).orderBy(*order) if per else Window.orderBy(*order)
    return report.withColumn(position_col, F.row_number().over(w).cast("bigint")).where(F.col(position_col) <= k)


def all_region_totals(report: DataFrame, keys: Sequence[str], include_global: bool = True) -> DataFrame:
    """Sum a regional report's ``top_count`` over regions, per ``keys``.

    NULL keys form their own group. ``include_global=False`` leaves out the
    region exactly 'Global'.
    """
    if not include_global:
        report = report.where(F.col("region").isNull() | (F.col("region") != GLOBAL_REGION))
    return report.groupBy(*keys).agg(F.sum("top_count").cast("bigint").alias("top_count"))


def song_totals_all_regions(rows: DataFrame, chart: str = TOP200, rank: int = 1) -> DataFrame:
    """Number-one counts per song ``(artist, title)`` summed over every region and url."""
    per_region = regional_top_songs(rows, chart, rank, ordered=False)
    return all_region_totals(per_region, ["artist", "title"]).select(
        "top_count", song_label().alias("song"), "artist", "title"
    )


def artist_totals_all_regions(rows: DataFrame, chart: str = TOP200, rank: int = 1) -> DataFrame:
    """Number-one counts per artist credit summed over every region."""
    per_region = regional_top_artists(rows, chart, rank, ordered=False)
    return all_region_totals(per_region, ["artist"]).select("top_count", "artist")


def top_songs_per_region(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest number-one counts of songs per region, ties kept."""
    ranked = top_leaders(regional_top_songs(rows, ordered=False), k=k, per=("region",))
    return ranked.select("region", "position", "top_count", "song", "artist", "title").orderBy(
        F.asc_nulls_last("region"), "position"
    )


def top_artists_per_region(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest number-one counts of artist credits per region, ties kept."""
    ranked = top_leaders(regional_top_artists(rows, ordered=False), k=k, per=("region",))
    return ranked.select("region", "position", "artist", "top_count")
