"""Counts for any period of days, from counts stored for blocks of 1, 2, 4, ... days.

Every period is made up of a few of these blocks, at most two of each length,
so a question about years reads hardly more than one about a week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.reports import top_leaders

#: The longest blocks have 2 ** LEVELS days; longer periods take several of them.
LEVELS = 12


def block_counts(rows: DataFrame, keys: Sequence[str], day_col: str = "chart_date") -> DataFrame:
    """``level``, ``block``, ``keys``, ``top_count``: rows per block of 2 ** level days; NULL days are left out.

    Rows are counted per day first; longer blocks add up these counts.
    """
    daily = rows.where(F.col(day_col).isNotNull()).groupBy(F.unix_date(day_col).alias("day"), *keys).agg(F.count("*").alias("n"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    return (
        daily.withColumn("level", level)
        .groupBy("level", F.expr("floor(day / shiftleft(1, level))").alias("block"), *keys)
        .agg(F.sum("n").alias("top_count"))
    )


def _blocks_of_level(level: int) -> Column:
    """The blocks of one length that belong to the days from ``first`` up to, not including, ``after``."""
    first, after = F.ceil(F.col("first") / 2**level), F.floor(F.col("after") / 2**level)
    if level == LEVELS:
        taken = F.sequence(first, after - 1)
    else:  # what blocks of twice the length do not cover
        taken = F.array_compact(F.array(F.when(first % 2 != 0, first), F.when(after % 2 != 0, after - 1)))
    taken = F.when(first < after, taken).otherwise(F.array().cast("array<bigint>"))
    return F.transform(taken, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))


def period_counts(blocks: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``last_day``, ``days``, ``keys``, ``top_count`` for each of ``periods(last_day, days)``; repeated periods count once."""
    after = F.unix_date("last_day") + 1
    asked = periods.select("last_day", F.col("days").cast("int").alias("days")).distinct().select("last_day", "days", (after - F.col("days")).alias("first"), after.alias("after"))
    asked = asked.select("last_day", "days", F.explode(F.concat(*map(_blocks_of_level, range(LEVELS + 1)))).alias("part")).select("last_day", "days", "part.*")
    return asked.join(blocks, ["level", "block"]).groupBy("last_day", "days", *keys).agg(F.sum("top_count").alias("top_count"))


def period_leaders(blocks: DataFrame, periods: DataFrame, item: str = "artist", per: str = "region") -> DataFrame:
    """The ``item`` with the greatest count of each period and ``per`` value; ties all stay."""
    leaders = top_leaders(period_counts(blocks, periods, [per, item]), k=1, per=("last_day", "days", per))
    return leaders.select("last_day", "days", per, item, "top_count")
