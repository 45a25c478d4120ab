"""Top-k per group with ties, without ranking a whole group in one task.

``position`` is 1 plus the number of rows of the group with a strictly
larger value (SQL ``rank()``), and rows with ``position <= k`` are kept, so
ties at the boundary all stay.

A plain window partitioned by the group sorts each group in one task. Here
each group is first split into ``spread`` buckets by a hash of the item key;
rows ranked within ``k`` in their bucket are the only candidates, because a
row with fewer than ``k`` larger rows in its group has fewer than ``k``
larger rows in its bucket. The candidates (at most about ``spread * k`` per
group, plus ties) are then ranked per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    k: int,
    item: Sequence[str],
    position: str = "position",
    spread: int = 64,
) -> DataFrame:
    """Rows whose ``value`` ranks within ``k`` (descending, ties kept) in their group."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in item]), F.lit(spread))
    local = Window.partitionBy(*groups, "_bucket").orderBy(F.desc(value))
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_local", F.rank().over(local))
        .where(F.col("_local") <= k)
        .drop("_bucket", "_local")
    )
    overall = Window.partitionBy(*groups).orderBy(F.desc(value)) if groups else Window.orderBy(F.desc(value))
    return candidates.withColumn(position, F.rank().over(overall).cast("bigint")).where(F.col(position) <= k)
