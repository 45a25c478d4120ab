"""What changed between two versions of a table that may hold repeated rows, and the way back."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.session import with_known_size


def _counted(parts: Sequence[tuple[DataFrame, Column, Column]], fields: Sequence[str]) -> DataFrame:
    """Each distinct row of ``fields`` with the sums of two numbers per row; NULL matches NULL."""
    rows = [df.select(*fields, old.cast("long").alias("old_copies"), new.cast("long").alias("new_copies")) for df, old, new in parts]
    return reduce(DataFrame.unionByName, rows).groupBy(*fields).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))


def _differing_parts(old: DataFrame, new: DataFrame, fields: Sequence[str], part: str) -> list[DataFrame]:
    """Both versions without the values of ``part`` whose rows have the same number and the same sums of two 64-bit hashes."""
    row = [*fields, *[F.isnull(field) for field in fields]]  # hashes pass over NULL
    sums = [F.sum(F.xxhash64(F.lit(salt), *row).cast("decimal(38,0)")).alias(salt) for salt in ("_a", "_b")]
    digests = [df.groupBy(F.col(part).alias("_part")).agg(F.count("*").alias("_rows"), *sums) for df in (old, new)]
    alone = digests[0].union(digests[1]).groupBy("_part", "_rows", "_a", "_b").count().where("count = 1")
    differing = with_known_size(alone.select("_part").distinct(), "differing-parts")
    return [df.join(differing, F.col(part).eqNullSafe(F.col("_part")), "left_semi") for df in (old, new)]


def change_log(old: DataFrame, new: DataFrame, fields: Sequence[str], part: str | None = None) -> DataFrame:
    """Each distinct row whose number of copies differs: ``fields``, ``old_copies``, ``new_copies``.

    Copies are counted before the rows are shuffled, and both versions in one pass.
    With ``part``, one of the fields such as the day, only rows of days that differ are shuffled.
    """
    if part:
        old, new = _differing_parts(old, new, fields, part)
    one, none = F.lit(1), F.lit(0)
    return _counted([(old, one, none), (new, none, one)], fields).where("old_copies != new_copies")


def undo_changes(new: DataFrame, log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The old version, from the new one and the log between them."""
    left = _counted([(new, F.lit(0), F.lit(1)), (log, F.col("old_copies"), -F.col("new_copies"))], fields)
    copies = F.explode(F.sequence(F.lit(1), F.col("old_copies") + F.col("new_copies")))
    return left.where(F.col("old_copies") + F.col("new_copies") > 0).withColumn("copy", copies).select(*fields)
