"""Merging the small files of a day-partitioned table.

Appends leave a file per run in every day they touch. Compaction writes the days
with too many files anew, into a folder of its own, and then points the catalog's
partitions there one by one. Each day is thus always read from one complete
set of files, wherever a run stops; the next run goes on with the days left.

The files replaced stay where they are until the storage's own clean-up rules remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sinks.writers import days_folder, point_days_to

TARGET_BYTES = 128 << 20


def day_files(spark: SparkSession, table: str, day_col: str = "chart_date") -> DataFrame:
    """Per day of ``table``: its ``files``, their ``bytes`` and ``rows``. Only footers are read, no column."""
    files = spark.table(table).groupBy(day_col, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return files.agg(F.count("*").alias("n")).groupBy(day_col).agg(
        F.count("*").alias("files"), F.sum("size").alias("bytes"), F.sum("n").alias("rows")
    )


def day_summary(spark: SparkSession, table: str, day_col: str = "chart_date", total: str = "streams") -> DataFrame:
    """Per day of ``table``: its ``rows``, the sum of ``total`` (0 if it has none) and its number of data ``files``."""
    files = spark.table(table).groupBy(day_col, F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("n"), F.sum(total).alias("total"))
    return files.groupBy(day_col).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum("total"), F.lit(0)).alias(f"total_{total}"), F.count("*").alias("files")
    )


def compact_days(
    spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES, day_col: str = "chart_date", cluster_col: str = "region"
) -> list:
    """Rewrite the days of ``table`` that have too many files; return these days.

    A day under ``target_bytes`` gets one file; a larger one is rewritten when it has
    more than twice the files it needs. Rows stay as they are, those of one
    ``cluster_col`` value together. The NULL day is a day like any other. Do not
    write to the same days meanwhile.
    """
    needed = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)).cast("int")
    found = day_files(spark, table, day_col).withColumn("needed", needed)
    found = found.where((F.col("files") > 1) & ((F.col("needed") == 1) | (F.col("files") > 2 * F.col("needed")))).collect()  # at most a row per day
    if not found:
        return []
    days = {row[day_col]: row for row in found}
    dated = [day for day in days if day is not None]
    chosen = F.col(day_col).isin(dated) if dated else F.lit(False)
    if None in days:
        chosen = chosen | F.col(day_col).isNull()
    parts = spark.createDataFrame([(day, row["needed"]) for day, row in days.items()], "day date, needed int")
    folder = days_folder(spark, table)
    rows = spark.table(table).where(chosen).join(F.broadcast(parts), F.col(day_col).eqNullSafe(F.col("day")))
    rows = rows.repartition(day_col, F.pmod(F.xxhash64(cluster_col), "needed")).sortWithinPartitions(day_col, cluster_col)
    rows.drop("day", "needed").write.partitionBy(day_col).parquet(folder)
    schema = spark.table(table).schema
    written = {row[day_col]: row["n"] for row in spark.read.schema(schema).parquet(folder).groupBy(day_col).agg(F.count("*").alias("n")).collect()}
    if written != {day: row["rows"] for day, row in days.items()}:
        raise RuntimeError(f"{table} changed while it was compacted; nothing was replaced")
    point_days_to(spark, table, folder, days, day_col)
    return list(days)
