"""Row ordinals in stored order, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import with_known_size


def row_ordinal(parquet_df: DataFrame, name: str = "ordinal") -> DataFrame:
    """Number the rows of a Parquet-backed DataFrame 0..n-1 in stored order.

    Stored order is file path order, then the row's position in its file
    (``_metadata.row_index``). Each file's offset is the row count of the
    files before it: one small aggregate per file and a running sum over
    files, joined back by file. No row moves through a sort or a single task.
    """
    cols = parquet_df.columns
    located = parquet_df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx")
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_file.select("_file", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    offsets = with_known_size(offsets, "file-offsets")
    return located.join(offsets, "_file").select((F.col("_offset") + F.col("_idx")).alias(name), *cols)
