"""Finding single tracks in the fact table without searching all of it.

Beside the table, a record keeps for each data file which tracks it may hold: a bitmap
of 32,768 bits, one for each hash of a track's url. A file whose bits are unset
for all urls asked for is not opened. Files never change once written, so the record
stays right when days are replaced: new files are added to it, and files that
the table no longer has are not asked about.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import with_known_size
from chartlake.sinks.writers import overwrite_table_sink

BITS = 32_768
_PATH = "_metadata.file_path"


def _bit(url: str | Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(BITS)).cast("int")


def _is_set(bitmap: Column, bit: Column) -> Column:
    """Whether a bit of a binary column is set; the lowest bit of the first byte is bit 0."""
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, bit % 8) == 1


def _read_files(table: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Only these files of the table: Spark leaves out the others before it reads anything."""
    return table.where(F.col(_PATH).isin(list(paths)))


def update_track_record(spark: SparkSession, table: str, record: str, url_col: str = "url") -> int:
    """Add the files of ``table`` that ``record`` lacks, reading their urls alone; return their number."""
    facts = spark.table(table)
    files = with_known_size(facts.select(F.col(_PATH).alias("path")).distinct(), "table-files")
    begun = spark.catalog.tableExists(record.replace("`", ""))
    known = spark.table(record) if begun else spark.createDataFrame([], "path string, tracks binary")
    new = files.join(known, "path", "left_anti")
    added = new.count()
    if not added and begun:
        return 0
    # A new record reads all files, a later one those added since.
    rows = _read_files(facts, [row["path"] for row in new.collect()]) if begun else facts
    urls = rows.select(F.col(_PATH).alias("path"), _bit(url_col).alias("bit")).distinct()
    bitmaps = urls.groupBy("path").agg(F.expr("bitmap_construct_agg(bit)").alias("tracks"))
    kept = known.join(files, "path", "left_semi")
    overwrite_table_sink(with_known_size(kept.unionByName(bitmaps), "track-record"), record)
    return added


def track_history(spark: SparkSession, table: str, record: str, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """All rows of ``table`` whose url is among ``urls(url)``, exactly and each once; NULL finds nothing.

    Opens only files that may hold one of them. Files that the record does not know yet
    are added to it first.
    """
    update_track_record(spark, table, record, url_col)
    asked = with_known_size(urls.select(F.col("url").alias(url_col)).where(F.col(url_col).isNotNull()).distinct(), "tracks-asked-for")
    bits = asked.select(_bit(url_col).alias("bit")).distinct()  # at most one row a bit
    may_hold = spark.table(record).join(F.broadcast(bits), _is_set(F.col("tracks"), F.col("bit")), "left_semi").select("path")
    found = _read_files(spark.table(table), [row["path"] for row in may_hold.collect()])
    return found.join(asked, url_col, "left_semi").select(*spark.table(table).columns)
