"""Writers for staged CSV chunks and catalog tables.

Every writer replaces its target (``overwrite``), so a rerun never appends
to or mixes with an earlier run's output. Spark's file overwrite is not
atomic, so jobs write staged files to a new folder each time, and later
stages run only after earlier ones succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# CSV dialect of staged chunks: header row, '"' quoting with doubled quotes,
# no trimming of edge spaces, NULL as an empty field.
STAGED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
DEFAULT_MAX_ROWS_PER_FILE = 1_000_000
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def chunked_csv_sink(df: DataFrame, path: str, max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE) -> None:
    """Replace ``path`` with UTF-8 CSV files of at most ``max_rows_per_file`` rows, each with a header.

    The bound holds per file; each task writes its own files, so the number
    of files depends on the partitioning.
    """
    (
        df.write.mode("overwrite")
        .options(**STAGED_CSV_OPTIONS)
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})


def table_location(spark: SparkSession, table: str) -> str:
    """Where a table's files live: a folder named after it inside its database's folder.

    Tables are saved at an explicit location (as external tables) so that a
    new session, whose catalog may not list a table saved by an earlier one,
    can still replace it instead of refusing a non-empty managed location.
    """
    parts = [p.strip("`") for p in table.split("`.`")] if "`.`" in table else table.split(".")
    database = parts[0] if len(parts) == 2 else spark.catalog.currentDatabase()
    name = parts[-1].strip("`")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Let overwrites replace whole tables (``static``) or only the days written (``dynamic``), then restore the session."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _save_table(writer, spark: SparkSession, table: str) -> None:
    with overwrite_mode(spark, "static"):
        writer.option("path", table_location(spark, table)).saveAsTable(table)


def region_clustered(df: DataFrame, day_col: str = "chart_date", cluster_col: str = "region") -> DataFrame:
    """Lay rows out so each day's rows sit together, sorted by region inside.

    Rows are hash-partitioned by day with a ``rebalance`` hint, so each day
    is written by one task (one file per day) unless it grows past the
    advisory partition size, in which case adaptive execution splits it over
    several tasks; small partitions are merged. No sampling pass over the
    input is needed. Sorting within partitions by day, then region keeps
    each region's rows together in the files of a day.
    """
    return df.hint("rebalance", day_col).sortWithinPartitions(day_col, cluster_col)


def day_partitioned_table(df: DataFrame, table: str, day_col: str = "chart_date", laid_out: bool = False) -> None:
    """Replace catalog table ``table`` with ``df``, partitioned by ``day_col``.

    Rows with a NULL day go to Hive's default (NULL) partition. Overwriting
    with ``saveAsTable`` replaces the table as a whole, so no day of an
    earlier run survives. (No overwrite-mode option is stored with the
    table, so later day-level replacements follow the session setting.)
    ``laid_out`` says the rows are already partitioned by day, so only the
    in-partition sort is added.
    """
    laid = df.sortWithinPartitions(day_col, "region") if laid_out else region_clustered(df, day_col)
    _save_table(laid.write.mode("overwrite").format("parquet").partitionBy(day_col), df.sparkSession, table)


def overwrite_table_sink(df: DataFrame, table: str) -> None:
    """Replace catalog table ``table`` with ``df`` (Parquet); reruns never append."""
    _save_table(df.write.mode("overwrite").format("parquet"), df.sparkSession, table)


def replace_day_partitions(df: DataFrame, table: str, day_col: str = "chart_date", days: Sequence[dt.date | None] | None = None) -> None:
    """Replace the ``day_col`` partitions present in ``df``; other days stay as they are.

    ``days`` lists all days to replace, where some may have no rows left. ``df`` may
    read ``table``: its rows go to a folder of their own, and then each day is
    pointed there at once, so that a stopped run leaves every day whole.
    """
    spark = df.sparkSession
    folder = days_folder(spark, table)
    schema = spark.table(table).schema
    region_clustered(df.select(*schema.names), day_col).write.partitionBy(day_col).parquet(folder)
    written = {row[0] for row in spark.read.schema(schema).parquet(folder).select(day_col).distinct().collect()}
    point_days_to(spark, table, folder, written, day_col)
    for day in set(days or ()) - written:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({day_col} = {_day_literal(day)})")


def days_folder(spark: SparkSession, table: str) -> str:
    """A new folder beside ``table`` for days that are written anew."""
    return f"{table_location(spark, table)}-days/{uuid.uuid4().hex[:12]}"


def _day_literal(day: dt.date | None) -> str:
    return "null" if day is None else f"'{day}'"


def point_days_to(spark: SparkSession, table: str, folder: str, days: Iterable[dt.date | None], day_col: str = "chart_date") -> None:
    """Let the catalog read ``days`` of ``table`` from ``folder``: days it does not know yet all at once, the others one by one.

    The files read before stay until the storage's own clean-up rules remove them.
    """
    known = {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = []
    for day in days:
        name = _NULL_DAY if day is None else str(day)
        partition, place = f"PARTITION ({day_col} = {_day_literal(day)})", f"LOCATION '{folder}/{day_col}={name}'"
        if name in known or (day is None and "null" in known):
            spark.sql(f"ALTER TABLE {table} {partition} SET {place}")
        else:
            added.append(f"{partition} {place}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    spark.catalog.refreshTable(table)


def replace_view(spark: SparkSession, database: str, view: str, select: str) -> None:
    """Create or replace the catalog view ``database.view``, also where a table of that name is registered."""
    if spark.catalog.tableExists(f"{database}.{view}") and spark.catalog.getTable(f"{database}.{view}").tableType != "VIEW":
        spark.sql(f"DROP TABLE {qualified(database, view)}")  # tables are saved as external ones, so its files stay
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, view)} AS {select}")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"
