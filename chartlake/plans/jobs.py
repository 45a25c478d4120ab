"""The chart pipeline's jobs: ingest, load, report, and archive quarantine.

- ``ingest_job`` turns zipped CSV exports into cleaned, staged CSV chunks.
- ``load_job`` exposes the staged chunks as an external table and builds the
  fact table, partitioned by chart day and clustered by region.
- ``report_job`` computes the four number-one reports from the fact table
  and saves each as its own table.
- ``archive_ingest`` checks uploaded archives, quarantines the rejected ones
  with their reason and stages the rows of the accepted ones.

Ingest puts its staged files in force only once they are complete and every
archive and value has proved valid; every write replaces its target as a
whole, so a rerun after a failure starts from a clean slate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.cleaning import (
    DEFAULT_DATE_FORMAT,
    clean_chart_rows,
    missing_to_null,
    parse_day_text,
    parse_int_text,
    partition_day,
)
from chartlake.operators import reports as R
from chartlake.operators.feed import TRIPLE, clean_feed, current_feed_rows
from chartlake.plans.staging import current_files, make_current, new_run
from chartlake.plans.storage import remove_own_output
from chartlake.schema import CHART_FIELDS, GLOBAL_REGION, NULL_TOKENS, TOP200
from chartlake.session import scratch_path, use_utc, with_known_size
from chartlake.sinks.writers import (
    chunked_csv_sink,
    day_partitioned_table,
    ensure_database,
    overwrite_table_sink,
    qualified,
    replace_day_partitions,
)
from chartlake.sources.archives import parse_archive_table, validate_parsed, zipped_csv_scan
from chartlake.sources.csv import MalformedCsvError, csv_scan, external_csv_table

FACT_TABLE = "fact_chart_entries"
EXTERNAL_TABLE = "staged_chart_entries"
QUARANTINE_TABLE = "rejected_archives"
REPORT_NAMES = ("global_top_songs", "global_top_artists", "regional_top_songs", "regional_top_artists")
# Day formats accepted when loading staged files: plain days, and days with a
# midnight time as older staged chunks wrote them. Any other time fails the load.
STAGED_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd' 00:00:00'", "yyyy-MM-dd'T00:00:00'")
# Staged files have had their missing values emptied, so no other text means missing there.
STAGED_TOKENS = ("",)
# What the unnamed first column of numbered staged files is called on reading.
UNNAMED_COLUMN = "_c0"


class RejectedInputError(ValueError):
    """The input holds a malformed archive or a bad value; nothing was replaced."""


def _staged_form(cleaned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows as staged text: ``date`` as its UTC day, integers as digits."""
    cols = [F.col(k) for k in keep]
    for f in CHART_FIELDS:
        cols.append(partition_day("date").cast("string").alias("date") if f == "date" else F.col(f))
    return cleaned.select(*cols)


def _persist_parse(spark: SparkSession, parsed: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write parsed archive records once, so validation and staging do not parse twice."""
    path = scratch_path(spark, name)
    parsed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def read_staged(spark: SparkSession, staging_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The staged chunks in force read back by header name with their types (no chart_date)."""
    raw = csv_scan(spark, current_files(spark, staging_dir), fields=keep + CHART_FIELDS)
    out = clean_chart_rows(raw, STAGED_TOKENS, STAGED_DATE_FORMATS, with_chart_date=False, keep=keep)
    return out.select(*[F.col(k).cast("bigint").alias(k) for k in keep], *CHART_FIELDS)


def _numbered(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Parsed rows with ``row_number``, continuous over the archives in order of their names."""
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = archives.select("file_name", F.coalesce(F.sum("data_rows").over(before), F.lit(0)).alias("start"))
    return rows.join(with_known_size(starts, "archive-starts"), "file_name").withColumn(
        "row_number", F.col("start") + F.col("row_no")
    )


def stage_rows(
    parsed: DataFrame,
    staging_dir: str,
    max_rows_per_file: int = 1_000_000,
    date_format: str | Sequence[str] = DEFAULT_DATE_FORMAT,
    tokens: Sequence[str] = NULL_TOKENS,
    keep: Sequence[str] = (),
) -> bool:
    """Write parsed archive rows as staged files, and put them in force if all are valid; say whether they are.

    Rows are parsed, checked, cleaned and written in one pass. Files of a run
    with a malformed archive or a bad value are removed again.
    """
    spark, checks = parsed.sparkSession, Observation()
    # Values are read once, before the check: a text that gives no value is a bad one.
    read = {"_rank": parse_int_text("rank"), "_streams": parse_int_text("streams"), "_date": parse_day_text("date", date_format)}
    known = parsed.select("kind", "status", *keep, *[missing_to_null(f, tokens).alias(f) for f in CHART_FIELDS]).withColumns(read)
    bad = F.col("status").isNotNull()
    for name in read:
        bad = bad | (F.col(name[1:]).isNotNull() & F.col(name).isNull())
    text = {f: F.col(f"_{f}" if f"_{f}" in read else f).cast("string").alias(f) for f in CHART_FIELDS}
    numbers = [F.col(k).alias("" if k == "row_number" else k) for k in keep]
    rows = known.observe(checks, F.count_if(bad).alias("bad")).where(F.col("kind") == "row")
    run = new_run(staging_dir)
    try:
        chunked_csv_sink(rows.select(*numbers, *text.values()), run, max_rows_per_file)
        valid = checks.get["bad"] == 0
    except Exception:
        remove_own_output(spark, run)
        raise
    if valid:
        make_current(spark, run)
    else:
        remove_own_output(spark, run)
    return valid


def ingest_job(
    spark: SparkSession,
    archive_paths: str | list[str],
    staging_dir: str,
    max_rows_per_file: int = 1_000_000,
    date_format: str = DEFAULT_DATE_FORMAT,
    tokens: tuple[str, ...] = NULL_TOKENS,
    number_rows: bool = False,
) -> DataFrame:
    """Ingest zipped CSV exports into cleaned, staged CSV chunks; return them read back.

    Every archive must hold exactly one CSV member with the nine chart fields
    and valid values; otherwise the run fails with ``RejectedInputError``.
    Rows go straight from the archives to a new folder of staged files, which
    replaces the previous one at once when it is complete: a run that fails or
    is stopped leaves the previous files in force. Exports may write days in another
    ``date_format`` and missing values as other ``tokens``. ``number_rows``
    stages the 0-based source position of each row as a leading unnamed
    column, and returns it as ``row_number``; for that, rows are counted first.
    """
    use_utc(spark)
    parsed = zipped_csv_scan(spark, archive_paths)
    rows, keep = parsed, ()
    if number_rows:
        rows, keep = _numbered(parsed, zipped_csv_scan(spark, archive_paths, with_rows=False)), ("row_number",)
    if not stage_rows(rows, staging_dir, max_rows_per_file, date_format, tokens, keep):
        problems = validate_parsed(parsed, tokens, date_format).where(F.col("status") != "ok")
        report = scratch_path(spark, "rejected-archives")
        problems.select("file_name", "reason").write.parquet(report)
        reasons = spark.read.parquet(report).groupBy("reason").count().orderBy("reason").collect()
        listed = ", ".join(f"{row['reason']} ({row['count']})" for row in reasons)
        raise RejectedInputError(f"rejected archives, nothing staged: {listed}; each is listed in {report}")
    if number_rows:
        return read_staged(spark, staging_dir, keep=(UNNAMED_COLUMN,)).withColumnRenamed(UNNAMED_COLUMN, "row_number")
    return read_staged(spark, staging_dir)


def _gathered_by_day(staged: DataFrame) -> DataFrame:
    """Staged rows, each day's together; a file's rows of a track go side by side into the shuffle, where they compress to less."""
    # Counting the rows keeps the planner from dropping the sort.
    alike = staged.sortWithinPartitions("url").observe(Observation(), F.count("*").alias("rows"))
    return alike.hint("rebalance", "date")


def load_job(
    spark: SparkSession,
    staged_glob: str,
    database: str,
    fact_table: str = FACT_TABLE,
    external_table: str = EXTERNAL_TABLE,
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Load staged CSV chunks through an external table into the fact table.

    The glob (or the files in force of a staging folder) is registered again as
    one external table on every run, so new files are seen; each file is bound
    by its own header. The job reads that table, cleans its rows, gives them
    their ``chart_date`` and writes them partitioned by day, clustered by
    region, replacing the previous fact table.
    """
    use_utc(spark)
    try:
        staged = external_csv_table(spark, database, external_table, current_files(spark, staged_glob))
    except MalformedCsvError as problem:
        raise RejectedInputError(f"nothing loaded: {problem}") from problem
    facts = clean_chart_rows(_gathered_by_day(staged.select(*CHART_FIELDS)), tokens, STAGED_DATE_FORMATS)
    day_partitioned_table(facts, qualified(database, fact_table), laid_out=True)
    return spark.table(qualified(database, fact_table))


def build_fact_table(
    spark: SparkSession,
    rows: DataFrame,
    database: str,
    fact_table: str = FACT_TABLE,
    cleaned: bool = False,
) -> DataFrame:
    """Write the typed fact table (partitioned by chart_date, clustered by region); return it.

    Raw rows are shuffled by their day text before cleaning: equal text
    gives an equal day, so this is the day clustering the table needs, and
    the cleaning then runs in parallel on the writing side of the exchange.
    """
    use_utc(spark)
    ensure_database(spark, database)
    if cleaned:
        day_partitioned_table(rows, qualified(database, fact_table))
    else:
        facts = clean_chart_rows(rows.hint("rebalance", "date"))
        day_partitioned_table(facts, qualified(database, fact_table), laid_out=True)
    return spark.table(qualified(database, fact_table))


def report_job(
    spark: SparkSession,
    facts: DataFrame | str,
    database: str,
    region: str = GLOBAL_REGION,
    chart: str = TOP200,
    rank: int = 1,
) -> DataFrame:
    """Compute the four number-one reports and save each as its own table in ``database``.

    One scan: the finest report (per track and region) is computed and saved
    first; the other three are derived from it (per-track rows of one region;
    per-artist sums; per-artist rows of one region). Returns all four, tagged
    with their report name.
    """
    use_utc(spark)
    ensure_database(spark, database)
    source = spark.table(facts) if isinstance(facts, str) else facts
    name = {n: qualified(database, n) for n in REPORT_NAMES}
    overwrite_table_sink(R.regional_top_songs(source, chart, rank, ordered=False), name["regional_top_songs"])
    per_track = spark.table(name["regional_top_songs"])
    overwrite_table_sink(
        per_track.where(F.col("region") == region).select("top_count", "song"), name["global_top_songs"]
    )
    per_artist = R.all_region_totals(per_track.withColumnRenamed("region", "_r"), ["artist", "_r"]).select(
        "top_count", "artist", F.col("_r").alias("region")
    )
    overwrite_table_sink(per_artist, name["regional_top_artists"])
    per_artist = spark.table(name["regional_top_artists"])
    overwrite_table_sink(
        per_artist.where(F.col("region") == region).select("top_count", "artist"), name["global_top_artists"]
    )
    return saved_reports(spark, database)


def saved_reports(spark: SparkSession, database: str) -> DataFrame:
    """The four saved reports as one table, tagged with ``report``."""
    cols = ["report", "top_count", "song", "artist", "title", "region"]
    out = None
    for n in REPORT_NAMES:
        part = spark.table(qualified(database, n)).withColumn("report", F.lit(n))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*[F.col(c) for c in cols])


def archive_ingest(
    spark: SparkSession,
    archives: DataFrame,
    staging_dir: str,
    database: str,
    quarantine_table: str = QUARANTINE_TABLE,
) -> DataFrame:
    """Stage the rows of every valid archive; quarantine the others with their reason.

    One archive's problems never stop the others. Rejected archives are saved
    to ``database.quarantine_table`` (id, file name, reason, data rows);
    accepted rows are written as staged CSV with their ``archive_id`` and
    0-based ``row_no``, and returned read back, cleaned, with ``chart_date``.
    """
    use_utc(spark)
    ensure_database(spark, database)
    parsed, scratch = _persist_parse(spark, parse_archive_table(archives), "archive-parse")
    try:
        status = validate_parsed(parsed)
        status.write.mode("overwrite").parquet(scratch + "-status")
        status = spark.read.parquet(scratch + "-status")
        overwrite_table_sink(status.where(F.col("status") != "ok"), qualified(database, quarantine_table))
        accepted = parsed.where(F.col("kind") == "row").join(
            status.where(F.col("status") == "ok").select("archive_id"), "archive_id", "left_semi"
        )
        cleaned = clean_chart_rows(accepted, with_chart_date=False, keep=("archive_id", "row_no"))
        run = new_run(staging_dir)
        chunked_csv_sink(_staged_form(cleaned, keep=("archive_id", "row_no")), run)
        make_current(spark, run)
    finally:
        remove_own_output(spark, scratch)
        remove_own_output(spark, scratch + "-status")
    staged = read_staged(spark, staging_dir, keep=("archive_id", "row_no"))
    return staged.withColumn("chart_date", partition_day("date"))


def merge_feed(spark: SparkSession, feed: DataFrame, database: str, fact_table: str = FACT_TABLE) -> list[dt.date | None]:
    """Merge the chart feed into the fact table: each fed (day, region, chart) takes its current drop.

    Fact rows of a triple the feed delivers are replaced by the rows of that
    triple's current drop (one per distinct feed_id); all other rows stay,
    repeats included. Only the days the feed touches are read and replaced,
    each at once. Applying the same feed again gives the same table. Returns
    these days.
    """
    use_utc(spark)
    name = qualified(database, fact_table)
    incoming = with_known_size(current_feed_rows(clean_feed(feed)).select(*spark.table(name).columns), "current-drops")
    triples = incoming.select(*TRIPLE).distinct()
    days = [row["chart_date"] for row in triples.select("chart_date").distinct().collect()]
    existing = spark.table(name).where(F.col("chart_date").isin(days))
    replace_day_partitions(existing.join(triples, list(TRIPLE), "left_anti").unionByName(incoming), name)
    return days


def feed_upsert_job(spark: SparkSession, feed: DataFrame, database: str, fact_table: str = FACT_TABLE) -> DataFrame:
    """Merge the chart feed into the fact table (see ``merge_feed``) and return the table."""
    merge_feed(spark, feed, database, fact_table)
    return spark.table(qualified(database, fact_table))
