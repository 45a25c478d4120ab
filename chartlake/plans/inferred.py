"""Ingesting exports without being told how they write their dates.

Some days read alike in two formats: 02/01/2017 is in January or in February.
Rather than guess, an export is judged by all its dates together, and refused if
they leave more than one reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.cleaning import missing_to_null, parse_day_text
from chartlake.plans.jobs import read_staged, stage_rows
from chartlake.schema import NULL_TOKENS
from chartlake.session import use_utc, with_known_size
from chartlake.sinks.writers import ensure_database, overwrite_table_sink, qualified
from chartlake.sources.archives import BAD_DATE, BAD_INTEGER, structural_problem, value_problems, zipped_csv_scan

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")
AMBIGUOUS_DATE = "ambiguous_date"
FORMATS_TABLE = "export_date_formats"


def infer_date_formats(parsed: DataFrame, formats: Sequence[str] = DATE_FORMATS, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """``file_name``, ``date_format`` and ``reason`` of every parsed export, in one pass over its rows.

    A format fits if it reads every date present as a real day. The first
    that fits is taken, if all that fit read each date alike. Otherwise
    ``date_format`` is NULL and ``reason`` says why, as it does for exports that cannot
    be ingested anyway.
    """
    text = missing_to_null("date", tokens)
    days = [parse_day_text(text, f) for f in formats]
    checks = dict(value_problems(tokens, formats))
    checks = [structural_problem().alias("structural"), F.coalesce(F.bool_or(checks[BAD_INTEGER]), F.lit(False)).alias("bad_integer")]
    checks += [F.coalesce(F.bool_and(text.isNull() | day.isNotNull()), F.lit(True)).alias(f"fits_{i}") for i, day in enumerate(days)]
    pairs = list(combinations(range(len(formats)), 2))
    checks += [F.coalesce(F.bool_and(days[i].eqNullSafe(days[j])), F.lit(True)).alias(f"alike_{i}_{j}") for i, j in pairs]
    found = parsed.groupBy("file_name").agg(*checks)
    fitting = F.coalesce(*[F.when(F.col(f"fits_{i}"), F.lit(f)) for i, f in enumerate(formats)])
    ambiguous = F.lit(False)
    for i, j in pairs:
        ambiguous = ambiguous | (F.col(f"fits_{i}") & F.col(f"fits_{j}") & ~F.col(f"alike_{i}_{j}"))
    reason = F.coalesce(
        "structural", F.when(F.col("bad_integer"), BAD_INTEGER), F.when(fitting.isNull(), BAD_DATE), F.when(ambiguous, AMBIGUOUS_DATE)
    )
    return found.select("file_name", F.when(reason.isNull(), fitting).alias("date_format"), reason.alias("reason"))


def ingest_inferred(
    spark: SparkSession,
    archive_paths: str | list[str],
    staging_dir: str,
    database: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Ingest the zipped exports whose dates can be read in one way only; return their staged rows.

    What was found for each export is saved as ``export_date_formats`` in
    ``database``. Refused exports do not stop the others. Archives are read twice: once to
    judge them, once to write their rows, so that no row is written twice.
    """
    use_utc(spark)
    ensure_database(spark, database)
    parsed = zipped_csv_scan(spark, archive_paths)
    found = with_known_size(infer_date_formats(parsed, date_formats, tokens), "date-formats")
    overwrite_table_sink(found, qualified(database, FORMATS_TABLE))
    rows = parsed.where(F.col("kind") == "row").join(found.where("reason IS NULL").select("file_name", "date_format"), "file_name")
    text = missing_to_null("date", tokens)
    day = F.coalesce(*[F.when(F.col("date_format") == f, parse_day_text(text, f)) for f in date_formats])
    stage_rows(rows.withColumn("date", F.coalesce(day.cast("string"), "date")), staging_dir, tokens=tokens)
    return read_staged(spark, staging_dir)
