"""Data-quality checks over raw and cleaned chart rows.

Checks that look at raw text (profiles, duplicates, masked tokens) read
``chart_entries`` columns exactly as stored; the others use cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.cleaning import missing_to_null
from chartlake.schema import CHART_FIELDS, CHART_LENGTHS, NULL_TOKENS, TOP200, VIRAL50


def raw_value_profile(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Per raw column: rows, missing values, distinct non-missing values, longest value.

    The nine columns are unpivoted into (column, value) pairs and counted per
    distinct pair first, so frequent values collapse map-side before the
    per-column totals.
    """
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in CHART_FIELDS]).unpivot(
        [], list(CHART_FIELDS), "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = missing_to_null("value", tokens).isNotNull()
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(~present | F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("missing"),
        F.count(F.when(present, F.lit(1))).alias("distinct_values"),
        F.max(F.when(present, F.length("value"))).cast("bigint").alias("max_length"),
    )


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once (all nine fields equal, NULL equal to NULL)."""
    return (
        raw.groupBy(*CHART_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def chart_integrity_check(rows: DataFrame) -> DataFrame:
    """Daily charts whose rank list has gaps, repeats or values outside 1..length."""
    base = rows.where(
        F.col("chart").isin(list(CHART_LENGTHS)) & F.col("chart_date").isNotNull() & F.col("region").isNotNull()
    )
    length = F.coalesce(*[F.when(F.col("chart") == c, F.lit(n)) for c, n in CHART_LENGTHS.items()])
    per_rank = base.groupBy("chart_date", "region", "chart", "rank").agg(F.count(F.lit(1)).alias("n"))
    in_range = F.col("rank").isNotNull() & (F.col("rank") >= 1) & (F.col("rank") <= length)
    out = per_rank.groupBy("chart_date", "region", "chart").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.first(length) - F.count(F.when(in_range, F.lit(1)))).cast("bigint").alias("missing_ranks"),
        F.count(F.when(in_range & (F.col("n") > 1), F.lit(1))).alias("repeated_ranks"),
        F.coalesce(F.sum(F.when(~in_range, F.col("n"))), F.lit(0)).cast("bigint").alias("out_of_range"),
    )
    return out.where((F.col("missing_ranks") > 0) | (F.col("repeated_ranks") > 0) | (F.col("out_of_range") > 0))


def region_spelling_variants(rows: DataFrame) -> DataFrame:
    """Region names equal after trimming spaces and lower-casing, but stored differently."""
    regions = rows.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("rows"))
    keyed = regions.withColumn("region_key", F.lower(F.trim(F.col("region"))))
    shared = F.count(F.lit(1)).over(Window.partitionBy("region_key"))
    return keyed.withColumn("_n", shared).where(F.col("_n") > 1).select("region_key", "region", "rows")


def _day_ranks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("region", "chart", "url", "chart_date").agg(F.min("rank").alias("day_rank"))


_REPEAT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Each row ``count`` times (``count`` dropped), generated in chunks so no array grows unbounded."""
    chunk = F.explode(F.sequence(F.lit(0), ((F.col(count) - 1) / _REPEAT_CHUNK).cast("bigint")))
    size = F.least(F.lit(_REPEAT_CHUNK).cast("bigint"), F.col(count) - F.col("_chunk") * _REPEAT_CHUNK)
    return (
        df.withColumn("_chunk", chunk)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
        .drop("_chunk", "_copy", count)
    )


def trend_consistency_check(rows: DataFrame) -> DataFrame:
    """Rows whose trend label disagrees with the track's best rank on the previous day.

    Per (region, chart, url), a window ranging over the previous day number
    gives the previous day's best rank: one shuffle and one sort, which can
    spill, and no groups held in memory.
    """
    checked = rows.where(
        F.col("chart").isin(TOP200, VIRAL50)
        & F.col("chart_date").isNotNull()
        & F.col("region").isNotNull()
        & F.col("url").isNotNull()
        & F.col("rank").isNotNull()
    ).select("chart_date", "region", "chart", "rank", "url", "trend")
    previous_day = (
        Window.partitionBy("region", "chart", "url").orderBy(F.unix_date("chart_date")).rangeBetween(-1, -1)
    )
    with_prev = checked.withColumn("prev_rank", F.min("rank").over(previous_day))
    expected = (
        F.when(F.col("prev_rank").isNull(), "NEW_ENTRY")
        .when(F.col("rank") < F.col("prev_rank"), "MOVE_UP")
        .when(F.col("rank") > F.col("prev_rank"), "MOVE_DOWN")
        .otherwise("SAME_POSITION")
    )
    return (
        with_prev.withColumn("expected_trend", expected)
        .where(~F.col("trend").eqNullSafe(F.col("expected_trend")))
        .select("chart_date", "region", "chart", "rank", "url", "trend", "expected_trend")
    )


def rank_streams_inversions(rows: DataFrame, chart: str = TOP200) -> DataFrame:
    """Charts where a position shows more streams than the position above it."""
    base = rows.where(
        (F.col("chart") == chart)
        & F.col("chart_date").isNotNull()
        & F.col("region").isNotNull()
        & F.col("rank").isNotNull()
        & F.col("streams").isNotNull()
    )
    per_rank = base.groupBy("chart_date", "region", "rank").agg(
        F.min("streams").alias("lo"), F.max("streams").alias("hi")
    )
    w = Window.partitionBy("chart_date", "region").orderBy("rank")
    nxt_rank = F.lead("rank").over(w)
    nxt_hi = F.lead("hi").over(w)
    flagged = per_rank.withColumn(
        "_inv", (nxt_rank == F.col("rank") + 1) & (nxt_hi > F.col("lo"))
    ).where(F.col("_inv"))
    return flagged.groupBy("chart_date", "region").agg(
        F.count(F.lit(1)).alias("inversions"), F.min("rank").alias("first_rank")
    )


def song_url_variants(rows: DataFrame) -> DataFrame:
    """Songs (title, artist) that chart under two or more urls."""
    base = rows.where(F.col("title").isNotNull() & F.col("artist").isNotNull() & F.col("url").isNotNull())
    per_url = base.groupBy("title", "artist", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min("chart_date").alias("first")
    )
    out = per_url.groupBy("title", "artist").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("first").alias("first_date"),
    )
    return out.where(F.col("urls") >= 2)


def masked_token_titles(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Titles and artists whose text is exactly a missing-value token (other than empty)."""
    masked = [t for t in tokens if t != ""]
    long = raw.select(missing_to_null("url", tokens).alias("url"), "title", "artist").unpivot(
        ["url"], ["title", "artist"], "column_name", "value"
    )
    hits = long.where(F.col("value").isin(masked))
    per_url = hits.groupBy("column_name", "value", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("column_name", "value").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count("url").alias("urls")
    )


def chart_day_gaps(rows: DataFrame) -> DataFrame:
    """Per region and chart: first and last chart day, days present and days missing between them."""
    base = rows.where(
        F.col("chart").isin(list(CHART_LENGTHS)) & F.col("chart_date").isNotNull() & F.col("region").isNotNull()
    )
    days = base.groupBy("region", "chart", "chart_date").agg(F.lit(1).alias("_one"))
    out = days.groupBy("region", "chart").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    )
    return out.withColumn(
        "missing_days", (F.datediff("last_date", "first_date") + 1 - F.col("days")).cast("bigint")
    )
