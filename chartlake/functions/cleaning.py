"""Cleaning rules that turn raw chart text into typed values.

All rules are plain Spark expressions, evaluated inside whole-stage codegen.
Values that cannot be converted stop the job with ``raise_error`` instead of
silently becoming NULL: a chart row with an unreadable rank is a data error,
not a missing value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.schema import CHART_FIELDS, NULL_TOKENS

# Integer text, optionally followed by a zero fraction such as ``1100.0``.
_INTEGER_TEXT = r"^([+-]?[0-9]+)(\.0+)?\z"
DEFAULT_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the text is NULL or exactly one of ``tokens``; else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def normalize_nulls(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Turn missing-value tokens into NULL in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    wanted = set(columns)
    return df.select(
        *[missing_to_null(name, tokens).alias(name) if name in wanted else F.col(name) for name in df.columns]
    )


def parse_int_text(c: str | Column) -> Column:
    """Integer text (``12``, ``+12``, ``1100.0``) as a 64-bit integer; NULL if not such text.

    Canonical integers take a fast path without a regex; values outside the
    64-bit range give NULL.
    """
    c = _col(c)
    fast = c.try_cast("bigint")
    whole = F.regexp_extract(c, _INTEGER_TEXT, 1)
    slow = F.when(whole != "", whole.try_cast("bigint"))
    return F.when(fast.cast("string") == c, fast).otherwise(slow)


def clean_nullable_int(c: str | Column, name: str = "value") -> Column:
    """Read integer text as a 64-bit integer, failing the job on anything else.

    NULL stays NULL. Text such as ``12.5``, ``abc`` or a value beyond 64 bits
    raises an error naming the column and the value.
    """
    c = _col(c)
    value = parse_int_text(c)
    return F.when(
        c.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"not a 64-bit integer in {name}: "), c)),
    ).otherwise(value)


def parse_day_text(c: str | Column, fmt: str | Sequence[str] = DEFAULT_DATE_FORMAT) -> Column:
    """Day text as a DATE, trying each format in order; NULL if no format reads it.

    Canonical ``yyyy-MM-dd`` text takes a fast path: a plain cast, accepted
    only when the day prints back as exactly the same text (so ``2021-1-5``
    or ``2021-02-30`` never pass it). Anything else goes through the strict
    pattern parsers. Years have four digits and begin with 0001.
    """
    c = _col(c)
    formats = [fmt] if isinstance(fmt, str) else list(fmt)
    tries = [F.try_to_date(c, f) for f in formats]
    strict = F.coalesce(*tries) if len(tries) > 1 else tries[0]
    if DEFAULT_DATE_FORMAT in formats:
        fast = c.try_cast("date")
        strict = F.when(fast.cast("string") == c, fast).otherwise(strict)
    return F.when(strict.between(F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")), strict)


def parse_date(c: str | Column, fmt: str | Sequence[str] = DEFAULT_DATE_FORMAT, name: str = "date") -> Column:
    """Parse day text into a DATE, failing the job on text that is not a real day.

    NULL stays NULL; ``2021-02-30`` or ``03/04/2021`` (for the default
    ``yyyy-MM-dd``) raise an error naming the value.
    """
    c = _col(c)
    parsed = parse_day_text(c, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"not a valid day in {name}: "), c)),
    ).otherwise(parsed)


def day_start_utc(day: str | Column) -> Column:
    """00:00 UTC of a DATE, as a TIMESTAMP, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86400))


def partition_day(ts: str | Column) -> Column:
    """The UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def strict_casts(df: DataFrame, date: str = "date", number: str = "streams") -> DataFrame:
    """Cast ``date`` to 00:00 UTC of its day and ``number`` to a 64-bit integer.

    Integral input is cast exactly; floating or decimal input is rounded half
    away from zero first (a bare cast would truncate 2.5 to 2); text must be
    exact integer text (see ``clean_nullable_int``) and a day that is not
    real fails the job.
    """
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    d = F.col(date)
    day = parse_date(d, name=date) if kinds[date] == "string" else d.cast("date")
    n = F.col(number)
    kind = kinds[number]
    if kind == "string":
        num = clean_nullable_int(n, number)
    elif kind in ("float", "double") or kind.startswith("decimal"):
        num = F.round(n).cast("bigint")
    else:
        num = n.cast("bigint")
    return df.withColumn(date, day_start_utc(day)).withColumn(number, num)


def typed_projection(df: DataFrame, fields: Sequence[str] = CHART_FIELDS) -> DataFrame:
    """Keep exactly the chart fields, bound by name, in fixed order.

    Unknown extra columns (such as a staged row-number column) are dropped; a
    missing required column is an error.
    """
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.select(*[F.col(f) for f in fields])


def clean_chart_rows(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    date_format: str | Sequence[str] = DEFAULT_DATE_FORMAT,
    with_chart_date: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the fact-table rules to raw chart text.

    Each of the nine fields becomes NULL when it is NULL or a missing-value
    token; ``rank`` and ``streams`` become exact 64-bit integers; ``date``
    becomes 00:00 UTC of its day; ``chart_date`` is that UTC day. Other text
    is kept byte for byte. Columns named in ``keep`` pass through first.
    """
    text = {f: missing_to_null(f, tokens) for f in CHART_FIELDS}
    day = parse_date(text["date"], date_format)
    cols = [F.col(k) for k in keep] + [
        text["title"].alias("title"),
        clean_nullable_int(text["rank"], "rank").alias("rank"),
        day_start_utc(day).alias("date"),
        text["artist"].alias("artist"),
        text["url"].alias("url"),
        text["region"].alias("region"),
        text["chart"].alias("chart"),
        text["trend"].alias("trend"),
        clean_nullable_int(text["streams"], "streams").alias("streams"),
    ]
    if with_chart_date:
        cols.append(day.alias("chart_date"))
    return df.select(*cols)
