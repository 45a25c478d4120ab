"""Column names, types and the missing-value tokens of chart data."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a chart row, in the order the fact table stores them.
CHART_FIELDS = ("title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams")

# Raw text that counts as a missing value in any field. These are the default
# missing-value markers of the common CSV readers: the empty string plus
# eighteen spellings of NA/NaN/NULL. Matching is exact: case-sensitive and
# untrimmed, so 'Na', 'NONE' and ' NA' stay text.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Chart names and their lengths (number of positions per daily chart).
TOP200 = "top200"
VIRAL50 = "viral50"
CHART_LENGTHS = {TOP200: 200, VIRAL50: 50}
GLOBAL_REGION = "Global"

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in CHART_FIELDS])

FACT_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType(), True),
        T.StructField("rank", T.LongType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("artist", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("chart", T.StringType(), True),
        T.StructField("trend", T.StringType(), True),
        T.StructField("streams", T.LongType(), True),
        T.StructField("chart_date", T.DateType(), True),
    ]
)

FACT_FIELDS = tuple(f.name for f in FACT_SCHEMA.fields)
