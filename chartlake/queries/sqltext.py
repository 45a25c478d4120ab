"""SQL text shared by the queries' DuckDB cross-checks.

Each query module may define ``<NAME>_SQL`` constants: the same result as
the Spark query, written independently in plain SQL over the raw tables
(``chart_entries``, ``chart_feed``) registered as views. Tests run them in
DuckDB and compare the two results as multisets.
"""

from __future__ import annotations

from chartlake.schema import NULL_TOKENS

TOKENS_SQL_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({TOKENS_SQL_LIST}) THEN NULL ELSE {col} END"


def _int(col: str) -> str:
    return f"CAST(regexp_extract({_nulled(col)}, '^([+-]?[0-9]+)(\\.0+)?$', 1) AS BIGINT)"


def day_sql(col: str) -> str:
    """DuckDB expression: the cleaned day of a raw text column."""
    return f"CAST(strptime({_nulled(col)}, '%Y-%m-%d') AS DATE)"


def cleaned_select(source: str, extra: str = "") -> str:
    """SELECT applying the fact-table cleaning rules to ``source``."""
    lead = f"{extra}, " if extra else ""
    return f"""SELECT {lead}
  {_nulled('title')} AS title,
  {_int('rank')} AS rank,
  CAST({day_sql('date')} AS TIMESTAMP) AS date,
  {_nulled('artist')} AS artist,
  {_nulled('url')} AS url,
  {_nulled('region')} AS region,
  {_nulled('chart')} AS chart,
  {_nulled('trend')} AS trend,
  {_int('streams')} AS streams,
  {day_sql('date')} AS chart_date
FROM {source}"""


# The fact-table rows: every chart_entries row, cleaned.
CLEANED_ENTRIES_SQL = cleaned_select("chart_entries")

# Feed rows cleaned the same way, one row per distinct feed_id.
CLEANED_FEED_SQL = cleaned_select(
    "(SELECT * FROM chart_feed QUALIFY row_number() OVER (PARTITION BY feed_id) = 1)",
    "feed_id, drop_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at",
)


def with_cleaned(body: str) -> str:
    """Prefix ``body`` with a ``cleaned`` CTE over chart_entries."""
    return f"WITH cleaned AS ({CLEANED_ENTRIES_SQL})\n{body}"
