"""Publishing each chart of the feed once and for good when it closes.

A chart list collects its drops in the stream's state. A timer on arrival time
closes it a fixed number of days after its chart day; it then gives the rows of the drop
received last, and leaves the state. So the state holds open charts only,
however long the feed runs.

The newest arrival read so far is the clock. Rows of one micro-batch may come in any order;
a later micro-batch must not bring drops from before a closing that has already passed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chartlake.functions.cleaning import clean_chart_rows, day_start_utc
from chartlake.operators.feed import FEED_KEYS, TRIPLE
from chartlake.streaming.feed import _run

#: Days from the start of a chart's day to its closing.
CLOSES_AFTER = 8
PUBLISHED_SCHEMA = (
    "feed_id bigint, drop_id bigint, closed_at timestamp, chart_date date, region string, chart string, "
    "rank bigint, title string, artist string, url string, trend string, streams bigint"
)
_COLUMNS = [field.split()[0] for field in PUBLISHED_SCHEMA.split(", ")]
# The file sink cannot take rows as they come from Python; putting the columns in order turns them into plain rows.
_FROM_PYTHON = sorted(PUBLISHED_SCHEMA.split(", "))


def _closing(days: int) -> Column:
    return day_start_utc(F.date_add("chart_date", days))


def _packed(rows: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _collect(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the rows of an open chart; when its time has come, hand out its last drop and forget it."""
    held = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    if state.hasTimedOut:
        rows = held[0]
        last = rows.sort_values(["received_at", "drop_id"])["drop_id"].iloc[-1]
        state.remove()
        yield rows.loc[rows["drop_id"] == last, sorted(_COLUMNS)]
        return
    rows = pd.concat([*held, *batches], ignore_index=True).drop_duplicates("feed_id")
    state.update((_packed(rows),))
    closes = int(rows["closed_at"].iloc[0].timestamp() * 1000)
    state.setTimeoutTimestamp(max(closes - 1, state.getCurrentWatermarkMs() + 1))


def _with_closing(stream: DataFrame, days: int) -> DataFrame:
    rows = clean_chart_rows(stream, keep=FEED_KEYS).withWatermark("received_at", "0 seconds")
    return rows.withColumn("closed_at", _closing(days))


def publish_closed_charts(stream: DataFrame, published: str, checkpoint: str, days: int = CLOSES_AFTER, trigger: dict | None = None) -> StreamingQuery:
    """Append the final rows of every chart that has closed to the Parquet table at ``published``, each once.

    Of the drops received before the closing, the last one counts (ties: the larger id),
    with one row per ``feed_id``. A chart without such a drop is never published.
    Restarts go on from the checkpoint. Returns the finished query, whose progress tells how many charts are open.
    """
    in_time = _with_closing(stream, days).where(F.col("received_at") < F.col("closed_at"))
    final = in_time.groupBy(*TRIPLE).applyInPandasWithState(
        _collect, ", ".join(_FROM_PYTHON), "rows binary", "append", GroupStateTimeout.EventTimeTimeout
    ).select(*_COLUMNS).repartition("chart_date")  # one file for each day that closes
    writer = final.writeStream.format("parquet").outputMode("append").partitionBy("chart_date")
    return _run(writer.option("checkpointLocation", checkpoint).option("path", published), trigger)


def set_late_drops_aside(stream: DataFrame, late: str, checkpoint: str, days: int = CLOSES_AFTER, trigger: dict | None = None) -> None:
    """Append all rows received after their chart had closed to the Parquet table at ``late``, as delivered."""
    rows = clean_chart_rows(stream, keep=FEED_KEYS).withColumn("closed_at", _closing(days))
    rows = rows.where(F.coalesce(F.col("received_at") >= F.col("closed_at"), F.lit(True)))
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("chart_date")
    _run(writer.option("checkpointLocation", checkpoint).option("path", late), trigger)
