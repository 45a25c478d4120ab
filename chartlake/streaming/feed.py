"""Structured Streaming over the chart feed.

The feed arrives as files of delivered rows. These streams run over it:

``ingest_feed``
    Drops redelivered copies (``dropDuplicates`` on ``feed_id``, kept in the
    state store) and appends the cleaned rows to a table partitioned by
    chart day through the file sink, whose commit log and the checkpoint
    make each row land exactly once across restarts.

``track_current_drops``
    Keeps, per (chart day, region, chart), the current drop in state with
    ``applyInPandasWithState``: the latest ``received_at`` (ties: larger
    drop id) and the feed ids already emitted for it (at most one chart
    list). It emits the rows of a newer drop and new rows of the current
    drop, and nothing for older drops or copies. Daily results (alerts,
    totals) follow for the days a micro-batch touches.

``hourly_volume_stream``
    Counts rows, drops and regions per one-hour tumbling window of arrival
    time from de-duplicated micro-batches.

Every micro-batch writes only its own ``batch_id`` partition, and current drops
are split by chart day below it, so that a daily result reads no other days. Readers put
the partitions together: the current drop of each chart list, the latest result
of each day, the sum of all counts. A write cut off half way therefore damages
nothing written before, and the replayed batch replaces exactly its own part.

The streams run with ``trigger(availableNow=True)`` by default: they
process everything delivered so far in bounded micro-batches and stop; run
them on a schedule, or pass another trigger to keep them running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from chartlake.functions.cleaning import clean_chart_rows, day_start_utc
from chartlake.operators.feed import FEED_KEYS, TRIPLE, current_feed_rows
from chartlake.schema import FACT_FIELDS

CURRENT_COLUMNS = (*FEED_KEYS, *FACT_FIELDS)
_STATE_SCHEMA = "received_at timestamp, drop_id bigint, feed_ids array<bigint>"


def feed_stream(
    spark: SparkSession, feed_dir: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed files in ``feed_dir`` (matching ``file_pattern``) as a stream of raw rows.

    A stream takes a single file only by a glob, such as ``/data/feed[.]parquet``, which finds a folder as well.
    """
    schema = spark.read.option("pathGlobFilter", file_pattern).parquet(feed_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless the session chose a provider.

    The deduplication state holds every feed id seen, so it grows with the
    feed; RocksDB keeps it off the executors' heaps.
    """
    current = spark.conf.get(_STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def _clean(stream: DataFrame) -> DataFrame:
    return clean_chart_rows(stream, keep=FEED_KEYS)


def _run(writer, trigger: dict | None):
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def ingest_feed(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append each delivered row once, cleaned, to a Parquet table partitioned by chart_date.

    One task writes a day's rows, so a micro-batch adds one file to each day it touches.
    """
    deduped = stream.dropDuplicates(["feed_id"])
    writer = (
        _clean(deduped)
        .repartition("chart_date")
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("chart_date")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    _run(writer, trigger)


_OUT_SCHEMA = (
    "feed_id bigint, drop_id bigint, received_at timestamp, title string, rank bigint, date timestamp, "
    "artist string, url string, region string, chart string, trend string, streams bigint, "
    "chart_date date"
)


def _track(key, batches, state):
    rows = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        cur_at, cur_id, seen = state.get
        current = (pd.Timestamp(cur_at), int(cur_id))
        seen = set(seen or [])
    else:
        current, seen = None, set()
    order = rows.assign(_t=pd.to_datetime(rows["received_at"])).sort_values(["_t", "drop_id"])
    last = order.iloc[-1]
    newest = (pd.Timestamp(last["_t"]), int(last["drop_id"]))
    if current is None or newest > current:
        current, seen = newest, set()
    mine = rows[rows["drop_id"] == current[1]].drop_duplicates("feed_id")
    fresh = mine[~mine["feed_id"].isin(seen)]
    seen.update(int(x) for x in fresh["feed_id"])
    state.update((current[0].to_pydatetime(), current[1], sorted(seen)))
    if len(fresh):
        yield fresh


def current_drop_updates(stream: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per (chart_date, region, chart): rows that make or extend its current drop."""
    rows = _clean(stream)
    if keep is not None:
        rows = keep(rows)
    return rows.groupBy(*TRIPLE).applyInPandasWithState(
        _track, _OUT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def _write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Store a micro-batch's rows as its own partition (split further ``by`` columns), replacing what an earlier try left there."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(f"{path}/batch_id={batch_id}")


def _stored_updates(spark: SparkSession, table_path: str) -> DataFrame:
    """The updates of all micro-batches; filters on ``chart_date`` and ``batch_id`` choose folders."""
    return spark.read.schema(f"{_OUT_SCHEMA}, batch_id bigint").parquet(table_path)


def current_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of each chart list's current drop, from all micro-batches stored at ``table_path``."""
    return current_feed_rows(_stored_updates(spark, table_path))


Derivation = Callable[[SparkSession, str, DataFrame, int], None]


def track_current_drops(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    derivations: Sequence[Derivation] = (),
    keep: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> None:
    """Store updates of current drops at ``table_path``; read them with ``current_rows``.

    ``keep`` filters cleaned rows before the state (for example, drops that
    arrived too late to count). Each derivation is called after a micro-batch
    is stored, as ``derive(spark, table_path, touched_days, batch_id)``.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A day's rows come from many groups of the state; together they make one file.
        laid_out = batch.select(*CURRENT_COLUMNS).repartition("chart_date").sortWithinPartitions("chart_date", "region")
        _write_batch(laid_out, table_path, batch_id, "chart_date")
        days = _stored_updates(spark, table_path).where(F.col("batch_id") == batch_id).select("chart_date").distinct()
        for derive in derivations:
            derive(spark, table_path, days, batch_id)

    writer = current_drop_updates(stream, keep).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    _run(writer, trigger)


def refresh_days(target_path: str, compute: Callable[[DataFrame], DataFrame], lookback_days: int = 0) -> Derivation:
    """A derivation keeping a per-day result in step with the current rows; read it with ``daily_results``.

    ``compute`` maps current rows to result rows with a ``chart_date``
    column, reading at most ``lookback_days`` days back. Only the touched
    days (and the ``lookback_days`` days after each) are computed again, from
    the current rows of the days they need.
    """

    def spread(days: DataFrame, start: int, stop: int) -> DataFrame:
        near = F.sequence(F.date_add("chart_date", start), F.date_add("chart_date", stop))
        return days.select(F.explode(near).alias("chart_date")).distinct()

    def derive(spark: SparkSession, table_path: str, days: DataFrame, batch_id: int) -> None:
        affected = spread(days, 0, lookback_days)
        # Calendar days, so a short list; as a filter it keeps all other days' files closed.
        near = [row.chart_date for row in spread(affected, -lookback_days, 0).collect()]
        needed = _stored_updates(spark, table_path).where((F.col("batch_id") <= batch_id) & F.col("chart_date").isin(near))
        fresh = compute(current_feed_rows(needed)).join(affected, "chart_date", "left_semi")
        # A day without result rows is noted too, so that it replaces an earlier result.
        noted = affected.withColumn("is_note", F.lit(True))
        _write_batch(fresh.withColumn("is_note", F.lit(False)).unionByName(noted, allowMissingColumns=True), target_path, batch_id)

    return derive


def daily_results(spark: SparkSession, target_path: str) -> DataFrame:
    """Each day's latest result stored by ``refresh_days``."""
    stored = spark.read.parquet(target_path)
    latest = stored.where("is_note").groupBy("chart_date").agg(F.max("batch_id").alias("batch_id"))
    return stored.where(~F.col("is_note")).join(latest, ["chart_date", "batch_id"], "left_semi").drop("batch_id", "is_note")


def arrived_within(days_after_close: int) -> Callable[[DataFrame], DataFrame]:
    """Keep drops received before 00:00 UTC ``days_after_close + 1`` days after their chart day."""
    def keep(rows: DataFrame) -> DataFrame:
        limit: Column = day_start_utc(F.date_add(F.col("chart_date"), days_after_close + 1))
        return rows.where(F.col("received_at") < limit)

    return keep


def hourly_volume_stream(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Count rows, drops and regions per one-hour tumbling window of ``received_at``; read them with ``hourly_volume``.

    Copies are dropped by ``dropDuplicates`` on ``feed_id`` (state store).
    Each micro-batch is reduced to row counts per (window, drop, region).
    """
    deduped = stream.dropDuplicates(["feed_id"]).select(
        "feed_id", "drop_id", "region", F.window("received_at", "1 hour").start.alias("window_start")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "drop_id", "region").agg(F.count(F.lit(1)).alias("n"))
        _write_batch(counts, table_path, batch_id)

    writer = deduped.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    _run(writer, trigger)


def hourly_volume(spark: SparkSession, table_path: str) -> DataFrame:
    """Hourly totals of all micro-batches stored by ``hourly_volume_stream``."""
    return hourly_from_partials(spark.read.parquet(table_path))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly totals from per-batch (window, drop, region) row counts."""
    per_pair = partials.groupBy("window_start", "drop_id", "region").agg(F.sum("n").alias("_n"))
    per_region = per_pair.groupBy("window_start", "region").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_drops")
    )
    return per_region.groupBy("window_start").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_drops").cast("bigint").alias("drops"),
        F.count(F.lit(1)).alias("regions"),
    )
