"""Streams fed in several micro-batches, stopped part way and restarted from their checkpoint."""

import glob
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import assert_same_multiset

from chartlake.queries import streams as Q
from chartlake.streaming import feed as S


def _split_feed(data_dir, parts, newest_first=False):
    """Feed rows in order of arrival (or the reverse), cut into ``parts`` files (copies may land in later files)."""
    table = pq.read_table(f"{data_dir}/chart_feed.parquet")
    table = table.take(pc.sort_indices(table, [("received_at", "descending" if newest_first else "ascending"), ("feed_id", "ascending")]))
    step = -(-table.num_rows // parts)
    out = tempfile.mkdtemp(prefix="feed-parts-")
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/part-{i:03d}.parquet")
    return out


def _run_in_two_halves(spark, parts_dir, run):
    """Deliver the first half of the files, run; deliver the rest, run again with the same checkpoint."""
    files = sorted(os.listdir(parts_dir))
    landing = tempfile.mkdtemp(prefix="feed-landing-")
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f"{parts_dir}/{f}", landing)
    run(S.feed_stream(spark, landing, "*.parquet", max_files_per_trigger=1))
    for f in files[half:]:
        shutil.copy(f"{parts_dir}/{f}", landing)
    run(S.feed_stream(spark, landing, "*.parquet", max_files_per_trigger=1))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_current_drops_across_batches_and_restart(spark, data_root, tmp_dir, sf):
    data_dir = f"{data_root}/{sf}"
    parts = _split_feed(data_dir, 6)
    table, ckpt, alerts = f"{tmp_dir}/rows", f"{tmp_dir}/ckpt", f"{tmp_dir}/alerts"
    _run_in_two_halves(
        spark,
        parts,
        lambda stream: S.track_current_drops(
            stream, table, ckpt, derivations=[S.refresh_days(alerts, Q._alerts, lookback_days=1)]
        ),
    )
    assert_same_multiset(S.current_rows(spark, table), Q.FEED_CURRENT_DROPS_SQL, data_dir)
    assert_same_multiset(
        S.daily_results(spark, alerts).select("chart_date", "region", "url"), Q.NEW_NUMBER_ONE_ALERTS_SQL, data_dir
    )


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_ingest_exactly_once_across_restart(spark, data_root, tmp_dir, sf):
    data_dir = f"{data_root}/{sf}"
    parts = _split_feed(data_dir, 5)
    table, ckpt = f"{tmp_dir}/rows", f"{tmp_dir}/ckpt"
    _run_in_two_halves(spark, parts, lambda stream: S.ingest_feed(stream, table, ckpt))
    rows = spark.read.parquet(table).select(*Q.FEED_KEYS, *Q.FACT_FIELDS)
    assert_same_multiset(rows, Q.FEED_STREAM_INGEST_SQL, data_dir)


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_streams_across_batches_in_any_order(spark, data_root, tmp_dir, newest_first):
    data_dir = f"{data_root}/odd"
    parts = _split_feed(data_dir, 4, newest_first)
    table, ckpt, totals = f"{tmp_dir}/rows", f"{tmp_dir}/ckpt", f"{tmp_dir}/totals"
    _run_in_two_halves(
        spark,
        parts,
        lambda stream: S.track_current_drops(
            stream, table, ckpt, [S.refresh_days(totals, Q._daily_streams)], keep=S.arrived_within(7)
        ),
    )
    got = S.daily_results(spark, totals).select("chart_date", "region", "total_streams", "rows")
    assert_same_multiset(got, Q.STREAMING_DAILY_REGION_STREAMS_SQL, data_dir)


def test_batch_cut_off_while_writing_is_replayed(spark, data_root, tmp_dir, monkeypatch):
    """A micro-batch that stops after deleting its old output and before writing leaves nothing missing."""
    data_dir = f"{data_root}/odd"
    parts = _split_feed(data_dir, 4)
    table, ckpt, totals = f"{tmp_dir}/rows", f"{tmp_dir}/ckpt", f"{tmp_dir}/totals"
    write, stops = S._write_batch, []

    def stop_once(df, path, batch_id, *by):
        write(df, path, batch_id, *by)
        if batch_id == 1 and path not in stops:
            stops.append(path)
            shutil.rmtree(f"{path}/batch_id=1")
            raise RuntimeError("stopped while writing")

    def run(stream):
        for _ in range(3):
            try:
                S.track_current_drops(stream, table, ckpt, [S.refresh_days(totals, Q._daily_streams)], keep=S.arrived_within(7))
                return
            except Exception as e:
                assert "stopped while writing" in str(e)

    monkeypatch.setattr(S, "_write_batch", stop_once)
    _run_in_two_halves(spark, parts, run)
    assert len(stops) == 2
    got = S.daily_results(spark, totals).select("chart_date", "region", "total_streams", "rows")
    assert_same_multiset(got, Q.STREAMING_DAILY_REGION_STREAMS_SQL, data_dir)


def test_daily_result_reads_only_the_days_it_needs(spark, tmp_dir):
    """Files of an untouched day are overwritten with nonsense, so reading them would fail."""
    table, counts = f"{tmp_dir}/rows", f"{tmp_dir}/counts"

    def store(batch_id, *days):
        rows = [(i, 10 * batch_id + i, "DE", "top200", day) for i, day in enumerate(days)]
        frame = spark.createDataFrame(rows, "feed_id long, drop_id long, region string, chart string, day string")
        missing = [f for f in spark.createDataFrame([], S._OUT_SCHEMA).schema if f.name not in (*frame.columns, "chart_date")]
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in missing if f.name != "received_at"]
        received = F.timestamp_seconds(F.lit(batch_id)).alias("received_at")
        S._write_batch(frame.select("*", F.to_date("day").alias("chart_date"), received, *nulls).drop("day"), table, batch_id, "chart_date")

    store(0, "2021-01-01", "2021-01-02", "2021-01-03")
    for file in glob.glob(f"{table}/batch_id=0/chart_date=2021-01-01/*.parquet"):
        with open(file, "wb") as out:
            out.write(b"nonsense")
    store(1, "2021-01-03")
    days = spark.sql("select date'2021-01-03' chart_date")
    derive = S.refresh_days(counts, lambda rows: rows.groupBy("chart_date").agg(F.max("drop_id").alias("newest")), lookback_days=1)
    derive(spark, table, days, 1)
    assert [(str(r.chart_date), r.newest) for r in S.daily_results(spark, counts).collect()] == [("2021-01-03", 10)]


def test_hourly_volume_across_batches_and_restart(spark, data_root, tmp_dir):
    data_dir = f"{data_root}/odd"
    parts = _split_feed(data_dir, 5)
    table, ckpt = f"{tmp_dir}/hourly", f"{tmp_dir}/ckpt"
    _run_in_two_halves(spark, parts, lambda stream: S.hourly_volume_stream(stream, table, ckpt))
    got = S.hourly_volume(spark, table).select("window_start", "rows", "drops", "regions")
    assert_same_multiset(got, Q.HOURLY_FEED_VOLUME_SQL, data_dir)
