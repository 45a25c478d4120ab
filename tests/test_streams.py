import pytest
from pyspark.sql import functions as F
from support import assert_same_multiset

from chartlake.queries import streams as Q
from chartlake.streaming import feed as S

NAMES = [
    "feed_stream_ingest",
    "feed_current_drops",
    "streaming_regional_top_songs",
    "streaming_regional_top_artists",
    "new_number_one_alerts",
    "streaming_daily_region_streams",
    "hourly_feed_volume",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_stream_query_matches_sql(spark, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(getattr(Q, name)(spark, data_dir), getattr(Q, name.upper() + "_SQL"), data_dir)


def test_a_micro_batch_stores_one_file_per_day(spark, data_root, tmp_dir):
    S.use_disk_state(spark)
    stream = S.feed_stream(spark, f"{data_root}/sf0.01", "chart_feed.parquet")
    S.track_current_drops(stream, f"{tmp_dir}/rows", f"{tmp_dir}/checkpoint")
    stored = spark.read.parquet(f"{tmp_dir}/rows")
    files = stored.groupBy("batch_id", "chart_date").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert {row["files"] for row in files.collect()} == {1}
