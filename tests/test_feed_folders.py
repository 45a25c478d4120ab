"""The feed table may be one file or a folder of files; both give the same stream."""

import pytest
from support import normalize, spark_rows

from chartlake.queries import streams as Q

NAMES = [
    "feed_current_drops",
    "feed_stream_ingest",
    "final_chart_publication",
    "hourly_feed_volume",
    "new_number_one_alerts",
    "streaming_daily_region_streams",
    "streaming_regional_top_artists",
    "streaming_regional_top_songs",
]


@pytest.fixture(scope="module")
def feed_in_files(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed-in-files"))
    spark.read.parquet(f"{data_root}/sf0.001/chart_feed.parquet").repartition(3).write.parquet(f"{folder}/chart_feed.parquet")
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_feed_stored_as_a_folder(spark, data_root, feed_in_files, name):
    query = getattr(Q, name)
    want = normalize(spark_rows(query(spark, f"{data_root}/sf0.001")))
    assert want and normalize(spark_rows(query(spark, feed_in_files))) == want
