"""Charts published once when they close: across restarts, with late drops set aside and closed charts forgotten."""

import pytest
from pyspark.sql import functions as F
from support import assert_same_multiset, normalize, spark_rows

from chartlake.queries import streams
from chartlake.streaming import publication
from chartlake.streaming.feed import feed_stream, use_disk_state


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_charts_match_sql(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(streams.final_chart_publication(spark, data_dir), streams.FINAL_CHART_PUBLICATION_SQL, data_dir)


def test_restarts_publish_each_chart_once_and_forget_it(spark, data_root, tmp_dir):
    feed = spark.read.parquet(f"{data_root}/sf0.01/chart_feed.parquet").where("chart = 'viral50'")
    spans = feed.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    cuts = [spans["first"] + (spans["last"] - spans["first"]) * part / 3 for part in (1, 2)]
    parts = [feed.where(F.col("received_at") < cuts[0]), feed.where(F.col("received_at").between(*cuts)), feed.where(F.col("received_at") > cuts[1])]
    use_disk_state(spark)
    published, before = f"{tmp_dir}/published", None
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/feed")
        query = publication.publish_closed_charts(feed_stream(spark, f"{tmp_dir}/feed"), published, f"{tmp_dir}/checkpoint")
        rows = normalize(spark_rows(spark.read.schema(publication.PUBLISHED_SCHEMA).parquet(published)))
        assert before is None or not before - rows  # what is published never changes
        before = rows
    publication.publish_closed_charts(feed_stream(spark, f"{tmp_dir}/feed"), f"{tmp_dir}/at-once", f"{tmp_dir}/at-once-checkpoint")
    assert before == normalize(spark_rows(spark.read.schema(publication.PUBLISHED_SCHEMA).parquet(f"{tmp_dir}/at-once")))
    closing = F.to_timestamp(F.date_add(F.to_date("date"), 8))
    still_open = feed.where((F.col("received_at") < closing) & (closing > F.lit(spans["last"]))).select("date", "region", "chart").distinct().count()
    progress = [p for p in query.recentProgress if p["stateOperators"]]
    assert progress[-1]["stateOperators"][0]["numRowsTotal"] == still_open
    publication.set_late_drops_aside(feed_stream(spark, f"{tmp_dir}/feed"), f"{tmp_dir}/late", f"{tmp_dir}/late-checkpoint")
    assert spark.read.parquet(f"{tmp_dir}/late").count() == feed.where(F.col("received_at") >= closing).count() > 0


def test_closed_charts_of_a_day_make_one_file(spark, data_root, tmp_dir):
    use_disk_state(spark)
    stream = feed_stream(spark, f"{data_root}/sf0.01", "chart_feed.parquet")
    publication.publish_closed_charts(stream, f"{tmp_dir}/published", f"{tmp_dir}/checkpoint")
    published = spark.read.parquet(f"{tmp_dir}/published")
    files = published.groupBy("chart_date").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert {row["files"] for row in files.collect()} == {1}
