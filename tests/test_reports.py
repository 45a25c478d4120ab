import pytest
from support import assert_same_multiset

from chartlake.queries import reports as Q

CASES = [
    (Q.global_top_songs, Q.GLOBAL_TOP_SONGS_SQL),
    (Q.global_top_artists, Q.GLOBAL_TOP_ARTISTS_SQL),
    (Q.regional_top_songs, Q.REGIONAL_TOP_SONGS_SQL),
    (Q.regional_top_artists, Q.REGIONAL_TOP_ARTISTS_SQL),
    (Q.song_totals_all_regions, Q.SONG_TOTALS_ALL_REGIONS_SQL),
    (Q.artist_totals_all_regions, Q.ARTIST_TOTALS_ALL_REGIONS_SQL),
    (Q.top_songs_per_region, Q.TOP_SONGS_PER_REGION_SQL),
    (Q.top_artists_per_region, Q.TOP_ARTISTS_PER_REGION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(query(spark, data_dir), sql, data_dir)


def test_reports_are_sorted_by_count(spark, data_root):
    rows = Q.regional_top_songs(spark, f"{data_root}/sf0.01").collect()
    counts = [r.top_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_top_k_matches_single_window_on_skewed_groups(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from chartlake.operators.topk import top_k_per_group

    rnd = random.Random(3)
    # Made-up scores: one group with most items and many tied values.
    rows = [("hot", f"i{i}", rnd.randint(0, 40)) for i in range(3000)]
    rows += [("cold", f"j{i}", rnd.randint(0, 5)) for i in range(7)] + [(None, "n1", 1), (None, "n2", 1)]
    df = spark.createDataFrame(rows, "g string, item string, v int")
    got = top_k_per_group(df, ["g"], "v", 10, item=["item"], spread=16)
    want = df.withColumn("position", F.rank().over(Window.partitionBy("g").orderBy(F.desc("v"))).cast("bigint")).where(
        "position <= 10"
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_reports_are_saved_and_replaced(spark, data_root):
    first = Q.global_top_artists(spark, f"{data_root}/sf0.01").count()
    Q.global_top_artists(spark, f"{data_root}/sf0.001")
    small = spark.table(f"{Q.DATABASE}.global_top_artists").count()
    assert small == Q.global_top_artists(spark, f"{data_root}/sf0.001").count()
    assert spark.table(f"{Q.DATABASE}.global_top_artists").count() != first or small == first
