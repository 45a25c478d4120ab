import pytest
from support import assert_same_multiset

from chartlake.queries import feed as Q

NAMES = ["late_drop_report", "delivery_latency_stats", "restatement_changes", "feed_upsert_job", "drop_completeness", "chart_position_versions"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_feed_query_matches_sql(spark, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(getattr(Q, name)(spark, data_dir), getattr(Q, name.upper() + "_SQL"), data_dir)


def test_upsert_twice_changes_nothing(spark, data_root):
    from chartlake.plans import jobs
    from chartlake.sources.tables import read_feed

    data_dir = f"{data_root}/odd"
    first = sorted(map(tuple, Q.feed_upsert_job(spark, data_dir).collect()), key=repr)
    again = sorted(map(tuple, jobs.feed_upsert_job(spark, read_feed(spark, data_dir), Q.DATABASE).collect()), key=repr)
    assert first == again


def test_latency_ranks_on_skewed_region(spark):
    from chartlake.operators.feed import delivery_latency_stats

    # Made-up drops: one region delivers most of them, drop i of a region i hours after its day ended.
    sizes = {"hot": 5000, "cold": 7}
    rows = spark.range(5000).selectExpr("id", "explode(array('hot', 'cold')) AS region").where("region = 'hot' OR id < 7")
    clean = rows.selectExpr(
        "xxhash64(id, region) AS drop_id", "DATE'2021-01-01' AS chart_date", "region", "'top200' AS chart",
        "timestamp_seconds(unix_date(DATE'2021-01-02') * 86400L + id * 3600) AS received_at",
    )
    got = {r.region: tuple(r)[1:] for r in delivery_latency_stats(clean).collect()}
    assert got == {"hot": (sizes["hot"], 2499.0, 4749.0, 4999.0), "cold": (sizes["cold"], 3.0, 6.0, 6.0)}
