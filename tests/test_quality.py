import pytest
from support import assert_same_multiset

from chartlake.queries import quality as Q

NAMES = [
    "raw_value_profile",
    "duplicate_row_report",
    "chart_integrity_check",
    "region_spelling_variants",
    "trend_consistency_check",
    "rank_streams_inversions",
    "song_url_variants",
    "masked_token_titles",
    "chart_day_gaps",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_quality_query_matches_sql(spark, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    df = getattr(Q, name)(spark, data_dir)
    assert_same_multiset(df, getattr(Q, name.upper() + "_SQL"), data_dir)


def test_repeat_rows_expands_counts_across_chunks(spark):
    from chartlake.operators.quality import repeat_rows

    df = spark.createDataFrame([("a", 3), ("b", 250_001), ("c", 1)], "k string, n bigint")
    got = {r.k: r["count"] for r in repeat_rows(df, "n").groupBy("k").count().collect()}
    assert got == {"a": 3, "b": 250_001, "c": 1}
