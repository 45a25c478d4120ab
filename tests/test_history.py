import pytest
from support import assert_same_multiset

from chartlake.queries import history as Q

NAMES = [
    "daily_number_ones",
    "number_one_streaks",
    "longest_number_one_runs",
    "track_chart_summary",
    "artist_stream_totals",
    "monthly_region_streams",
    "global_regional_overlap",
    "cross_region_number_ones",
    "chart_turnover",
    "artist_daily_share",
    "weekly_top_tracks",
    "year_end_chart",
    "chart_points_ranking",
    "rank_change_distribution",
    "rank_band_stream_share",
    "artist_regional_reach",
    "debut_survival",
    "viral_crossover",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_history_query_matches_sql(spark, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    df = getattr(Q, name)(spark, data_dir)
    assert_same_multiset(df, getattr(Q, name.upper() + "_SQL"), data_dir)
