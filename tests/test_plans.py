"""Physical-plan properties: pushed filters, pruned columns, no Python in relational queries."""

import pytest

from chartlake.operators import reports as R
from chartlake.operators.history import rank_change_distribution as rank_changes
from chartlake.operators.quality import trend_consistency_check as check_trends
from chartlake.plans.jobs import _gathered_by_day
from chartlake.queries import history, quality, reports, stats
from chartlake.sources.tables import chart_rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query,pushed",
    [
        (lambda s, d: R.global_top_songs(chart_rows(s, d, ["top200"], ["Global"])), ["EqualTo(chart,top200)", "EqualTo(region,Global)"]),
        (lambda s, d: R.global_top_artists(chart_rows(s, d, ["top200"], ["Global"])), ["EqualTo(chart,top200)", "EqualTo(region,Global)"]),
        (lambda s, d: R.regional_top_songs(chart_rows(s, d, ["top200"])), ["EqualTo(chart,top200)"]),
        (lambda s, d: R.regional_top_artists(chart_rows(s, d, ["top200"])), ["EqualTo(chart,top200)"]),
        (history.weekly_top_tracks, ["EqualTo(chart,top200)"]),
        (history.chart_turnover, ["In(chart, [top200,viral50])"]),
    ],
    ids=lambda v: getattr(v, "__name__", "filters"),
)
def test_chart_filters_reach_the_scan(spark, data_root, query, pushed):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for p in pushed:
        assert p in plan


def test_reports_read_only_the_columns_they_use(spark, data_root):
    plan = _plan(R.global_top_artists(chart_rows(spark, f"{data_root}/sf0.001", ["top200"], ["Global"])))
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "artist" in schema and "streams" not in schema and "title" not in schema and "trend" not in schema


@pytest.mark.parametrize(
    "query",
    [
        reports.top_songs_per_region,
        reports.song_totals_all_regions,
        history.track_chart_summary,
        history.global_regional_overlap,
        quality.trend_consistency_check,
        quality.raw_value_profile,
        stats.approx_distinct_tracks,
        stats.stream_anomalies,
    ],
    ids=lambda f: f.__name__,
)
def test_relational_queries_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


ROWS = "chart_date date, region string, chart string, url string, rank bigint, trend string"


def test_trend_check_shuffles_once_and_holds_no_groups(spark):
    plan = _plan(check_trends(spark.createDataFrame([], ROWS)))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_rank_changes_shuffle_rows_once_and_hold_no_groups_of_days(spark):
    plan = _plan(rank_changes(spark.createDataFrame([], ROWS)))
    # The second shuffle and the two steps of counting are for the moves.
    assert plan.count("Exchange") == 2 and plan.count("Aggregate") == 2


def test_rows_of_a_track_are_shuffled_side_by_side_when_loading(spark):
    loaded = _gathered_by_day(spark.createDataFrame([], "date string, url string")).sortWithinPartitions("date")
    assert _plan(loaded).count("Sort [") == 2
