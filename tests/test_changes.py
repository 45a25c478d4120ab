"""The log of a refresh, undoing it, and the printed chart."""

import datetime as dt

import pytest
from support import assert_same_multiset, normalize, spark_rows

from chartlake.operators.changes import _differing_parts, change_log, undo_changes
from chartlake.operators.sheet import chart_sheet
from chartlake.queries import feed as Q
from chartlake.sources.tables import chart_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["refresh_change_log", "chart_sheet_build"])
def test_query_matches_sql(spark, data_root, name, sf):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(getattr(Q, name)(spark, data_dir), getattr(Q, f"{name.upper()}_SQL"), data_dir)


def test_a_refresh_can_be_undone(spark, data_root):
    data_dir = f"{data_root}/odd"
    old = chart_rows(spark, data_dir).select(*Q.CHANGE_FIELDS)
    log = Q.refresh_change_log(spark, data_dir)
    new = spark.table(f"{Q.DATABASE}.fact_chart_entries")
    assert normalize(spark_rows(undo_changes(new, log, Q.CHANGE_FIELDS))) == normalize(spark_rows(old))
    assert change_log(new, new, Q.CHANGE_FIELDS).isEmpty()


def test_days_that_stay_are_left_out_of_the_shuffle(spark):
    fields = ("day", "title", "artist")
    old = spark.createDataFrame([("1", "a", None), ("2", "a", "b"), ("2", "a", "b"), (None, "a", "b"), ("3", "c", "c")], "day string, title string, artist string")
    new = spark.createDataFrame([("1", None, "a"), ("2", "a", "b"), ("2", "a", "b"), (None, "a", "c"), ("4", "c", "c")], old.schema)
    assert normalize(spark_rows(change_log(old, new, fields, part="day"))) == normalize(spark_rows(change_log(old, new, fields)))
    kept = [df.select("day").distinct().collect() for df in _differing_parts(old, new, fields, "day")]
    assert [{row.day for row in rows} for rows in kept] == [{"1", None, "3"}, {"1", None, "4"}]


def test_the_sheet_needs_one_shuffle(spark):
    facts = spark.createDataFrame([], "chart_date date, rank long, title string, region string, chart string, url string, artist string")
    plan = chart_sheet(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_sheet_of_a_track_that_leaves_and_returns(spark):
    day = dt.date(2021, 1, 1)
    rows = [(day + dt.timedelta(n), rank, title) for n, rank, title in [(0, 5, "b"), (0, 5, "a"), (0, 9, "A"), (1, 3, None), (1, 3, None), (4, 8, "a")]]
    facts = spark.createDataFrame([(*row, "r", "top200", "u", "x") for row in rows], "chart_date date, rank long, title string, region string, chart string, url string, artist string")
    got = [(r["rank"], r.title, r.previous_rank, r.peak_rank, r.days_on_chart, r.status) for r in chart_sheet(facts).orderBy("chart_date").collect()]
    assert got == [(5, "a", None, 5, 1, "NEW"), (3, None, 5, 3, 2, "STAYED"), (8, "a", None, 3, 3, "RETURN")]
