"""Counts of any period from blocks of days, and single tracks found without opening every file."""

import datetime as dt
import random
from collections import Counter

import pytest
from support import assert_same_multiset, normalize, spark_rows

from chartlake.operators.periods import LEVELS, block_counts, period_counts
from chartlake.plans import lookup
from chartlake.plans.lookup import track_history, update_track_record
from chartlake.queries import history
from chartlake.sinks.writers import day_partitioned_table, ensure_database, replace_day_partitions


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(history, "period_leaders")])
def test_query_matches_sql(spark, data_root, module, name, sf):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(getattr(module, name)(spark, data_dir), getattr(module, f"{name.upper()}_SQL"), data_dir)


def test_periods_of_any_length_add_up(spark):
    """Days from before 1970 on, and periods longer than the longest block."""
    draw, start = random.Random(3), dt.date(1969, 11, 1)
    days = [start + dt.timedelta(draw.choice([draw.randrange(90), draw.randrange(3 * 2**LEVELS)])) for _ in range(300)] + [None]
    blocks = block_counts(spark.createDataFrame([(day, "x") for day in days], "chart_date date, artist string"), ["artist"])
    asked = [(start + dt.timedelta(draw.randrange(120)), draw.choice([1, 2, 3, 7, 30, 91])) for _ in range(60)] + [(dt.date(2010, 1, 1), 14_700), (dt.date(1950, 1, 1), 7)]
    want = {(last, n): sum(1 for day in days if day and last - dt.timedelta(n) < day <= last) for last, n in asked}
    got = period_counts(blocks, spark.createDataFrame(asked, "last_day date, days int"), ["artist"]).collect()
    assert {(r.last_day, r.days): r.top_count for r in got} == {period: n for period, n in want.items() if n}


def test_files_without_the_track_are_not_opened(spark, monkeypatch):
    ensure_database(spark, "lookup")
    days = [dt.date(2021, 1, 1) + dt.timedelta(n) for n in range(6)]
    rows = spark.createDataFrame([(f"u/{n % 3}", "r", day) for n, day in enumerate(days)] + [(None, "r", days[0])], "url string, region string, chart_date date")
    day_partitioned_table(rows, "lookup.facts")
    assert update_track_record(spark, "lookup.facts", "lookup.track_files") == 6
    asked = spark.createDataFrame([("u/1",), ("u/1",), ("u/none",), (None,)], "url string")
    for path in spark.table("lookup.facts").inputFiles():
        if "2021-01-02" not in path and "2021-01-05" not in path:  # made unreadable for the test
            with open(path.removeprefix("file://"), "r+b") as file:
                file.write(b"damaged!")
                file.truncate(8)
    monkeypatch.setattr(lookup, "update_track_record", lambda *args: 0)  # it would list the damaged files by their footers
    found = track_history(spark, "lookup.facts", "lookup.track_files", asked).collect()
    assert Counter(r.chart_date for r in found) == {days[1]: 1, days[4]: 1}


def test_the_record_follows_replaced_days(spark):
    ensure_database(spark, "followed")
    day = dt.date(2021, 1, 1)
    rows = [("u/1", "r", day), ("u/2", "r", day + dt.timedelta(1))]
    day_partitioned_table(spark.createDataFrame(rows, "url string, region string, chart_date date"), "followed.facts")
    asked = spark.createDataFrame([("u/2",)], "url string")
    assert normalize(spark_rows(track_history(spark, "followed.facts", "followed.track_files", asked))) == normalize(rows[1:])
    new = [("u/2", "s", day)]
    replace_day_partitions(spark.createDataFrame(new, "url string, region string, chart_date date"), "followed.facts")
    assert normalize(spark_rows(track_history(spark, "followed.facts", "followed.track_files", asked))) == normalize(rows[1:] + new)
    assert spark.table("followed.track_files").count() == 2
