"""Identities between the reports, and the parsing rules checked on generated text."""

import datetime as dt
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.functions.cleaning import parse_day_text, parse_int_text
from chartlake.operators import filters as FL
from chartlake.operators import reports as R
from chartlake.sources.tables import chart_rows


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return chart_rows(spark, f"{data_root}/odd").cache()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_reports_follow_from_the_finest_one(rows):
    per_track = R.regional_top_songs(rows, ordered=False)
    global_songs = per_track.where(F.col("region") == "Global").select("top_count", "song")
    per_artist = R.all_region_totals(per_track.withColumnRenamed("region", "r"), ["artist", "r"]).select(
        "top_count", "artist", F.col("r").alias("region")
    )
    global_artists = per_artist.where(F.col("region") == "Global").select("top_count", "artist")
    assert _bag(global_songs) == _bag(R.global_top_songs(rows, ordered=False))
    assert _bag(per_artist) == _bag(R.regional_top_artists(rows, ordered=False))
    assert _bag(global_artists) == _bag(R.global_top_artists(rows, ordered=False))


def test_counts_add_up_to_the_filtered_rows(rows):
    number_ones = FL.filter_number_ones(rows).count()
    global_ones = FL.filter_global_number_ones(rows).count()
    total = lambda df: df.agg(F.sum("top_count")).first()[0] or 0
    assert total(R.global_top_songs(rows)) == global_ones == total(R.global_top_artists(rows))
    assert total(R.regional_top_songs(rows)) == number_ones == total(R.regional_top_artists(rows))


def _int_rule(text):
    m = re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text)
    if not m:
        return None
    v = int(text.split(".")[0])
    return v if -(2**63) <= v < 2**63 else None


def _day_rule(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


int_texts = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=-(10**6), max_value=10**6).map(lambda v: f"{v}.0"),
    st.from_regex(r"[+-]?0*[0-9]{1,3}(\.0{0,2}|\.5)?", fullmatch=True),
    st.text(alphabet=" 0123456789.+-eE,x", max_size=8),
)
day_texts = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.from_regex(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( 00:00:00)?", fullmatch=True),
    st.text(alphabet="0123456789-/ T:", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(int_texts, min_size=1, max_size=40))
def test_integer_text_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int_text("v")).collect()]
    assert got == [_int_rule(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(values=st.lists(day_texts, min_size=1, max_size=40))
def test_day_text_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_day_text("v")).collect()]
    assert got == [_day_rule(v) for v in values]
