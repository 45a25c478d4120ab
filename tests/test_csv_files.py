"""Reading CSV files in parallel, staging them all at once, and loading them through one table."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from chartlake.functions.cleaning import strict_casts
from chartlake.plans.jobs import ingest_job, load_job
from chartlake.schema import CHART_FIELDS

HEADER = ",".join(CHART_FIELDS)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def write_rows(path, header, rows, end="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


def mixed_headers(folder):
    write(f"{folder}/a.csv", f"{HEADER}\nAlpha,1,2021-01-01,Ana,u/1,Global,top200,new,5\n")
    write(f"{folder}/b.csv", f",{HEADER}\n0,Beta,2,2021-01-02,Bo,u/2,Global,top200,new,6\n")
    write(f"{folder}/c.csv", "streams,extra,trend,chart,region,url,artist,date,rank,title\n7,e,up,top200,Brazil,u/3,\"C\n,y\",2021-01-02,3,Gamma\n")


def test_strict_casts_round_half_away_from_zero(spark):
    numbers = spark.sql("SELECT DATE'2021-01-02' AS date, streams FROM VALUES (2.5D), (-2.5D), (2.4D), (NULL) AS t(streams)")
    assert [r.streams for r in strict_casts(numbers).collect()] == [3, -3, 2, None]
    exact = spark.sql("SELECT TIMESTAMP'2021-01-02 13:00:00' AS date, streams FROM VALUES (1234567890123456.50), (-0.50), (7.49) AS t(streams)")
    rows = strict_casts(exact).collect()
    assert [r.streams for r in rows] == [1234567890123457, -1, 7]
    assert {(r.date.day, r.date.hour) for r in rows} == {(2, 0)}


def test_strict_casts_read_only_exact_text(spark):
    text = spark.createDataFrame([("2021-01-02", "9007199254740993"), (None, "1100.0"), ("2021-01-02", None)], "date string, streams string")
    out = strict_casts(text)
    assert dict(out.dtypes) == {"date": "timestamp", "streams": "bigint"}
    assert [(r.date and r.date.day, r.streams) for r in out.collect()] == [(2, 9007199254740993), (None, 1100), (2, None)]
    for day, streams in [("2021-01-02", "2.5"), ("2021-01-02", "many"), ("2021-02-30", "1")]:
        with pytest.raises(Exception, match="not a"):
            strict_casts(spark.range(1).select(F.lit(day).alias("date"), F.lit(streams).alias("streams"))).collect()
