"""Rules that must hold at the edges: exact text rules, whole replacement, damaged archives, long chains."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from chartlake.functions.cleaning import parse_day_text, parse_int_text
from chartlake.operators.graph import connected_components
from chartlake.plans.jobs import RejectedInputError, ingest_job, load_job
from chartlake.schema import CHART_FIELDS
from chartlake.sinks.writers import day_partitioned_table, ensure_database


def test_integer_text_ends_with_its_last_digit(spark):
    df = spark.createDataFrame([("12\n",), ("12.0\n",), ("12",), ("12.0",)], "v string")
    assert [r[0] for r in df.select(parse_int_text("v")).collect()] == [None, None, 12, 12]


def test_days_have_four_digit_years_from_one(spark):
    values = ["+10000-01-01", "-0001-01-01", "0000-01-01", "2021-01-05\n", "0001-01-01"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(parse_day_text("v").cast("string")).collect()] == [None] * 4 + ["0001-01-01"]


def test_rebuilt_table_keeps_no_old_day(spark):
    ensure_database(spark, "strict")
    rows = spark.range(4).select("id", F.lit("x").alias("region"), F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("chart_date"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        day_partitioned_table(rows, "strict.days")
        day_partitioned_table(rows.where("id % 2 = 0"), "strict.days")
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert spark.table("strict.days").count() == 2


def _zip(text: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("charts.csv", text)
    return out.getvalue()


def test_export_formats_are_parameters(spark, tmp_dir):
    """Two exports made up for the test, with days as dd/MM/yyyy and '-' for missing values."""
    def export(name, *rows):
        with open(f"{tmp_dir}/in/{name}", "wb") as f:
            f.write(_zip("\n".join([",".join(CHART_FIELDS), *rows]) + "\n"))

    os.mkdir(f"{tmp_dir}/in")
    options = {"date_format": "dd/MM/yyyy", "tokens": ("", "-"), "number_rows": True}
    export("a.zip", "NA,1,31/12/2021,a,u,r,c,x,-", "None,-,-,a,u,r,c,x,7")
    export("b.zip", "t,2,01/01/2022,-,u,r,c,x,8")
    rows = ingest_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged", **options).orderBy("row_number").collect()
    assert [(r.row_number, r.title, r.rank, r.date and r.date.day, r.artist, r.streams) for r in rows] == [
        (0, "NA", 1, 31, "a", None), (1, "None", None, None, "a", 7), (2, "t", 2, 1, None, 8)
    ]
    facts = load_job(spark, f"{tmp_dir}/staged/*.csv", "formats", tokens=("",))
    assert sorted(r.title for r in facts.collect()) == ["NA", "None", "t"]
    export("c.zip", "t,1,2021-01-31,a,u,r,c,x,1")
    with pytest.raises(RejectedInputError):
        ingest_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged", **options)
    assert load_job(spark, f"{tmp_dir}/staged/*.csv", "formats", tokens=("",)).count() == 3


def test_time_of_day_fails_the_load(spark, tmp_dir):
    for name, time in (("midnight", "00:00:00"), ("noon", "12:00:00")):
        spark.createDataFrame([("t", "1", f"2021-01-01 {time}", *"aurcx", "5")], list(CHART_FIELDS)).write.option("header", True).csv(f"{tmp_dir}/{name}")
    assert load_job(spark, f"{tmp_dir}/midnight/*.csv", "times").first().date.day == 1
    with pytest.raises(Exception, match="not a valid day"):
        load_job(spark, f"{tmp_dir}/noon/*.csv", "times")


@pytest.mark.parametrize("length", [2, 40, 1500])
def test_components_run_to_the_end_of_a_chain(spark, length):
    edges = spark.range(length - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(edges.union(edges.select(F.col("src") + 10_000, F.col("dst") + 10_000)))
    assert {(r.label, r["count"]) for r in labels.groupBy("label").count().collect()} == {(0, length), (10_000, length)}
