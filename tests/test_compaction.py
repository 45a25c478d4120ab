"""Merging small files of the fact table: same rows, one file a day, and no loss when a run stops."""

import pytest
from pyspark.sql import functions as F
from support import normalize, spark_rows

from chartlake.functions.cleaning import clean_chart_rows
from chartlake.plans import compaction
from chartlake.plans.compaction import compact_days, day_summary
from chartlake.sinks.writers import day_partitioned_table, ensure_database, replace_day_partitions
from chartlake.sources.tables import read_entries

TABLE = "`compact`.`facts`"


@pytest.fixture()
def appended(spark, data_root):
    """The odd rows, with a NULL day and repeated rows, appended in six batches."""
    facts = clean_chart_rows(read_entries(spark, f"{data_root}/odd"))
    ensure_database(spark, "compact")
    batch = F.pmod(F.xxhash64("url", "rank"), F.lit(6))
    day_partitioned_table(facts.where(batch == 0), TABLE)
    for number in range(1, 6):
        facts.where(batch == number).write.insertInto(TABLE)
    return facts


def test_each_day_ends_in_one_file_with_the_same_rows(spark, appended):
    want = normalize(spark_rows(appended))
    assert len(compact_days(spark, TABLE)) == day_summary(spark, TABLE).count()
    assert normalize(spark_rows(spark.table(TABLE))) == want
    assert {r.files for r in day_summary(spark, TABLE).collect()} == {1}
    files = spark.table(TABLE).inputFiles()
    assert compact_days(spark, TABLE) == [] and sorted(spark.table(TABLE).inputFiles()) == sorted(files)
    # Later appends and replacements of days find the rows where they are now.
    one_day = appended.where("chart_date = (SELECT max(chart_date) FROM compact.facts)")
    one_day.write.insertInto(TABLE)
    assert len(compact_days(spark, TABLE)) == 1
    replace_day_partitions(one_day, TABLE)
    assert normalize(spark_rows(spark.table(TABLE))) == want


def test_large_days_keep_several_files_with_whole_regions(spark, appended):
    want = normalize(spark_rows(appended))
    for _ in range(4):  # files shrink as they are merged, so a day may take another run
        compact_days(spark, TABLE, target_bytes=60_000)
    assert compact_days(spark, TABLE, target_bytes=60_000) == [] and normalize(spark_rows(spark.table(TABLE))) == want
    files = F.count_distinct(F.col("_metadata.file_path")).alias("files")
    assert spark.table(TABLE).groupBy("chart_date").agg(files).where("files > 1").count() > 0
    assert spark.table(TABLE).groupBy("chart_date", "region").agg(files).where("files > 1").count() == 0


@pytest.mark.parametrize("switched", [0, 3])
def test_a_stopped_run_loses_and_doubles_no_row(spark, appended, monkeypatch, switched):
    want = normalize(spark_rows(appended))
    sql, seen = type(spark).sql, []

    def stop(session, text, *args, **kwargs):
        if "SET LOCATION" in text:
            if len(seen) == switched:
                raise KeyboardInterrupt
            seen.append(text)
        return sql(session, text, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(type(spark), "sql", stop)
        compact_days(spark, TABLE)
    spark.catalog.refreshTable(TABLE)
    assert normalize(spark_rows(spark.table(TABLE))) == want
    compact_days(spark, TABLE)
    assert normalize(spark_rows(spark.table(TABLE))) == want and {r.files for r in day_summary(spark, TABLE).collect()} == {1}


def test_a_table_changed_meanwhile_is_left_alone(spark, appended, monkeypatch):
    found = [(r.chart_date, r.files, r.bytes, r["rows"] + 1) for r in compaction.day_files(spark, TABLE).collect()]
    stale = spark.createDataFrame(found, "chart_date date, files long, bytes long, rows long")
    monkeypatch.setattr(compaction, "day_files", lambda *args: stale)
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact_days(spark, TABLE)
    assert spark.table(TABLE).count() == appended.count()


def test_new_days_are_registered_in_one_statement(spark, monkeypatch):
    ensure_database(spark, "compact")
    days = spark.range(5).selectExpr("id AS streams", "'r' AS region", "date_add(DATE'2021-01-01', CAST(id AS int)) AS chart_date")
    day_partitioned_table(days.where("streams = 0"), "`compact`.`growing`")
    said, run = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **b: said.append(text) or run(self, text, *a, **b))
    replace_day_partitions(days, "`compact`.`growing`")
    assert sum(text.startswith("ALTER TABLE") for text in said) == 2  # the day it had, and the four new ones
    assert normalize(spark_rows(spark.table("`compact`.`growing`"))) == normalize(spark_rows(days))
