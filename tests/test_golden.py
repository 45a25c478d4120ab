"""End-to-end and edge-case tests of the jobs on small made-up inputs."""

import glob
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlake.functions.cleaning import clean_chart_rows
from chartlake.operators import reports as R
from chartlake.plans.jobs import RejectedInputError, ingest_job, read_staged
from chartlake.plans.refresh import full_refresh
from chartlake.sinks.writers import chunked_csv_sink

# Made-up chart rows covering the tricky cases: one song under two urls, a
# float-looking stream count, a count above 2^31, commas and doubled quotes,
# a title that is a missing-value token, an empty artist, rows to filter out,
# an exact duplicate, non-ASCII text, 'global' spelled in lower case, and
# missing region, date and chart.
GOLDEN_CSV = '''title,rank,date,artist,url,region,chart,trend,streams
Alpha,1,2021-01-01,Ana,u/1,Global,top200,new,1000
Alpha,1,2021-01-02,Ana,u/1,Global,top200,same,1100.0
Alpha,1,2021-01-03,Ana,u/2,Global,top200,new,900
"Beta, ""Live""",1,2021-01-04,"Ana, Bo",u/3,Global,top200,up,3000000000
NA,1,2021-01-05,Bo,u/4,Global,top200,new,700
Gamma,1,2021-01-06,,u/5,Global,top200,new,
"Beta, ""Live""",2,2021-01-03,"Ana, Bo",u/3,Global,top200,new,800
Alpha,1,2021-01-01,Ana,u/1,Global,other50,new,
Alpha,1,2021-01-01,Ana,u/1,Brazil,top200,new,300
Canção,1,2021-01-02,Bo,u/6,Brazil,top200,new,400
Canção,1,2021-01-02,Bo,u/6,Brazil,top200,new,400
Alpha,1,2021-01-01,Ana,u/1,global,top200,new,10
Alpha,1,2021-01-01,Ana,u/1,,top200,new,20
Alpha,1,,Ana,u/1,Brazil,top200,,30
Alpha,200,2021-01-02,Ana,u/1,Brazil,top200,down,5
Alpha,1,2021-01-07,Ana,u/1,Global,,up,40
'''

EXPECTED = {
    "global_top_songs": [(2, "Ana - Alpha"), (1, "Ana - Alpha"), (1, 'Ana, Bo - Beta, "Live"'), (1, None), (1, None)],
    "global_top_artists": [(3, "Ana"), (1, "Ana, Bo"), (1, "Bo"), (1, None)],
    "regional_top_songs": [
        (2, "Ana - Alpha", "Ana", "Alpha", "Global"),
        (2, "Ana - Alpha", "Ana", "Alpha", "Brazil"),
        (2, "Bo - Canção", "Bo", "Canção", "Brazil"),
        (1, "Ana - Alpha", "Ana", "Alpha", "Global"),
        (1, 'Ana, Bo - Beta, "Live"', "Ana, Bo", 'Beta, "Live"', "Global"),
        (1, None, "Bo", None, "Global"),
        (1, None, None, "Gamma", "Global"),
        (1, "Ana - Alpha", "Ana", "Alpha", "global"),
        (1, "Ana - Alpha", "Ana", "Alpha", None),
    ],
    "regional_top_artists": [
        (3, "Ana", "Global"), (2, "Ana", "Brazil"), (2, "Bo", "Brazil"), (1, "Ana, Bo", "Global"),
        (1, "Bo", "Global"), (1, None, "Global"), (1, "Ana", "global"), (1, "Ana", None),
    ],
}
COLUMNS = {
    "global_top_songs": ["top_count", "song"],
    "global_top_artists": ["top_count", "artist"],
    "regional_top_songs": ["top_count", "song", "artist", "title", "region"],
    "regional_top_artists": ["top_count", "artist", "region"],
}


def _zip(folder, name, members):
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/{name}", "w") as zf:
        for member, text in members.items():
            zf.writestr(member, text)


def _reports(df):
    out = {}
    for name, cols in COLUMNS.items():
        out[name] = Counter(tuple(r) for r in df.where(F.col("report") == name).select(*cols).collect())
    return out


def test_golden_rows_through_the_full_refresh(spark, tmp_dir):
    _zip(f"{tmp_dir}/landing", "charts.zip", {"charts.csv": GOLDEN_CSV})
    reports = full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "golden")
    got = _reports(reports)
    for name, rows in EXPECTED.items():
        assert got[name] == Counter(rows), name
    facts = spark.table("golden.fact_chart_entries")
    assert facts.count() == 16
    assert facts.where(F.col("chart_date").isNull()).count() == 1
    assert facts.where(F.col("streams") == 3_000_000_000).count() == 1
    # Running again changes nothing.
    again = _reports(full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "golden"))
    assert again == got


def test_rerun_on_smaller_input_leaves_nothing_behind(spark, tmp_dir):
    _zip(f"{tmp_dir}/big", "charts.zip", {"charts.csv": GOLDEN_CSV})
    full_refresh(spark, f"{tmp_dir}/big", f"{tmp_dir}/staged", "shrink")
    small = GOLDEN_CSV.splitlines()[0] + "\nDelta,1,2021-03-01,Cy,u/9,Global,top200,new,5\n"
    _zip(f"{tmp_dir}/small", "charts.zip", {"charts.csv": small})
    reports = full_refresh(spark, f"{tmp_dir}/small", f"{tmp_dir}/staged", "shrink")
    assert spark.table("shrink.fact_chart_entries").count() == 1
    assert read_staged(spark, f"{tmp_dir}/staged").count() == 1
    days = {r.chart_date.isoformat() for r in spark.table("shrink.fact_chart_entries").select("chart_date").collect()}
    assert days == {"2021-03-01"}
    assert _reports(reports)["global_top_songs"] == Counter([(1, "Cy - Delta")])


@pytest.mark.parametrize(
    "members",
    [{}, {"a.csv": GOLDEN_CSV, "b.csv": GOLDEN_CSV}],
    ids=["no_member", "two_members"],
)
def test_malformed_archive_fails_and_keeps_staged_files(spark, tmp_dir, members):
    _zip(f"{tmp_dir}/good", "charts.zip", {"charts.csv": GOLDEN_CSV})
    ingest_job(spark, f"{tmp_dir}/good", f"{tmp_dir}/staged")
    before = sorted(glob.glob(f"{tmp_dir}/staged/*/*.csv"))
    _zip(f"{tmp_dir}/bad", "charts.zip", members)
    with pytest.raises(RejectedInputError):
        ingest_job(spark, f"{tmp_dir}/bad", f"{tmp_dir}/staged")
    assert before and sorted(glob.glob(f"{tmp_dir}/staged/*/*.csv")) == before
    assert read_staged(spark, f"{tmp_dir}/staged").count() == 16


@pytest.mark.parametrize("value", ["12.5", "abc", "9223372036854775808"])
def test_bad_integer_fails_ingest(spark, tmp_dir, value):
    header = GOLDEN_CSV.splitlines()[0]
    _zip(f"{tmp_dir}/in", "charts.zip", {"c.csv": f"{header}\nT,1,2021-01-01,A,u,Global,top200,new,{value}\n"})
    with pytest.raises(RejectedInputError, match="bad_integer"):
        ingest_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged")


def test_impossible_day_fails_ingest(spark, tmp_dir):
    header = GOLDEN_CSV.splitlines()[0]
    _zip(f"{tmp_dir}/in", "charts.zip", {"c.csv": f"{header}\nT,1,2021-02-30,A,u,Global,top200,new,1\n"})
    with pytest.raises(RejectedInputError, match="bad_date"):
        ingest_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged")


def test_text_survives_the_staging_round_trip(spark, tmp_dir):
    header = "streams,title,rank,date,artist,url,region,chart,trend,extra"
    body = (
        '9007199254740993,"two\nlines",1,2021-01-01,"  pad  ",u/1,Global,top200,new,x\r\n'
        '1,"quote "" and, comma",2,2021-01-01,夜光海 🎵,u/2,Global,top200,new,y\r\n'
        "2,Na,3,2021-01-01,NONE,u/3,Global,top200,new,z\r\n"
        "3,None,4,2021-01-01,null,u/4,Global,top200,new,z\r\n"
    )
    _zip(f"{tmp_dir}/in", "charts.zip", {"c.csv": header + "\r\n" + body})
    rows = {r.rank: r for r in ingest_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged").collect()}
    assert rows[1].title == "two\nlines" and rows[1].artist == "  pad  " and rows[1].streams == 9007199254740993
    assert rows[2].title == 'quote " and, comma' and rows[2].artist == "夜光海 🎵"
    assert rows[3].title == "Na" and rows[3].artist == "NONE"
    assert rows[4].title is None and rows[4].artist is None


def test_chunks_hold_at_most_the_row_bound(spark, tmp_dir):
    df = spark.createDataFrame([(f"t{i}", str(i)) for i in range(25)], "title string, rank string").repartition(2)
    chunked_csv_sink(df, f"{tmp_dir}/out", 10)
    files = glob.glob(f"{tmp_dir}/out/*.csv")
    counts = []
    for f in files:
        lines = open(f, encoding="utf-8").read().splitlines()
        assert lines[0] == "title,rank"
        counts.append(len(lines) - 1)
    assert sum(counts) == 25 and max(counts) <= 10


def test_no_number_one_rows_gives_empty_reports_with_schemas(spark):
    raw = spark.createDataFrame(
        [("T", "2", "2021-01-01", "A", "u", "Global", "top200", "new", "5")],
        ", ".join(f"{c} string" for c in ["title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams"]),
    )
    rows = clean_chart_rows(raw)
    for fn, cols in (
        (R.global_top_songs, ["top_count", "song"]),
        (R.global_top_artists, ["top_count", "artist"]),
        (R.regional_top_songs, ["top_count", "song", "artist", "title", "region"]),
        (R.regional_top_artists, ["top_count", "artist", "region"]),
    ):
        out = fn(rows)
        assert out.columns == cols and out.count() == 0
        assert dict(out.dtypes)["top_count"] == "bigint"


@pytest.mark.parametrize("value", ["12.5", "abc", "9223372036854775808"])
def test_cleaning_raises_on_bad_integer(spark, value):
    raw = spark.createDataFrame([(value,)], "streams string")
    from chartlake.functions.cleaning import clean_nullable_int

    with pytest.raises(Exception, match="not a 64-bit integer"):
        raw.select(clean_nullable_int("streams", "streams")).collect()


def test_cleaning_reads_exact_integers_and_tokens(spark):
    from chartlake.functions.cleaning import clean_nullable_int, missing_to_null

    raw = spark.createDataFrame(
        [("9007199254740993",), ("1100.0",), ("+7",), ("-3",), ("NA",), ("",), (None,), ("007",)], "v string"
    )
    got = [r[0] for r in raw.select(clean_nullable_int(missing_to_null("v"))).collect()]
    assert got == [9007199254740993, 1100, 7, -3, None, None, None, 7]


def test_restart_after_a_crash_leaves_what_one_clean_run_would(spark, tmp_dir):
    from chartlake.sinks.writers import table_location

    _zip(f"{tmp_dir}/landing", "charts.zip", {"charts.csv": GOLDEN_CSV})
    clean = _reports(full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/clean-staged", "clean_run"))
    clean_facts = sorted(map(repr, spark.table("clean_run.fact_chart_entries").collect()))

    class Stop(RuntimeError):
        pass

    def stop_at_report(stage):
        if stage == "report":
            raise Stop()

    with pytest.raises(Stop):
        full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "crashed", on_stage=stop_at_report)
    # Leftovers a crash mid-write could leave: a half-written chunk, a stray
    # fact file and Spark's temporary folder (made-up content).
    with open(f"{tmp_dir}/staged/part-99999-partial.csv", "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV.splitlines()[0] + "\nStale,1,2021-01-01,Old,u/0,Global,top200,new,1\n")
    facts_dir = table_location(spark, "crashed.fact_chart_entries").removeprefix("file:")
    os.makedirs(f"{facts_dir}/_temporary/0", exist_ok=True)
    os.makedirs(f"{facts_dir}/chart_date=1999-01-01", exist_ok=True)
    import pyarrow as pa
    import pyarrow.parquet as pq

    stray = spark.table("crashed.fact_chart_entries").limit(2).drop("chart_date").toArrow()
    pq.write_table(pa.table(stray), f"{facts_dir}/chart_date=1999-01-01/part-stray.parquet")

    restarted = _reports(full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "crashed"))
    assert restarted == clean
    assert sorted(map(repr, spark.table("crashed.fact_chart_entries").collect())) == clean_facts
    assert read_staged(spark, f"{tmp_dir}/staged").count() == 16


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_resume_continues_from_the_first_unfinished_stage(spark, tmp_dir):
    _zip(f"{tmp_dir}/landing", "charts.zip", {"charts.csv": GOLDEN_CSV})
    clean = _reports(full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/clean", "resume_clean"))
    log, ran = f"{tmp_dir}/runs", []

    class Stop(RuntimeError):
        pass

    def stop_at_report(stage):
        if stage == "report":
            raise Stop()

    with pytest.raises(Stop):
        full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "resumed", on_stage=stop_at_report,
                     run_log=log, resume=True)
    out = full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "resumed", on_stage=ran.append,
                       run_log=log, resume=True)
    assert ran == ["report"]
    assert _reports(out) == clean
    # A stage whose output was replaced since is run again, and so are those after it.
    ran.clear()
    spark.table("resumed.fact_chart_entries").limit(1).write.mode("append").insertInto("resumed.fact_chart_entries")
    out = full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "resumed", on_stage=ran.append,
                       run_log=log, resume=True)
    assert ran == ["load", "report"] and _reports(out) == clean
    # A completed run is not redone; a changed input starts from the beginning.
    ran.clear()
    full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "resumed", on_stage=ran.append,
                 run_log=log, resume=True)
    assert ran == []
    _zip(f"{tmp_dir}/landing", "more.zip", {"charts.csv": GOLDEN_CSV})
    full_refresh(spark, f"{tmp_dir}/landing", f"{tmp_dir}/staged", "resumed", on_stage=ran.append,
                 run_log=log, resume=True)
    assert ran == ["ingest", "load", "report"]
    assert spark.table("resumed.fact_chart_entries").count() == 32


def test_command_line_runs_each_stage(spark, tmp_dir):
    from chartlake.plans.cli import main

    _zip(f"{tmp_dir}/landing", "charts.zip", {"charts.csv": GOLDEN_CSV})
    main(["ingest", "--input", f"{tmp_dir}/landing", "--staging", f"{tmp_dir}/staged"])
    main(["ingest", "--input", f"{tmp_dir}/landing", "--staging", f"{tmp_dir}/staged", "--infer-dates", "--database", "cli_db"])
    main(["load", "--staged-glob", f"{tmp_dir}/staged/*.csv", "--database", "cli_db"])
    main(["compact", "--database", "cli_db"])
    main(["report", "--database", "cli_db"])
    got = _reports(spark.table("cli_db.global_top_songs").withColumn("report", F.lit("global_top_songs"))
                   .unionByName(spark.table("cli_db.global_top_artists").withColumn("report", F.lit("global_top_artists")),
                                allowMissingColumns=True)
                   .unionByName(spark.table("cli_db.regional_top_songs").withColumn("report", F.lit("regional_top_songs")),
                                allowMissingColumns=True)
                   .unionByName(spark.table("cli_db.regional_top_artists").withColumn("report", F.lit("regional_top_artists")),
                                allowMissingColumns=True))
    for name, rows in EXPECTED.items():
        assert got[name] == Counter(rows), name
