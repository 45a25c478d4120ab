"""Exports whose date format is not given: read if their dates leave one reading, refused otherwise."""

import os
from collections import Counter

from test_golden import _zip

from chartlake.plans.inferred import FORMATS_TABLE, ingest_inferred
from chartlake.schema import CHART_FIELDS


def export(folder, name, *dates, rank="1"):
    """An export made up for the test, with a row for each date."""
    rows = [f"{name},{rank},{date},a,u,r,c,x,5" for date in dates]
    _zip(folder, f"{name}.zip", {"charts.csv": "\n".join([",".join(CHART_FIELDS), *rows]) + "\n"})


def test_formats_are_inferred_and_ambiguous_exports_refused(spark, tmp_dir):
    folder = f"{tmp_dir}/in"
    export(folder, "iso", "2017-01-02", "NA")
    export(folder, "day_first", "02/01/2017", "20/01/2017", "")
    export(folder, "month_first", "02/01/2017", "01/20/2017")
    export(folder, "either", "02/01/2017")
    export(folder, "alike", "05/05/2021", "05/05/2021")
    export(folder, "undated", "", "None")
    export(folder, "mixed", "2017-01-02", "20/01/2017")
    export(folder, "impossible", "30/02/2017")
    export(folder, "bad_rank", "2017-01-02", rank="1.5")
    _zip(folder, "empty.zip", {})
    rows = ingest_inferred(spark, folder, f"{tmp_dir}/staged", "inferred")
    assert Counter((r.title, r.date and r.date.strftime("%Y-%m-%d")) for r in rows.collect()) == Counter([
        ("iso", "2017-01-02"), ("iso", None), ("day_first", "2017-01-02"), ("day_first", "2017-01-20"), ("day_first", None),
        ("month_first", "2017-02-01"), ("month_first", "2017-01-20"), ("alike", "2021-05-05"), ("alike", "2021-05-05"),
        ("undated", None), ("undated", None),
    ])
    found = {os.path.basename(r.file_name)[:-4]: r.date_format or r.reason for r in spark.table(f"inferred.{FORMATS_TABLE}").collect()}
    assert found == {
        "iso": "yyyy-MM-dd", "day_first": "dd/MM/yyyy", "month_first": "MM/dd/yyyy", "either": "ambiguous_date", "alike": "dd/MM/yyyy",
        "undated": "yyyy-MM-dd", "mixed": "bad_date", "impossible": "bad_date", "bad_rank": "bad_integer", "empty": "no_member",
    }


def test_no_accepted_export_leaves_no_staged_row(spark, tmp_dir):
    export(f"{tmp_dir}/in", "either", "02/01/2017")
    assert ingest_inferred(spark, f"{tmp_dir}/in", f"{tmp_dir}/staged", "inferred").count() == 0
