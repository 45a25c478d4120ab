import math

import pytest
from support import assert_same_multiset, duckdb_rows

from chartlake.queries import stats as Q
from chartlake.queries.sqltext import with_cleaned


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["streams_rank_fit"])
def test_fit_matches_sql(spark, data_root, sf, name):
    data_dir = f"{data_root}/{sf}"
    assert_same_multiset(getattr(Q, name)(spark, data_dir), getattr(Q, name.upper() + "_SQL"), data_dir, digits=6)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_anomalies_match_sql_away_from_threshold(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    got = {(r.region, r.url, r.chart_date, r.rank, r.streams) for r in Q.stream_anomalies(spark, data_dir).collect()
           if abs(abs(r.residual) - 1.0) > 1e-6}
    want = {(r[1], r[3], r[0], r[2], r[4]) for r in duckdb_rows(Q.STREAM_ANOMALIES_SQL, data_dir)
            if abs(abs(r[5]) - 1.0) > 1e-6}
    assert got == want and got


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    exact = {
        (m, r): (n, d)
        for m, r, n, d in duckdb_rows(
            with_cleaned(
                """SELECT CAST(date_trunc('month', chart_date) AS DATE), region, count(*), count(DISTINCT url)
FROM cleaned WHERE chart = 'top200' AND chart_date IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2"""
            ),
            data_dir,
        )
    }
    got = {(r.month, r.region): (r.rows, r.approx_tracks) for r in Q.approx_distinct_tracks(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - d) <= 0.05 * d


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    values = {}
    for region, s in duckdb_rows(
        with_cleaned("SELECT region, streams FROM cleaned WHERE chart = 'top200' AND region IS NOT NULL "
                     "AND streams IS NOT NULL"),
        data_dir,
    ):
        values.setdefault(region, []).append(s)
    got = {r.region: r for r in Q.approx_stream_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region].rows == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[region].approx_median), (0.95, got[region].approx_p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def _brute_force_artist_counts(data_dir):
    rows = duckdb_rows(
        with_cleaned("SELECT artist, count(*) FROM cleaned WHERE rank = 1 AND chart = 'top200' GROUP BY artist"),
        data_dir,
    )
    total = sum(c for _, c in rows)
    return {a: c for a, c in rows if a is not None}, total


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_artists_meets_bounds(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    counts, n = _brute_force_artist_counts(data_dir)
    got = {r.artist: r.approx_count for r in Q.approx_top_artists(spark, data_dir).collect()}
    for artist, c in counts.items():
        if c >= 0.005 * n:
            assert artist in got
    for artist, est in got.items():
        assert counts[artist] >= 0.004 * n
        assert abs(est - counts[artist]) <= 0.001 * n


def test_top_artists_bounds_on_skewed_input(spark):
    from chartlake.operators.stats import approx_top_artists

    # Made-up number ones: one artist holds a third of them, the rest are spread thin, some lack an artist.
    names = ["hot"] * 3000 + [f"v{i % 4000}" for i in range(6000)] + [None] * 60
    df = spark.createDataFrame([(n, 1, "top200") for n in names], "artist string, rank int, chart string").repartition(7)
    got = approx_top_artists(df).collect()
    assert [r.artist for r in got] == ["hot"]
    assert abs(got[0].approx_count - 3000) <= 0.001 * len(names)
