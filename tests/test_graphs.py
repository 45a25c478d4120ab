from collections import defaultdict

import numpy as np
import pytest
from support import duckdb_rows

from chartlake.queries import graphs as Q
from chartlake.queries.sqltext import with_cleaned


def _components_brute_force(data_dir):
    pairs = duckdb_rows(
        with_cleaned(
            """SELECT DISTINCT region, url FROM cleaned WHERE rank = 1 AND chart = 'top200'
AND region IS NOT NULL AND url IS NOT NULL AND region <> 'Global'"""
        ),
        data_dir,
    )
    by_region = defaultdict(set)
    for region, url in pairs:
        by_region[region].add(url)
    parent = {r: r for r in by_region}

    def find(r):
        while parent[r] != r:
            r = parent[r]
        return r

    names = sorted(by_region)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if len(by_region[a] & by_region[b]) >= 3:
                parent[find(a)] = find(b)
    groups = defaultdict(list)
    for r in names:
        groups[find(r)].append(r)
    out = {}
    for members in groups.values():
        for r in members:
            out[r] = (min(members, key=lambda s: s.encode()), len(members))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_components_match_brute_force(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    got = {r.region: (r.component, r.size) for r in Q.region_similarity_components(spark, data_dir).collect()}
    assert got == _components_brute_force(data_dir)


def _pagerank_dense(data_dir, d=0.85):
    debuts = duckdb_rows(
        with_cleaned(
            """SELECT url, region, min(chart_date) FROM cleaned WHERE chart = 'top200' AND region IS NOT NULL
AND url IS NOT NULL AND chart_date IS NOT NULL AND region <> 'Global' GROUP BY url, region"""
        ),
        data_dir,
    )
    regions = sorted({r for _, r, _ in debuts})
    idx = {r: i for i, r in enumerate(regions)}
    n = len(regions)
    w = np.zeros((n, n))
    by_url = defaultdict(list)
    for url, region, day in debuts:
        by_url[url].append((region, day))
    for entries in by_url.values():
        for b, db in entries:
            for a, da in entries:
                if da < db:
                    w[idx[b], idx[a]] += 1
    out = w.sum(axis=1)
    m = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = d * m + (1 - d) / n
    vals, vecs = np.linalg.eig(g.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v = v / v.sum()
    return {r: v[idx[r]] for r in regions}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_trendsetter_matches_dense_pagerank(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    got = {r.region: r.score for r in Q.region_trendsetter_rank(spark, data_dir).collect()}
    want = _pagerank_dense(data_dir)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for r in want:
        assert got[r] == pytest.approx(want[r], rel=1e-9, abs=1e-12)


def test_similar_tracks_match_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = duckdb_rows(
        with_cleaned(
            """, d AS (SELECT DISTINCT url, region, chart_date FROM cleaned WHERE chart = 'top200'
  AND url IS NOT NULL AND region IS NOT NULL AND chart_date IS NOT NULL),
e AS (SELECT url FROM d GROUP BY url HAVING count(DISTINCT chart_date) >= 30)
SELECT url, region, count(*) FROM d WHERE url IN (SELECT url FROM e) GROUP BY url, region"""
        ),
        data_dir,
    )
    urls = sorted({u for u, _, _ in rows})
    regions = sorted({r for _, r, _ in rows})
    ui = {u: i for i, u in enumerate(urls)}
    ri = {r: i for i, r in enumerate(regions)}
    m = np.zeros((len(urls), len(regions)))
    for u, r, c in rows:
        m[ui[u], ri[r]] = c
    unit = m / np.linalg.norm(m, axis=1)[:, None]
    sim = (unit @ unit.T).round(12)
    np.fill_diagonal(sim, -np.inf)
    got = defaultdict(list)
    for r in Q.similar_tracks(spark, data_dir).collect():
        got[r.url].append((r.position, r.similar_url, round(r.similarity, 9)))
    want = {
        u: [(p + 1, urls[j], round(float(sim[i, j]), 9)) for p, j in enumerate(np.argsort(-sim[i], kind="stable")[:5])]
        for i, u in enumerate(urls)
    }
    assert {u: sorted(rows) for u, rows in got.items()} == want


def test_similar_tracks_blocks_agree_with_one_block(spark, data_root):
    from chartlake.operators.similarity import similar_tracks
    from chartlake.sources.tables import chart_rows

    rows = chart_rows(spark, f"{data_root}/sf0.1", charts=["top200"])
    many = {(r.url, r.position): (r.similar_url, round(r.similarity, 9)) for r in similar_tracks(rows, block_size=300).collect()}
    one = {(r.url, r.position): (r.similar_url, round(r.similarity, 9)) for r in similar_tracks(rows, block_size=10**6).collect()}
    assert many == one and len(many) > 1000
