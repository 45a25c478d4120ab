import random

import pytest

from chartlake.llm import simhash


@pytest.mark.parametrize(("distance", "pairs_up_to"), [(2, 16), (2, 1), (3, 16), (3, 1)])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, distance, pairs_up_to):
    monkeypatch.setattr(simhash, "PAIRS_UP_TO", pairs_up_to)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = {0} | {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(20)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    parent = {v: v for v in signed}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                parent[max(find(a), find(b))] = min(find(a), find(b))
    edges = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    got = {r.node: r.label for r in simhash.connected_components(edges).collect()}
    assert {v: got.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_odd_rows(odd_docs, no_docs):
    groups = {r.doc.id: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert groups[1].fingerprint == groups[3].fingerprint == 0 and groups[3].component.id == 1
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 5").count() == 1 and kept.where("doc_id in (1, 2, 3)").count() == 1
    assert simhash.keep_one_per_group(no_docs).count() == 0
