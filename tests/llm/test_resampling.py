import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from chartlake.llm import resampling


def runs_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_force(docs, target):
    corpus, wanted = Counter(b for _, text in docs for b in runs_of(text)[1]), Counter(b for text in target for b in runs_of(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n, found = runs_of(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in found)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    eligible = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[: 5 * len(eligible) // 100], 1):
        row.append(rank)
    return Counter(tuple(row) if len(row) == 6 else (*row, None) for row in rows)


@pytest.fixture()
def given(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return docs, spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")


def test_scores_and_draw_equal_brute_force(spark, given, odd_docs):
    docs = given[0].select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    got = resampling.resample(docs, given[1])
    want = brute_force([tuple(r) for r in docs.collect()], [r.text for r in given[1].collect()])
    assert Counter(map(tuple, got.collect())) == want and any(row[5] == 5 for row in want)


def test_likely_documents_are_drawn(spark):
    """Made-up texts: a tenth of them speak the target's words."""
    docs = spark.createDataFrame([(i, ("river stone water " if i % 10 == 0 else f"engine{i % 7} wheel road ") * 10) for i in range(400)], "doc_id long, text string")
    drawn = resampling.resample(docs, spark.createDataFrame([("river stone water " * 50,)], "text string")).where("rank is not null").collect()
    assert len(drawn) == 20 and all(r.doc_id % 10 == 0 for r in drawn)


def test_empty_tables(spark, no_docs, odd_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs).count() == odd_docs.count()
