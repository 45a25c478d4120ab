"""Queries over whole tables with odd rows, against plain Python statements of their results; pipeline stages on odd rows."""

import re
from collections import Counter
from hashlib import sha256

import corpus_pipeline
import pyarrow.parquet as pq
import pytest
import xxhash

from chartlake.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(odd_dir):
    return [(r["doc_id"], r["text"]) for r in pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"]).to_pylist()]


def fingerprint(text):
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints(spark, odd_dir, texts):
    got = Counter((r.doc_id, r.fingerprint) for r in queries.near_duplicates(spark, odd_dir).collect())
    assert got == Counter((doc_id, f"{fingerprint(text):016x}") for doc_id, text in texts)


def test_contamination(spark, odd_dir, texts):
    holders = {}
    for item in pq.read_table(f"{odd_dir}/benchmark.parquet").to_pylist():
        words = LETTERS.findall(lower(item["text"]))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            holders.setdefault(tuple(words[i : i + size]), set()).add(item["item_id"])
    sizes, want = {len(window) for window in holders}, Counter()
    for doc_id, text in texts:
        words, hit, items = LETTERS.findall(lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := holders.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        named = ",".join(sorted(str(i) for i in items))
        want[(doc_id, len(words), len(hit), len(items), sha256(named.encode()).hexdigest(), bool(hit))] += 1
    assert Counter(map(tuple, queries.contamination(spark, odd_dir).collect())) == want


def test_url_rules(spark, odd_dir):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    want = Counter()
    for page in pq.read_table(f"{odd_dir}/pages.parquet", columns=["page_id", "url"]).to_pylist():
        _, found, rest = (page["url"] or "").partition("://")
        host = lower(re.split("[/?#]", rest)[0]) if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
        want[(page["page_id"], host, path, best and best[0] + best[1], best and best[2])] += 1
    got = queries.url_verdicts(spark, odd_dir).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in got) == want
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_quality_counts(spark, odd_dir, texts):
    want = Counter()
    for doc_id, text in texts:
        text = text or ""
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + n for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for n in range(8)}
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        want[(doc_id, *counts, len(words) < 20 or 100 * len(repeated) > 30 * len(words))] += 1
    got = queries.quality_verdicts(spark, odd_dir).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.base_failed and r.kept for r in got)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, data_root, odd_docs, name, stage):
    given = f"{data_root}/sf0.001"
    docs = odd_docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang", "doc AS source", "CAST(row AS bigint) AS n_chars")
    kept = stage(spark, docs, given).collect()
    ids = Counter(r.doc_id for r in docs.collect())
    assert kept and not Counter(r.doc_id for r in kept) - ids
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert list(kept[0].asDict()) == docs.columns
    assert stage(spark, docs.where("false"), given).count() == 0
