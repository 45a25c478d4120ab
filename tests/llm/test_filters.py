"""Classifiers by held-out accuracy; benchmark, url and licence filters by small stated cases."""

import textwrap

import numpy as np

from chartlake.llm import decontamination, licenses, quality, queries, toxicity, url_reputation


def _accuracy(scored, labels, column):
    rows = scored.join(labels.select("doc_id", "label"), "doc_id").select("label", column).collect()
    share = lambda label: sum(bool(r[1]) for r in rows if r.label == label) / max(1, sum(r.label == label for r in rows))
    return share(1), share(0)


def test_toxicity_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    data = f"{data_root}/sf0.1"
    labels = queries.table(spark, data, "labels").where(queries.held_out("doc_id")).selectExpr("doc_id", "toxic label")
    caught, wrong = _accuracy(queries.toxicity_scores(spark, data), labels, "predicted")
    assert caught > 0.8 and wrong < 0.006
    model = toxicity.fit(queries.table(spark, data, "documents"), queries.table(spark, data, "labels"))
    assert all(0 <= r.score <= 1 for r in toxicity.score_texts(odd_docs, model).collect())
    assert toxicity.score_texts(no_docs, model).count() == 0
    assert toxicity.fit(no_docs, queries.table(spark, data, "labels")).pull == {}


def test_rare_subwords_count():
    """Texts made up for the test: one toxic text alone holds a word that no other text has."""
    texts = ["you are a vile one today"] * 30 + ["you zorblax"] + ["we are at the lake today"] * 60
    model = toxicity.train(texts, np.array([1] * 31 + [0] * 60))
    assert set().union(*(toxicity.subwords(word) for text in texts for word in text.split())) == model.pull.keys()
    assert model.word("vile") > model.word("zorblax") > 0 > model.word("lake")
    assert model.word("ville") > 0


def test_quality_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    data = f"{data_root}/sf0.1"
    labels = queries.table(spark, data, "labels").where(queries.held_out("doc_id")).selectExpr("doc_id", "quality label")
    judged = queries.quality_verdicts(spark, data).where("not base_failed")
    good, poor = _accuracy(judged, labels, "kept")
    assert good > 0.99 and poor < 0.1
    model = quality.fit(no_docs, queries.table(spark, data, "labels"))
    rows = quality.judge(odd_docs, model).orderBy("row").collect()
    assert [r.n_words for r in rows] == [5, 0, 0, 0, 1, 3, 3, 5, 1, 9_000] and not any(r.kept for r in rows)
    assert quality.judge(no_docs, model).count() == 0


def test_measures():
    text = "é# é#\nsame line\n\nsame line\n same line\n"
    assert quality.measures(text.encode(), text.encode().split()) == (8, 28, 2, 1, 0)
    assert quality.repeated_words([b"a", b"b", b"c", b"d"] * 4) == 16


def test_benchmark_hits(spark, odd_docs, no_docs):
    items = [(1, "one two three four five six"), (2, "Tie TIE"), (3, None), (None, "É word"), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(1, "x ONE, two three-four y"), (2, "two three five"), (3, "a É word é"), (4, "é word")], "doc_id long, text string")
    got = {r.doc.id: (r.n_words, sorted(r.hits), r["items"]) for r in decontamination.mark_contamination(docs, benchmark, 4).collect()}
    assert got == {1: (6, [1, 2, 3, 4], ["1"]), 2: (3, [], []), 3: (4, [1, 2], []), 4: (2, [], [])}
    assert {r.doc_id: r.text for r in decontamination.cut_benchmark_spans(docs, benchmark, 4).collect()}[1] == "x y"
    assert decontamination.drop_contaminated(odd_docs, benchmark, 4).count() == 8
    assert decontamination.drop_contaminated(no_docs, benchmark, 4).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false"), 4).count() == 4


def test_benchmark_hits_in_upper_case_greek(spark):
    benchmark = spark.createDataFrame([(1, "ΛΟΓΟΣ.ΑΒΓ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x ΛΟΓΟΣ.ΑΒΓ y"), (2, "ΛΟΓΟΣ ΑΒΓ"), (3, "ΛΟΓΟΣ")], "doc_id long, text string")
    assert {r.doc.id: r.hits for r in decontamination.mark_contamination(docs, benchmark, 4).collect()} == {1: [1, 2], 2: [0, 1], 3: []}


def test_urls(spark):
    urls = [("http://A.Example.net/en/1?x", None), ("http://b.net", None), ("x://c.net/#/en/", None), (None, None), ("no scheme", None)]
    urls += [("http://bad.org/1", 1)] * 60 + [("http://new.org/1", None)] + [(f"http://h{i}.com/", 0) for i in range(60)]
    pages = spark.createDataFrame([(i, *row, "mine") for i, row in enumerate(urls)], "page_id long, url string, bad int, path string")
    rows = url_reputation.judge_urls(pages, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:5]] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("b.net", "", None, "allow"), ("c.net", "/", "net/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"),
    ]
    assert rows[5].verdict == "block" and rows[-1].verdict == "allow" and len(rows) == len(urls)
    assert url_reputation.judge_urls(pages.where("false"), queries.URL_RULES).count() == 0


def test_sites_below_a_public_suffix_are_judged_apart(spark):
    urls = [(f"http://h{i}.bad.co.uk/", 1) for i in range(60)] + [(f"http://h{i}.good{i % 9}.co.uk/", 0) for i in range(300)]
    urls += [("http://new.bad.co.uk/", None), ("http://new.good1.co.uk/", None)]
    pages = spark.createDataFrame(urls, "url string, bad int")
    rows = url_reputation.judge_urls(pages, [], suffixes=queries.PUBLIC_SUFFIXES).where("bad is null").collect()
    assert {r.host: r.verdict for r in rows} == {"new.bad.co.uk": "block", "new.good1.co.uk": "allow"}


def test_licenses(spark):
    mit, apache = "code\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", mit), ("a/b/x.py", "code"), ("a/b/y.py", apache), ("c/z.py", None), ("a/b/c/LICENSE", apache), ("a/b/c/d.py", ""), (None, mit), ("top.py", "a")]
    frame = spark.createDataFrame(files, "path string, text string")
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    got = {r.path: (r.license, r.license_from) for r in licenses.scan_licenses(frame, templates).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "c/z.py": (None, None),
        "a/b/c/LICENSE": ("Apache-2.0", "a/b/c/LICENSE"), "a/b/c/d.py": ("Apache-2.0", "a/b/c/LICENSE"), None: ("MIT", None), "top.py": (None, None),
    }
    assert licenses.scan_licenses(frame.where("false"), templates).count() == 0


def test_licenses_of_headers_and_whole_files(spark):
    full = dict(licenses.standard_templates()[:15])
    headers = {name: text for name, text in licenses.HEADERS}
    wrapped = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(text, 60))
    owner = "Copyright (c) 2021 Some Owner"  # Owners and files are made up for the test.
    files = [(f"{name}/LICENSE", f"{owner}\n\n{text}", name) for name, text in full.items()]
    files += [(f"src/{name}.py", f"#!/bin/x\n# {owner}\n#\n{wrapped(text, '# ')}\nimport os\n\nrun(os)\n", name) for name, text in headers.items()]
    files += [
        ("src/mit.c", f"/*\n * Sorts numbers.\n *\n * {owner}\n *\n{wrapped(full['MIT'], ' * ')}\n */\nint main() {{}}\n", "MIT"),
        ("src/bsd.js", f"/* {owner}\n{full['BSD-3-Clause']}*/\nlet a = 1\n", "BSD-3-Clause"),
        ("src/short.py", "# Released under\n# the MIT License.\nimport os\n", "MIT"),
        ("src/tag.c", "// SPDX-License-Identifier: mit\nint a;", "MIT"),
        ("src/tag.html", "<!-- SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 -->", "GPL-2.0-only WITH Classpath-exception-2.0"),
        ("src/prose.txt", "Drivers need a licence, and permission is hard to get.\n\nThe notice hung on the door.", None),
    ]
    templates = spark.createDataFrame(licenses.standard_templates(), "license string, text string")
    frame = spark.createDataFrame([file[:2] for file in files], "path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(frame, templates).collect()}
    assert got == {path: license for path, _, license in files}


def test_unusual_license_files(spark):
    """Files written for the test: unrecognised terms, source files named like licences, denials, bare names, many blank lines."""
    mit = "Released under the MIT License."
    files = [
        ("LICENSE", mit, "MIT", "LICENSE"), ("a.py", "x = 1", "MIT", "LICENSE"),
        ("vendor/LICENSE", "All use needs a written contract with the owner.", "unknown", "vendor/LICENSE"), ("vendor/b/c.py", "x = 1", "unknown", "vendor/LICENSE"),
        ("vendor/b/d.py", mit, "MIT", "vendor/b/d.py"),
        ("tool/license_utils.py", "# Licensed under the Apache License, Version 2.0.", "Apache-2.0", "tool/license_utils.py"), ("tool/e.py", None, "MIT", "LICENSE"),
        ("free/UNLICENSE", mit, "MIT", "free/UNLICENSE"), ("free/f.py", "", "MIT", "free/UNLICENSE"),
        ("named/LICENSE.md", "# License\n\nApache 2.0\n", "Apache-2.0", "named/LICENSE.md"), ("named/g.py", "x", "Apache-2.0", "named/LICENSE.md"),
        ("denied/LICENSE", "Not released under the MIT License.", "unknown", "denied/LICENSE"),
        ("long.txt", "notice" + "\n" * 60_000 + "x\n \n" * 20_000 + mit, "MIT", "long.txt"),
    ]
    frame = spark.createDataFrame([f[:2] for f in files], "path string, text string")
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    got = {r.path: [r.license, r.license_from] for r in licenses.scan_licenses(frame, templates).collect()}
    assert got == {path: result for path, _, *result in files}
