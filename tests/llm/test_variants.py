import random
from collections import Counter

import pytest

from chartlake.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, n, len(near[w]), form[w], form[w] and counts[form[w]], root(w)) for w, n in counts.items()}


def made_up_words(seed, size=220):
    """Words over few letters, so that many are near, with steep counts, so that forms have forms."""
    draw = random.Random(seed)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(7, 9))) for _ in range(size)}
    return {w: draw.choice([2, 2, 3, 25, 30, 260, 300]) for w in sorted(words)}


@pytest.mark.parametrize("most_letters", [200_000, 40])
def test_groups_equal_brute_force(spark, most_letters):
    counts = made_up_words(1)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("once" * 2,), ("short",), ("short",), (None,)]
    got = variants.group_variants(spark.createDataFrame(rows, "word string"), most_letters=most_letters)
    assert Counter(map(tuple, got.collect())) == Counter(brute_force(counts))


def test_acceptor_is_minimal_and_finds_each_pair_once():
    words = sorted(made_up_words(2)) + ["zz"]
    acceptor = variants.Acceptor(words)
    reachable, todo = {0}, [0]
    while todo:
        for state in acceptor.arcs[todo.pop()].values():
            if state not in reachable:
                reachable.add(state)
                todo.append(state)
    assert len({(acceptor.final[s], *sorted(acceptor.arcs[s].items())) for s in reachable}) == len(reachable)
    pairs = Counter(frozenset(pair) for pair in acceptor.near_pairs())
    assert pairs == Counter(frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if one_edit(a, b))


def test_long_words_are_read_on(spark):
    long = "ab" * 30_000
    rows = [(long,)] * 2 + [(long[:40_000] + "x" + long[40_000:],)] * 20 + [("c" + long[1:],)] * 2
    got = {r.word: r for r in variants.group_variants(spark.createDataFrame(rows, "word string"), most_letters=20_000).collect()}
    assert got[long].n_near == 2 and got[long].form == rows[2][0] and got["c" + long[1:]].form is None


def test_odd_texts_and_empty_tables(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(9, "Straßen,STRAßEN ÉTÉÉTÉÉ étéétéé", 1, "mine")], odd_docs.schema))
    runs = variants.word_runs(docs, 7)
    assert Counter(r.word for r in runs.collect() if r.id == 9) == {"straßen": 2, "ÉtÉÉtÉÉ": 1, "étéétéé": 1}
    assert [tuple(r) for r in variants.group_variants(runs).collect()] == [("straßen", 2, 0, None, None, "straßen")]
    assert variants.group_variants(variants.word_runs(no_docs, 7)).count() == 0
