"""Both passage removers against brute force, on small texts that share passages."""

import random
from collections import Counter

import pytest

from chartlake.llm.substring_dedup import remove_earlier_passages
from chartlake.llm.suffix_dedup import remove_repeated_bytes


def sharing_texts(seed: int, count: int = 60) -> list[tuple[int, str]]:
    """Random texts in which some passages, whole texts and runs repeat."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 3)))
    passages = [" ".join(word() for _ in range(40)) for _ in range(4)] + ["same " * 30]
    texts = []
    for i in range(count):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30))) for _ in range(3)]
        texts.append((i, " ".join([parts[0], rng.choice(passages), parts[1], rng.choice(passages)[rng.randint(0, 50):], parts[2]])))
    return texts + [(count, texts[0][1]), (count + 1, "")]


@pytest.mark.parametrize("split_above", [20_000, 2])
def test_earlier_passages_match_brute_force(spark, split_above):
    texts, window = sharing_texts(1), 8
    seen, expected = set(), {}
    for i, text in texts:
        words = text.split()
        gone = set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            gone |= set(range(at, at + window)) if key in seen else set()
            seen.add(key)
        expected[i] = " ".join(w for n, w in enumerate(words) if n not in gone)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = remove_earlier_passages(docs, window, keep_spacing=False, split_above=split_above).collect()
    assert {r.doc_id: r.text for r in got} == expected
    spaced = remove_earlier_passages(docs, window, split_above=split_above).collect()
    assert {r.doc_id: " ".join(r.text.split()) for r in spaced} == expected


@pytest.mark.parametrize("split_above", [20_000, 2])
def test_repeated_bytes_match_brute_force(spark, split_above):
    texts, window = sharing_texts(2), 30
    raw = {i: text.encode() for i, text in texts}
    times = Counter(text[at : at + window] for text in raw.values() for at in range(len(text) - window + 1))
    expected = {}
    for i, text in raw.items():
        gone = {n for at in range(len(text) - window + 1) if times[text[at : at + window]] > 1 for n in range(at, at + window)}
        expected[i] = bytes(b for n, b in enumerate(text) if n not in gone)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = remove_repeated_bytes(docs, window, split_above=split_above).collect()
    assert {r.doc_id: bytes(r.text) for r in got} == expected


def test_odd_rows(odd_docs, no_docs):
    kept = remove_earlier_passages(odd_docs, 20).orderBy("row").collect()
    assert [r.row for r in kept] == list(range(10)) and {r.doc for r in kept} == {"mine"}
    assert kept[1].text is None and kept[1].n_words == 0 and kept[5].text == kept[6].text == "tie tie tie"
    assert kept[9].n_removed == 8_999  # all windows but the first are repeats; only its first word is in no other
    left = remove_repeated_bytes(odd_docs).orderBy("row").collect()
    assert left[1].text is None and left[8].n_removed == 40_000 and len(left[8].removed) == 1
    assert remove_earlier_passages(no_docs).count() == remove_repeated_bytes(no_docs).count() == 0
