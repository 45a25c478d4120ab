"""Spelling variants: words of a vocabulary that are one edit apart, grouped under the usual form.

The vocabulary is read as a minimised finite-state acceptor, composed with a
transducer that makes exactly one edit, and composed with the acceptor again: what
the whole machine accepts are the pairs of near words.

Until it makes its edit, the machine is in one state of the vocabulary on both
sides, and so it is again, read backwards, after the edit. A word of n letters is
edited in its front or in its back half, so the other half leads every pair to a
common state. Each task enumerates the pairs from some of these states. A state that
leads to too many letters is read on by half of what is left, until it no longer does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, stored

WORD = r"[A-Za-zÀ-ÿ]"
#: A state that leads to more letters than this is read on. Only the work changes with it, not the result.
MOST_LETTERS = 200_000
_STATE = ["short", "prefix", "suffix"]
_BATCH = 50_000


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_runs(docs: DataFrame, least_letters: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``word`` of every run of at least ``least_letters`` letters, A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(column(text_col), F.lit(f"{WORD}{{{least_letters},}}"), F.lit(0))
    return docs.select(column(id_col).alias("id"), F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


class Acceptor:
    """The minimised acyclic acceptor of distinct strings in ascending order; state 0 is the first."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final = [False]
        known: dict[tuple, int] = {}
        last, path = "", []  # states on the last word's way that may still change

        def settle(depth: int) -> None:
            while len(path) > depth:
                source, letter, state = path.pop()
                self.arcs[source][letter] = known.setdefault((self.final[state], *self.arcs[state].items()), state)

        for word in words:
            settle(len(commonprefix([last, word])))
            state = path[-1][2] if path else 0
            for letter in word[len(path) :]:
                self.arcs.append({})
                self.final.append(False)
                path.append((state, letter, len(self.arcs) - 1))
                state = len(self.arcs) - 1
            self.final[state] = True
            last = word
        settle(0)

    def near_pairs(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted strings that differ by one inserted, deleted or replaced letter, once."""
        todo = [(0, "")]  # both sides are in the same state as long as there is no edit
        while todo:
            state, read = todo.pop()
            arcs = self.arcs[state]
            for letter, after in arcs.items():
                todo.append((after, read + letter))
                # Of equal letters in a row, the last one counts as deleted.
                yield from self._endings(after, state, read + letter, read, letter)
            for (one, after_one), (other, after_other) in combinations(arcs.items(), 2):
                yield from self._endings(after_one, after_other, read + one, read + other)

    def _endings(self, one: int, other: int, read_one: str, read_other: str, not_next: str = "") -> Iterator[tuple[str, str]]:
        """Pairs after the edit: both sides read the same letters to their ends."""
        todo = [(one, other, "")]
        while todo:
            one, other, read = todo.pop()
            if self.final[one] and self.final[other]:
                yield read_one + read, read_other + read
            further = self.arcs[other]
            for letter, after in self.arcs[one].items():
                if letter in further and (read or letter != not_next):
                    todo.append((after, further[letter], read + letter))


def _read_on(states: DataFrame) -> DataFrame:
    """The same words from later states: half of what is left is read from the front, or from the back."""
    left, right = F.length("prefix"), F.length("suffix")
    free = F.col("short") - left - right
    half = F.floor(free / 2).cast("int")
    reach = F.explode(F.array(F.struct((left + half).alias("left"), right.alias("right")), F.struct(left.alias("left"), (right + free - half).alias("right"))))
    size = F.length("word")
    return states.withColumn("reach", reach).select(
        "word", "n", "short", F.substring("word", F.lit(1), F.col("reach.left")).alias("prefix"),
        F.substring("word", size - F.col("reach.right") + 1, F.col("reach.right")).alias("suffix"),
    )


def _pairs(states: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for every pair from these states, in both directions."""

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(batch.column(i).to_pylist() for i in range(5))) for batch in batches)
        found = []
        for (short, prefix, suffix), words in groupby(rows, key=lambda row: row[:3]):
            counts = {word[len(prefix) : len(word) - len(suffix)]: (word, n) for *_, word, n in words}
            if len(counts) < 2:
                continue
            for one, other in Acceptor(sorted(counts)).near_pairs():
                if min(len(one), len(other)) + len(prefix) + len(suffix) == short:  # longer ones have a state of their own
                    found += [counts[one] + counts[other], counts[other] + counts[one]]
            if len(found) > _BATCH:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    by_state = states.select(*_STATE, "word", "n").repartition(*_STATE).sortWithinPartitions(*_STATE)
    return by_state.mapInArrow(enumerate_pairs, "word string, n long, near string, near_n long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], list(kinds))


def near_words(vocabulary: DataFrame, most_letters: int = MOST_LETTERS) -> DataFrame:
    """All pairs of ``word`` (distinct, with its count ``n``) that are one edit apart, in both directions."""
    # A pair's shorter word has its own length or one less than the word at hand.
    short = F.explode(F.array(F.length("word"), F.length("word") - 1))
    states = _read_on(vocabulary.select("word", "n", short.alias("short"), F.lit("").alias("prefix"), F.lit("").alias("suffix")))
    pairs = None
    while True:
        free = F.length("word") - F.length("prefix") - F.length("suffix")
        large = states.groupBy(*_STATE).agg(F.sum(free).alias("letters"), F.count("*").alias("words"))
        # With one letter left there are no more words than pairs of letters.
        large = large.where((F.col("letters") > most_letters) & (F.col("words") > 1) & (F.col("short") - F.length("prefix") - F.length("suffix") > 1))
        large = stored(large.select(*_STATE), "large-states")
        if large.isEmpty():
            break
        some = _pairs(states.join(large, _STATE, "left_anti"))
        pairs = some if pairs is None else pairs.unionByName(some)
        states = stored(_read_on(states.join(large, _STATE, "left_semi")), "states-read-on")
    rest = _pairs(states)
    # A letter inserted in the middle can show up from both halves.
    return (rest if pairs is None else pairs.unionByName(rest)).dropDuplicates(["word", "near"])


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, most_letters: int = MOST_LETTERS) -> DataFrame:
    """Group the spellings in ``word``, a row per occurrence, under their usual forms.

    Counted are words of at least ``least_letters`` letters that occur ``least_count`` times
    or more. Returns one row for each: ``word``, its count ``n``, the number ``n_near`` of words one
    edit away, ``form`` and ``form_n`` (the most frequent of these, the smallest on
    ties, if it is at least ``times`` as frequent, else null) and ``root``, where the
    forms of forms end, the word itself if it has none. Null words are left out.
    """
    vocabulary = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    vocabulary = stored(vocabulary, "vocabulary")
    nearest = near_words(vocabulary, most_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.less") >= times * F.col("n")
    known = stored(
        vocabulary.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
        ),
        "usual-forms",
    )
    links = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; a form is many times as frequent, so ways are short
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-links")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return known.join(links, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
