"""Finding windows of text that occur more than once in a corpus.

A window is a fixed number of consecutive symbols (words or bytes) of one
document. Comparing every window with every other needs each pair of equal
windows to meet in one task without shipping every window. So each window is
filed under an anchor: the short gram inside it with the smallest hash. Equal
windows have equal anchors. Neighbouring windows mostly share one, so they
travel together as a segment, about one row for each ten words or ninety bytes.

1. ``segments``: one small row (hashes and offsets, no text) per segment.
2. ``repeated``: segments whose anchor occurs elsewhere; the rest hold no
   repeated window and are dropped.
3. Segments with identical content are counted together, so a passage copied
   a million times becomes one row here. All windows of a repeated content
   are repeated.
4. What is left are different contents under one anchor, such as the edges of a
   copied passage. ``compare`` brings their text together by anchor, one
   distinct content each, for an exact search by the caller's solver.
   An anchor with very many different contents is split by whole windows.

Two contents count as identical when anchor hash, length and content hash
agree (128 bits of hash in all); different contents are compared by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.llm.rows import column, packed, row_key, stored, unpacked

#: Symbols hashed at a time; bounds memory for very long texts.
BLOCK = 1 << 20
#: An anchor with more different contents than this is split by whole windows.
SPLIT_ABOVE = 20_000
#: Symbols given to a solver at a time (more only for a single anchor).
CHUNK = 200_000


_LOW = np.uint64(BLOCK * 2 - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that their order looks random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``count``."""
    out = np.full(count, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHash:
    """Polynomial hashes of any slice of a symbol sequence, modulo 2^64."""

    BASE = 0xD6E8FEB86659FD93
    UP = powers(BASE, BLOCK + 4096)
    DOWN = powers(pow(BASE, -1, 1 << 64), BLOCK + 4096)

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self.UP[: len(symbols)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.DOWN[start]


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``words`` or bytes, how many, and the anchor's length."""

    words: bool
    window: int
    gram: int

    def split(self, text: bytes) -> list[bytes] | bytes:
        """The symbols of a text: its words between ASCII white space, or its bytes."""
        return text.split() if self.words else text

    def join(self, symbols: list[bytes] | bytes) -> bytes:
        return b" ".join(symbols) if self.words else symbols

    def hashes(self, symbols: list[bytes] | bytes) -> np.ndarray:
        if self.words:
            return np.fromiter(map(xxhash.xxh3_64_intdigest, symbols), np.uint64, len(symbols))
        return _BYTE_HASHES[np.frombuffer(symbols, np.uint8)]


_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def anchored(x: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Segments of a sequence of symbol hashes: start, number of windows, anchor's
    offset, anchor hash and content hash. Each window lies in exactly one."""
    parts = []
    for at in range(0, len(x) - unit.window + 1, BLOCK):
        block = x[at : at + BLOCK + unit.window - 1]
        sums = PrefixHash(block)
        grams = len(block) - unit.gram + 1
        first = np.arange(grams)
        hashes = mix(sums.of(first, first + unit.gram))
        # Smallest hash in reach, the leftmost on ties: the position fills the low bits.
        lowest, reach, span = (hashes & ~_LOW) | first.astype(np.uint64), unit.window - unit.gram + 1, 1
        while span * 2 <= reach:
            lowest = np.minimum(lowest[:-span], lowest[span:])
            span *= 2
        if span < reach:
            windows = len(block) - unit.window + 1
            lowest = np.minimum(lowest[:windows], lowest[reach - span : reach - span + windows])
        place = (lowest & _LOW).astype(np.int64)
        start = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        end = np.append(start[1:], len(place))
        content = mix(sums.of(start, end + unit.window - 1))
        parts.append((start + at, end - start, place[start] - start, hashes[place[start]].view(np.int64), content.view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True)) if parts else ()


def segments(docs: DataFrame, unit: Unit) -> DataFrame:
    """One row per segment of every text of the keyed ``docs``, without its text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                if text.is_valid and len(symbols := unit.split(text.as_py())) >= unit.window:
                    found.append(anchored(unit.hashes(symbols), unit))
                    rows.append(np.full(len(found[-1][0]), i))
            if rows:
                start, run, lead, anchor, content = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(np.concatenate(rows))), pa.array(start, pa.int64()),
                     pa.array(run, pa.int32()), pa.array(lead, pa.int32()), pa.array(anchor), pa.array(content)],
                    ["doc", "at", "run", "lead", "anchor", "content"],
                )

    key = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(
        cut, f"doc {key}, at long, run int, lead int, anchor long, content long"
    )


@dataclass(frozen=True)
class Repeats:
    """Segments under repeated anchors, their distinct contents, and the contents to compare."""

    occurrences: DataFrame
    contents: DataFrame
    rivals: DataFrame


def repeated(docs: DataFrame, unit: Unit) -> Repeats:
    """Find the anchors that occur more than once, and group what stands around them."""
    every = stored(segments(docs, unit), "segments")
    again = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("anchor")
    again = stored(again, "repeated-anchors")  # so that the join below reads both sides as they are, and can split a hot anchor
    occurrences = stored(every.join(again, "anchor", "left_semi"), "repeated-segments")
    contents = stored(
        occurrences.groupBy("anchor", "content", "run").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "at")).alias("first"), F.first("lead").alias("lead")
        ),
        "contents",
    )
    kinds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    kinds = stored(kinds, "anchor-kinds")
    return Repeats(occurrences, contents, contents.join(kinds, "anchor"))


def texts_of(rivals: DataFrame, docs: DataFrame, unit: Unit, pieces: bool) -> DataFrame:
    """The text of each content in ``rivals``, or of each of its windows if ``pieces``."""
    wanted = rivals.groupBy(F.col("first.doc").alias("doc")).agg(
        F.collect_list(F.struct("anchor", "content", "run", "lead", F.col("first.at").alias("at"))).alias("wanted")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                symbols = unit.split(batch.column("text")[i].as_py())
                want = batch.column("wanted").slice(i, 1).flatten()
                columns = {name: want.field(k).to_numpy() for k, name in enumerate(("anchor", "content", "run", "lead", "at"))}
                offset = np.zeros(len(want), np.int32)
                if pieces:
                    take = np.repeat(np.arange(len(want)), columns["run"])
                    offset = (np.arange(len(take)) - np.repeat(np.cumsum(columns["run"]) - columns["run"], columns["run"])).astype(np.int32)
                    columns = {name: column[take] for name, column in columns.items()}
                    columns["at"], columns["run"] = columns["at"] + offset, np.ones(len(take), np.int32)
                text = [unit.join(symbols[a : a + n + unit.window - 1]) for a, n in zip(columns["at"], columns["run"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns.values()), pa.array(offset), batch.column("doc").take(pa.array(np.full(len(text), i))), pa.array(text, pa.binary())],
                    [*columns, "offset", "doc", "text"],
                )

    # All columns go along, though only the text is read: then this join and the
    # final one in ``spliced`` ask for the same shuffle of the documents, which runs once.
    key = docs.schema["doc"].dataType.simpleString()
    return docs.join(wanted, "doc").mapInArrow(
        cut, f"anchor long, content long, run int, lead int, at long, offset int, doc {key}, text binary"
    )


#: Given texts, numbers of windows, anchor offsets and anchor groups: a flag for each window.
Solver = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compare(found: Repeats, docs: DataFrame, unit: Unit, solver: Solver, earlier_only: bool, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Spans ``doc, start, end`` of repeated windows between different contents of one anchor.

    The solver sees whole anchor groups, each in corpus order, and flags the
    windows that repeat (or, for ``earlier_only``, that occur earlier).
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", unit):
            # Contents are distinct; one that comes again is a repeated row of the same document.
            same = [np.diff(table.column(name).to_numpy()) == 0 for name in ("anchor", "content", "run", "at")]
            table = table.filter(pa.array(np.concatenate(([True], ~np.logical_and.reduce(same)))))
            run = table.column("run").to_numpy()
            _, group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)
            flags = solver(table.column("text").to_pylist(), run, table.column("lead").to_numpy(), group)
            # Runs of flagged windows; a run ends with its content.
            owner = np.repeat(np.arange(len(run)), run)
            place = np.arange(len(flags)) - np.repeat(np.cumsum(run) - run, run)
            hit = np.flatnonzero(flags)
            new = np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))) if len(hit) else np.zeros(0, bool)
            begin, last = hit[new], hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)] if len(hit) else hit
            at = table.column("at").to_numpy()[owner[begin]]
            yield pa.RecordBatch.from_arrays(
                [table.column("doc").combine_chunks().take(pa.array(owner[begin])), pa.array(at + place[begin]), pa.array(at + place[last] + unit.window)],
                ["doc", "start", "end"],
            )

    spans = f"doc {docs.schema['doc'].dataType.simpleString()}, start long, end long"
    near = texts_of(found.rivals.where(F.col("kinds") <= split_above), docs, unit, pieces=False)
    near = near.repartition("anchor").sortWithinPartitions("anchor", "doc", "at").mapInArrow(solve, spans)
    pieces = texts_of(found.rivals.where(F.col("kinds") > split_above), docs, unit, pieces=True)
    counted = pieces.groupBy("text").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "at")).alias("first")).where("times > 1")
    repeats = pieces.join(counted, "text")
    if earlier_only:
        repeats = repeats.where(F.struct("doc", "at") != F.col("first"))
    return near.unionByName(repeats.select("doc", F.col("at").alias("start"), (F.col("at") + unit.window).alias("end")))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, unit: Unit) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no table splits a value of ``key``; about ``CHUNK`` symbols each."""
    held: list[pa.RecordBatch] = []
    size = 0
    limit = CHUNK * (7 if unit.words else 1)
    for batch in batches:
        while batch.num_rows:
            # Cut large batches, so that a table stays near the limit.
            part, batch = batch.slice(0, 512), batch.slice(512)
            keys = part.column(key).to_numpy()
            if held and size >= limit:
                last = held[-1].column(key)[-1].as_py()
                same = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                held.append(part.slice(0, same))
                if same == len(keys):
                    continue
                yield pa.Table.from_batches(held)
                held, size, part = [], 0, part.slice(same)
            held.append(part)
            size += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
    if held:
        yield pa.Table.from_batches(held)


def spans_by_document(found: Repeats, edges: DataFrame, unit: Unit, earlier_only: bool) -> DataFrame:
    """All repeated spans of each document, as ``doc, spans``."""
    copied = found.contents.where("copies > 1").select("anchor", "content", "run", "first")
    whole = found.occurrences.join(copied, ["anchor", "content", "run"])
    if earlier_only:
        whole = whole.where(F.struct("doc", "at") != F.col("first"))
    whole = whole.select("doc", F.col("at").alias("start"), (F.col("at") + F.col("run") + (unit.window - 1)).alias("end"))
    return whole.unionByName(edges).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def merged(spans: pa.Scalar, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, disjoint starts and ends of spans that may overlap or touch."""
    if not spans.is_valid:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, spans.values.field(0).to_numpy(), 1)
    np.add.at(steps, spans.values.field(1).to_numpy(), -1)
    covered = np.concatenate(([False], np.cumsum(steps)[:-1] > 0, [False]))
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    return edges[::2], edges[1::2]


def span_list(spans: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
    """Per row, the length its spans cover and the spans themselves."""
    sizes = pa.array([int((end - begin).sum()) for begin, end in spans], pa.int64())
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(begin) for begin, _ in spans]))), pa.int32())
    columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *side])) for side in zip(*spans, strict=True)] or [pa.array([], pa.int64())] * 2
    return [sizes, pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "end"]))]


def keyed(docs: DataFrame, id_col: str, text_col: str, results: StructType) -> DataFrame:
    """``doc, row, text``: a row's key, its other columns and its UTF-8 bytes.

    Columns named like ``results`` are left out, as those replace them.
    """
    others = packed(docs.drop(*results.names), {text_col})
    return docs.select(row_key(id_col, text_col).alias("doc"), others.alias("row"), column(text_col).cast("binary").alias("text"))


def spliced(rows: DataFrame, spans: DataFrame, cut: Callable, docs: DataFrame, text_col: str, text_type: str, results: StructType) -> DataFrame:
    """The columns of ``docs`` with each text replaced by what ``cut`` makes of it and its spans.

    ``cut`` maps batches of the keyed ``rows`` with ``spans`` to ``row, text``
    and the columns of ``results``.
    """
    schema = StructType([rows.schema["row"], *StructType.fromDDL(f"text {text_type}"), *results])
    done = rows.join(spans, "doc", "left").mapInArrow(cut, schema)
    return done.select(*unpacked(docs.drop(*results.names), "row", {text_col: "text"}), *results.names)
