"""Removing passages that already occurred earlier in a corpus, with an FM-index.

Repeated windows of words are gathered by anchor (see ``repeats``), so each
shard indexes a bounded piece of text that holds every occurrence that can
match. A shard's index is a compressed full-text index: the Burrows-Wheeler
transform of its words in a wavelet matrix of packed bits. The documents'
passages are streamed through it by backward search, which gives for each
position how far the text behind it matches other text; matches that reach the
window length are reported, and merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chartlake.llm.repeats import SPLIT_ABOVE, Unit, compare, keyed, merged, repeated, span_list, spans_by_document, spliced


class FMIndex:
    """Backward search over a sequence of small integers, for patterns up to ``depth``.

    Suffixes are sorted by their first ``depth`` symbols at least, which is
    all that patterns of that length can tell apart.
    """

    def __init__(self, text: np.ndarray, depth: int):
        size = len(text)
        rank, reach = text.astype(np.int64), 1
        while reach < depth:
            behind = np.zeros(size, np.int64)
            behind[: max(0, size - reach)] = rank[reach:] + 1
            _, rank = np.unique(rank * (size + int(text.max(initial=0)) + 2) + behind, return_inverse=True)
            reach *= 2
        order = np.argsort(rank, kind="stable")
        column = text[order - 1].astype(np.int64)
        symbols = int(text.max(initial=0)) + 1
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        self.size, self.levels = size, []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (column >> bit) & 1 == 1
            packed = np.zeros(-(-(size + 1) // 64) * 8, np.uint8)
            packed[: -(-size // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))[:-1]
            self.levels.append((bit, words, before, size - int(ones.sum())))
            column = np.concatenate((column[~ones], column[ones]))
        # Where each symbol's occurrences begin after the last level.
        self.base = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = place >> 6
            below = words[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(below)
            place = np.where((symbol >> bit) & 1 == 1, zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put one symbol before each pattern: its new range of suffixes."""
        shift = self.starts[symbol] - self.base[symbol]
        return self._descend(symbol, low) + shift, self._descend(symbol, high) + shift


def matching_statistics(index: FMIndex, text: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each end, how many symbols before it also occur elsewhere, up to ``limit``.

    Also returns the first suffix of the range that the longest match covers;
    equal full-length matches share it.
    """
    length, first = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    lane, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), index.size)
    for step in range(1, limit + 1):
        low, high = index.extend(text[ends[lane] - step], low, high)
        alive = high - low > 1
        lane, low, high = lane[alive], low[alive], high[alive]
        length[lane], first[lane] = step, low
    return length, first


def earlier_windows(window: int):
    """A solver that flags windows whose words already occurred earlier in the shard."""

    def solve(texts: list[bytes], run: np.ndarray, lead: np.ndarray, group: np.ndarray) -> np.ndarray:
        words = b" ".join(texts).split()
        numbers: dict[bytes, int] = {}
        text = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
        # A word that stands here once cannot be part of a repeat; all of those become 0.
        common = np.bincount(text) > 1
        text = np.where(common[text], np.cumsum(common)[text], 0)
        begin = np.cumsum(run + window - 1) - (run + window - 1)
        start = np.repeat(begin - (np.cumsum(run) - run), run) + np.arange(run.sum())
        rare = np.concatenate(([0], np.cumsum(text == 0)))
        open_ = np.flatnonzero(rare[start + window] == rare[start])
        flags = np.zeros(len(start), bool)
        if len(open_):
            length, first = matching_statistics(FMIndex(text, window), text, start[open_] + window, window)
            full = length == window
            hits, first = open_[full], first[full]
            # Windows stand in corpus order; the first with a given match is the one to keep.
            _, original = np.unique(first, return_index=True)
            flags[hits] = True
            flags[hits[original]] = False
        return flags

    return solve


def remove_earlier_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", keep_spacing: bool = True,
    split_above: int = SPLIT_ABOVE,
) -> DataFrame:
    """Remove the words of every passage of ``window`` words that starts earlier in the corpus.

    Earlier means in a row with a smaller id, or before in the same text.
    Windows are judged on the input, not on what is left. Words stand between
    ASCII white space and are compared exactly.

    Returns the input's columns with the text replaced by what is kept (its
    own white space, or single spaces without ``keep_spacing``), plus
    ``n_words``, ``n_removed`` and ``removed`` (word spans, end exclusive).
    Input columns of these names are replaced. A null text has no words and
    stays null. Rows equal in id and text count as one text and are all
    kept; other rows with the same id stand in the order of a text hash.
    """
    unit = Unit(words=True, window=window, gram=max(1, window // 4))
    results = StructType.fromDDL("n_words long, n_removed long, removed array<struct<start:bigint,end:bigint>>")
    rows = keyed(docs, id_col, text_col, results)
    found = repeated(rows, unit)
    edges = compare(found, rows, unit, earlier_windows(window), earlier_only=True, split_above=split_above)
    spans = spans_by_document(found, edges, unit, earlier_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, covered in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = text.as_py() or b""
                words = raw.split()
                begin, end = merged(covered, len(words))
                kept.append(_without(raw, words, begin, end, keep_spacing) if text.is_valid else None)
                total.append(len(words))
                removed.append((begin, end))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), *span_list(removed)],
                ["row", "text", "n_words", "n_removed", "removed"],
            )

    return spliced(rows, spans, cut, docs, text_col, "string", results)


def _without(raw: bytes, words: list[bytes], begin: np.ndarray, end: np.ndarray, keep_spacing: bool) -> bytes:
    """The text without some runs of its words."""
    if not keep_spacing:
        keep = np.ones(len(words), bool)
        for a, b in zip(begin, end, strict=True):
            keep[a:b] = False
        return b" ".join(word for word, stays in zip(words, keep.tolist(), strict=True) if stays)
    if not len(begin):
        return raw
    gone, out, at, kept_to = set(), [], 0, 0
    for a, b in zip(begin.tolist(), end.tolist(), strict=True):
        gone.update(range(a, b))
    for number, word in enumerate(words):
        start = raw.index(word, at)
        at = start + len(word)
        if number in gone:
            out.append(raw[kept_to:start] if number - 1 not in gone else b"")
            kept_to = at
    return b"".join([*out, raw[kept_to:]])
