"""Removing byte strings that occur more than once in a corpus, by sorting suffixes.

Repeated windows of bytes are gathered by anchor (see ``repeats``). The suffixes that
start a window are then merge-sorted, and equal windows end up side by side. Two
suffixes are compared through prefix hashes: a polynomial hash of any slice
costs one subtraction, so a binary search finds how far two suffixes agree in
logarithmically many steps instead of byte by byte. Neighbours found equal
are compared by their bytes, so a hash collision removes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from chartlake.llm.repeats import (
    SPLIT_ABOVE, PrefixHash, Unit, compare, keyed, merged, powers, repeated, span_list, spans_by_document, spliced,
)


class Suffixes:
    """Order of suffixes of a text by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int, unit: Unit):
        self.bytes = np.frombuffer(text, np.uint8)
        self.depth = depth
        symbols = unit.hashes(text)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        self.up = powers(PrefixHash.BASE, len(symbols) + 1)
        np.cumsum(symbols * self.up[:-1], out=self.sums[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many leading bytes each pair of suffixes shares, by binary search over hashes."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        scale_a, scale_b = self.up[b], self.up[a]
        while step:
            i, j = a + shared, b + shared
            inside = shared + step <= self.depth
            i2, j2 = np.where(inside, i + step, i), np.where(inside, j + step, j)
            equal = (self.sums[i2] - self.sums[i]) * scale_a == (self.sums[j2] - self.sums[j]) * scale_b
            shared += np.where(inside & equal, step, 0)
            step >>= 1
        return shared

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` where they agree to the full depth."""
        shared = self.common(a, b)
        full = shared == self.depth
        last = len(self.bytes) - 1
        return np.where(full, ties, self.bytes[np.minimum(a + shared, last)] < self.bytes[np.minimum(b + shared, last)])

    def sort(self, starts: np.ndarray, bucket: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge-sort suffixes within buckets, all buckets at once.

        ``bucket`` is where each suffix's bucket begins in ``starts``, ``size``
        how many it holds. Runs double in each pass; a suffix finds its place
        in the merged run by binary search in the neighbouring run.
        """
        starts, width = starts.copy(), 1
        active = np.flatnonzero(size > width)
        while len(active):
            first, count = bucket[active], size[active]
            place = active - first
            run = place // width
            from_ = np.minimum((run ^ 1) * width, count)
            low, high = from_.copy(), np.minimum(from_ + width, count)
            own, left = starts[active], run % 2 == 0
            lane = np.flatnonzero(low < high)
            while len(lane):
                middle = (low[lane] + high[lane]) // 2
                other = starts[first[lane] + middle]
                smaller = self.before(other, own[lane], ~left[lane])
                low[lane] = np.where(smaller, middle + 1, low[lane])
                high[lane] = np.where(smaller, high[lane], middle)
                lane = lane[low[lane] < high[lane]]
            merged_place = (run // 2) * 2 * width + (place - run * width) + (low - from_)
            starts[first + merged_place] = own
            width *= 2
            active = active[count > width]
        return starts

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pairs of suffixes agree in their first ``depth`` bytes, read byte by byte."""
        equal = np.ones(len(a), bool)
        reach = np.arange(self.depth)
        for at in range(0, len(a), 4096):
            part = slice(at, at + 4096)
            equal[part] = (self.bytes[a[part, None] + reach] == self.bytes[b[part, None] + reach]).all(axis=1)
        return equal


def repeated_windows(unit: Unit):
    """A solver that flags windows whose bytes also occur elsewhere in the shard."""

    def solve(texts: list[bytes], run: np.ndarray, lead: np.ndarray, group: np.ndarray) -> np.ndarray:
        begin = np.cumsum(run + unit.window - 1) - (run + unit.window - 1)
        owner = np.repeat(np.arange(len(run)), run)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(run) - run, run)
        # Equal windows have their anchor in the same place, so only those are sorted together.
        bucket_of = group[owner].astype(np.int64) * unit.window + (lead[owner] - offset)
        order = np.argsort(bucket_of, kind="stable")
        sorted_bucket = bucket_of[order]
        edge = np.flatnonzero(np.concatenate(([True], sorted_bucket[1:] != sorted_bucket[:-1])))
        sizes = np.diff(np.append(edge, len(order)))
        starts = (begin[owner] + offset)[order]
        suffixes = Suffixes(b"".join(texts), unit.window, unit)
        ranked = suffixes.sort(starts, np.repeat(edge, sizes), np.repeat(sizes, sizes))
        inside = np.flatnonzero(sorted_bucket[1:] == sorted_bucket[:-1])
        a, b = ranked[inside], ranked[inside + 1]
        alike = suffixes.common(a, b) == unit.window
        a, b = a[alike], b[alike]
        true = suffixes.same(a, b)
        covered = np.zeros(len(suffixes.bytes), bool)
        covered[a[true]] = covered[b[true]] = True
        return covered[begin[owner] + offset]

    return solve


def remove_repeated_bytes(
    docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text", split_above: int = SPLIT_ABOVE
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    All copies go, the first included; matches never cross documents and may
    overlap. Strings are judged on the input, not on what is left.

    Returns the input's columns with the text replaced by its remaining bytes
    (binary, since a cut may fall inside a character), plus ``n_bytes``,
    ``n_removed`` and ``removed`` (byte spans, end exclusive). Input columns of
    these names are replaced. A null text has no bytes and stays null.
    Repeated rows are copies of each other like any other rows.
    """
    unit = Unit(words=False, window=window, gram=max(1, window // 6))
    results = StructType.fromDDL("n_bytes long, n_removed long, removed array<struct<start:bigint,end:bigint>>")
    rows = keyed(docs, id_col, text_col, results)
    found = repeated(rows, unit)
    edges = compare(found, rows, unit, repeated_windows(unit), earlier_only=False, split_above=split_above)
    spans = spans_by_document(found, edges, unit, earlier_only=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed = [], [], []
            for text, covered in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = text.as_py()
                begin, end = merged(covered, len(raw or b""))
                sides = zip([0, *end.tolist()], [*begin.tolist(), len(raw or b"")], strict=True)
                kept.append(None if raw is None else b"".join([raw[a:b] for a, b in sides]))
                total.append(len(raw or b""))
                removed.append((begin, end))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(total, pa.int64()), *span_list(removed)],
                ["row", "text", "n_bytes", "n_removed", "removed"],
            )

    return spliced(rows, spans, cut, docs, text_col, "binary", results)
