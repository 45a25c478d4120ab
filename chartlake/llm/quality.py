"""Quality rules: fixed counts per text, and a calibrated model of labelled quality.

The model is a logistic regression over hashed n-grams of words (one and two)
and of characters (two to four). Its raw scores are calibrated on labelled texts
it was not fitted on, so that the fixed threshold means a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chartlake.llm.rows import column, labelled_sample, packed, schema, unpacked
from chartlake.llm.tokenizer import Remembered

BUCKETS = 1 << 16
#: At most this many labelled rows of each class (poor, good) are used for training.
ROWS_PER_CLASS = (800, 2_000)
#: Texts less likely than this to be good are rejected.
LEAST_QUALITY = 0.3
FEWEST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 20, 30, 8
SYMBOLS = b"#*$%&|<>"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_buckets(word: bytes) -> set[int]:
    """Buckets of a word and of its character n-grams (as UTF-8), ends marked; case and symbols count."""
    marked = b"<" + word + b">"
    size = len(marked)
    found = {crc32(marked[i : i + n]) % BUCKETS for n in (2, 3, 4) for i in range(size - n + 1)}
    found.add(crc32(word) % BUCKETS)
    return found


def pair_buckets(words: list[bytes], known: Remembered) -> np.ndarray:
    """Buckets of neighbouring word pairs, from the words' own hashes."""
    hashes = np.fromiter((known[word][1] for word in words), np.int64, len(words))
    return (hashes[:-1] * 31 + hashes[1:]) % BUCKETS


@dataclass(frozen=True)
class Model:
    """Weights by bucket, and the line that turns raw scores into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def known(self) -> Remembered:
        weight = self.weights.tolist()
        return Remembered(lambda word: (sum(weight[b] for b in word_buckets(word)), crc32(word)))

    def raw(self, words: list[bytes], known: Remembered) -> float:
        if not words:
            return 0.0
        own = sum(known[word][0] for word in words)
        return (own + float(self.weights[pair_buckets(words, known)].sum())) / len(words)

    def probability(self, words: list[bytes], known: Remembered) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.raw(words, known) + self.offset, -60, 60))))


@dataclass(frozen=True)
class Sparse:
    """A matrix of few non-zero entries, as their rows, columns and values."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], self.shape[1])


def _logistic(x: Sparse, y: np.ndarray, used: np.ndarray, steps: int, penalty: float) -> np.ndarray:
    """Weights (the last one constant) fitted on the ``used`` rows by Nesterov's accelerated gradient descent."""
    count = int(used.sum())
    rate = 4 * count / (float((x.value[used[x.row]] ** 2).sum()) + count)
    weights = ahead = np.zeros(x.shape[1] + 1)
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x.times(ahead[:-1]) + ahead[-1], -60, 60)))
        error = np.where(used, chance - y, 0)
        moved = ahead - rate * (np.append(x.back(error), error.sum()) / count + penalty * ahead)
        ahead, weights = moved + step / (step + 3) * (moved - weights), moved
    return weights


def train(texts: list[str], good: np.ndarray) -> Model:
    """Fit on four fifths of the texts, calibrate on the rest.

    Every n-gram bucket seen has a weight. Shares are scaled to a common size,
    less so for rare buckets, which the penalty then keeps small.
    """
    known = Remembered(lambda word: (np.fromiter(word_buckets(word), np.int64), crc32(word)), limit=50_000)
    found, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
    for words in (text.encode().split() for text in texts):
        buckets = np.concatenate([*(known[word][0] for word in words), pair_buckets(words, known)]) if words else np.zeros(0, np.int64)
        seen, times = np.unique(buckets, return_counts=True)
        found.append(seen)
        shares.append(times / max(1, len(words)))
    fitted = np.arange(len(texts)) % 5 != 4
    owner = np.repeat(np.arange(len(texts)), [len(seen) for seen in found[1:]])
    bucket, share = np.concatenate(found), np.concatenate(shares)
    scale = 1 / np.sqrt(np.bincount(bucket, share**2 * fitted[owner], BUCKETS) / fitted.sum() + 1e-6)
    x = Sparse(owner, bucket, share * scale[bucket], (len(texts), BUCKETS))
    weights = _logistic(x, good, fitted, 150, 1e-3)
    raw = x.times(weights[:-1])[~fitted]
    unit = max(1e-9, float(raw.std())) if len(raw) else 1.0
    if len(set(good[~fitted].tolist())) == 2:
        rest = np.arange(len(raw))
        slope, offset = _logistic(Sparse(rest, 0 * rest, raw / unit, (len(raw), 1)), good[~fitted], rest >= 0, 500, 1e-3)
    else:
        slope, offset = unit, weights[-1]
    return Model(weights[:-1] * scale, float(slope / unit), float(offset))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        rows_per_class: tuple[int, int] = ROWS_PER_CLASS) -> Model:
    """Train on a bounded, repeatable sample of labelled documents; without both classes all texts pass."""
    texts, good = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_class)
    order = np.random.default_rng(3).permutation(len(texts))
    if len(set(good)) < 2:
        return Model(np.zeros(BUCKETS), 0.0, 60.0)
    return train([texts[i] for i in order], np.array(good)[order])


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that the text holds more than once."""
    windows = len(words) - REPEAT_WINDOW + 1
    if windows < 2:
        return 0
    x = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(windows, np.uint64)
    for i in range(REPEAT_WINDOW):
        mixed = mixed * _STEP + x[i : i + windows]
    _, which, times = np.unique(mixed, return_inverse=True, return_counts=True)
    steps = np.zeros(len(words) + 1, np.int64)
    hit = np.flatnonzero(times[which] > 1)
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + REPEAT_WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def measures(raw: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated windows."""
    lines = [line for line in raw.split(b"\n") if line.strip()]
    inside = len(raw) - len(raw.translate(None, _FOLLOWING)) if not raw.isascii() else 0
    return len(words), sum(map(len, words)) - inside, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


#: Bytes that continue a character in UTF-8.
_FOLLOWING = bytes(range(0x80, 0xC0))


def judge(docs: DataFrame, model: Model, text_col: str = "text", least: float = LEAST_QUALITY) -> DataFrame:
    """Add measures and a verdict to every row.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many repeated),
    ``quality`` (probability of being good) and ``kept``. They replace input
    columns of these names. Words stand between ASCII white space; a null text
    has none and fails.
    """
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, quality double, kept boolean"
    )
    names = [part.split()[0] for part in added.split(", ")]
    docs = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = model.known()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                raw = text.as_py() or b""
                words = raw.split()
                counts = measures(raw, words)
                failed = counts[0] < FEWEST_WORDS or 100 * counts[4] > MOST_REPEATED_PERCENT * counts[0]
                quality = model.probability(words, known)
                rows.append((*counts, failed, quality, not failed and quality >= least))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), _KINDS, strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *names])

    rows = docs.select(packed(docs, set()).alias("row"), column(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(each, schema([rows.schema["row"]], added)).select(*unpacked(docs, "row", {}), *names)


_KINDS = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
