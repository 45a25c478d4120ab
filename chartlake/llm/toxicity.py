"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's vector is the mean of embeddings of its character n-grams, a text's
vector the mean over its words, and a linear softmax turns that into two class
probabilities. Embeddings and softmax are trained together, so that a
misspelling never seen in training still shares most n-grams with the word it hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.llm.rows import column, labelled_sample, packed, schema, unpacked
from chartlake.llm.tokenizer import Remembered

BUCKETS = 1 << 16
DIMENSIONS = 8
#: At most this many labelled rows of each class (clean, toxic) are used for training.
ROWS_PER_CLASS = (4_000, 1_500)
#: A subword whose share of texts differs between the classes by this many standard
#: errors counts half; ``SHARPNESS`` says how fast that weight rises with the evidence.
HALF_TRUSTED, SHARPNESS = 4.0, 6


def words_of(text: str) -> list[str]:
    return text.lower().split()


def subwords(word: str) -> set[int]:
    """Buckets of the word's character n-grams of 3 to 5, with its ends marked, and of itself."""
    marked = f"<{word}>".encode()
    size = len(marked)
    found = {crc32(marked[i : i + n]) % BUCKETS for n in (3, 4, 5) for i in range(size - n + 1)}
    found.add(crc32(marked) % BUCKETS)
    return found


@dataclass(frozen=True)
class Model:
    """What scoring needs: each known bucket's embedding already projected on the toxic class."""

    pull: dict[int, float]
    bias: float

    def word(self, word: str) -> float:
        """The mean over the word's subwords."""
        buckets = subwords(word)
        return sum(map(self.pull.get, buckets, repeat(0.0))) / len(buckets)

    def score(self, words: list[str], known: Remembered) -> float:
        mean = sum(map(known.__getitem__, words)) / len(words) if words else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -60, 60))))


def features(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its buckets and their weights in the mean of word vectors."""
    known = Remembered(lambda word: np.fromiter(subwords(word), np.int32), limit=50_000)
    out = []
    for text in texts:
        parts = [known[word] for word in words_of(text)]
        sizes = np.array([len(part) for part in parts], np.int64)
        buckets, where = np.unique(np.concatenate([np.zeros(0, np.int32), *parts]), return_inverse=True)
        weights = np.bincount(where, np.repeat(1 / sizes, sizes), len(buckets)) / max(1, len(parts))
        out.append((buckets, weights.astype(np.float32)))
    return out


def trust(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray) -> np.ndarray:
    """For every bucket a weight from 0 to 1: how clearly its share of texts differs between the classes.

    It regularises training. A rare subword keeps its embedding, but a few texts move it little.
    """
    with_toxic, with_clean = (
        np.bincount(np.concatenate([row[0] for row, label in zip(rows, toxic, strict=True) if label == wanted]), minlength=BUCKETS)
        for wanted in (1, 0)
    )
    n1, n0 = int(toxic.sum()), int((1 - toxic).sum())
    pooled = (with_toxic + with_clean + 1) / (n1 + n0 + 2)
    gap = np.abs(with_toxic / n1 - with_clean / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n0))
    return gap**SHARPNESS / (gap**SHARPNESS + HALF_TRUSTED**SHARPNESS)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 10, rate: float = 0.02, batch: int = 64, gain: float = 100.0) -> Model:
    """Fit embeddings and softmax together by Adam on the cross-entropy of whole texts.

    Every subword seen has an embedding; a step updates those of its own texts.
    ``gain`` scales text vectors, as a few telling words weigh little in a mean.
    """
    rng = np.random.default_rng(7)
    rows = features(texts)
    scale = gain * trust(rows, toxic)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = np.vstack([rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros((1, 2))])
    moments = [np.zeros_like(parameter) for parameter in (embedding, embedding, softmax, softmax)]
    column_of = np.zeros(BUCKETS, np.int64)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            found = np.concatenate([rows[i][0] for i in chosen])
            column_of[found] = 1
            used = np.flatnonzero(column_of)
            column_of[used] = np.arange(len(used))
            shares = np.zeros((len(chosen), len(used)))
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            shares[owner, column_of[found]] = np.concatenate([rows[i][1] for i in chosen]) * scale[found]
            column_of[used] = 0
            mean = np.hstack([shares @ embedding[used], np.ones((len(chosen), 1))])
            logits = mean @ softmax
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), toxic[chosen]] -= 1
            error /= len(chosen)
            slopes = (shares.T @ (error @ softmax[:-1].T), mean.T @ error)
            step += 1
            now = rate * (1 - epoch / epochs)
            for k, (parameter, slope, part) in enumerate(zip((embedding, softmax), slopes, (used, slice(None)), strict=True)):
                first, second = moments[2 * k], moments[2 * k + 1]
                first[part] += 0.1 * (slope - first[part])
                second[part] += 0.01 * (slope**2 - second[part])
                parameter[part] -= now * (first[part] / (1 - 0.9**step)) / (np.sqrt(second[part] / (1 - 0.99**step)) + 1e-8)
    pull = scale * (embedding @ (softmax[:-1, 1] - softmax[:-1, 0]))
    seen = np.unique(np.concatenate([row[0] for row in rows]))
    return Model(dict(zip(seen.tolist(), pull[seen].tolist(), strict=True)), float(softmax[-1, 1] - softmax[-1, 0]))


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    rows_per_class: tuple[int, int] = ROWS_PER_CLASS,
) -> Model:
    """Train on a bounded, repeatable sample of labelled documents.

    Without labelled texts of both classes nothing can be learnt, and every text scores 0.
    """
    texts, toxic = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_class)
    return train(texts, np.array(toxic)) if len(set(toxic)) == 2 else Model({}, -60.0)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that each whole text is toxic.

    Null and empty texts get the model's score for no words. An input column
    named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most BUCKETS numbers

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = Remembered(model.word)
        for batch in batches:
            scores = [model.score(words_of(text.as_py() or ""), known) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    rows = docs.select(packed(docs, set()).alias("row"), column(text_col).alias("text"))
    return rows.mapInArrow(each, schema([rows.schema["row"]], "score double")).select(*unpacked(docs, "row", {}), "score")
