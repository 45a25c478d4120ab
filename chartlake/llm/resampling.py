"""Drawing documents that resemble a target: importance resampling over hashed word runs.

All runs of one to three words count as features, hashed into buckets. A bucket's
gain is the logarithm of how much more often the target has it than the corpus. A
document's weight is the sum over its features. Gumbel noise on the weights turns the
highest scores into a random draw without replacement, in proportion to the weights.

Separators are collapsed to single spaces first; overlapping matches of one pattern, which
starts at word boundaries only, then give the spans of the runs directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, stored

BUCKETS = 10_000
LONGEST_RUN = 3
# ASCII letters in lower case and digits stay, other ASCII bytes separate words, all other bytes are letters.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)" + rb"( [^ ]++)?" * (LONGEST_RUN - 1))


def run_buckets(text: bytes, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words in a UTF-8 text, and the bucket of every run of up to three words."""
    text = b" ".join(text.translate(_LETTERS).split())
    hashes, words = [], 0
    for match in _RUNS.finditer(text, overlapped=True):
        words += 1
        hashed = 0
        for word in match.groups():
            if word is None:
                break
            hashed = crc32(word, hashed)  # of the whole span up to here
            hashes.append(hashed)
    return words, (np.array(hashes, np.uint32) % buckets).astype(np.uint16)


def _hashed(docs: DataFrame, doc_id: Column, text_col: str) -> DataFrame:
    """``id``, ``n_words`` and the packed buckets of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_buckets(text.as_py() or b"") for text in batch.column("text")]
            columns = [batch.column("id"), pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "buckets"])

    rows = docs.select(doc_id.alias("id"), column(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, buckets binary")


def _bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows; every task counts its own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_py(), np.uint16), minlength=BUCKETS)
        held = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in hashed.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # at most one row a bucket
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's smoothed share of each bucket to the corpus's, rounded down."""
    n = len(corpus)
    of_corpus, of_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([floor(1000 * log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` in a hundred.

    Returns a row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn documents from 1 and is null for the
    others. Documents of under ``least_words`` words are neither drawn nor counted for the
    share. The noise hangs on seed and id alone, so a draw can be repeated.
    Null texts have no words; a null id draws its noise like an empty one; repeated rows are
    scored and drawn each on its own, ties going to the smaller id. An empty target
    makes frequent buckets unlikely and rare ones likely.
    """
    hashed = stored(_hashed(docs, column(id_col), text_col), "word-runs")
    gains = bucket_gains(_bucket_counts(hashed), _bucket_counts(_hashed(target, F.lit(0), text_col)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_py(), np.uint16) for packed in batch.column("buckets")]
            more = [pa.array([len(b) for b in found], pa.int64()), pa.array([int(gains[b].sum()) for b in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_words"), *more], ["id", "n_words", "n_features", "weight"])

    kind = hashed.schema["id"].dataType.simpleString()
    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = hashed.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).alias("score"), (F.col("n_words") >= least_words).alias("long_enough")
    )
    # Numbered within the parts of the whole order; the parts before each are added up below.
    ordered = scored.orderBy(F.desc("long_enough"), F.desc("score"), F.asc_nulls_first("id")).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "scored-documents")
    part = F.shiftright("at", 33)
    sizes = {row["part"]: row for row in ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("long_enough").alias("eligible")).collect()}
    most = percent * sum(row["eligible"] for row in sizes.values()) // 100
    before, starts = 0, []
    for number in sorted(sizes):  # one for each partition of the sort
        if before < most:
            starts.append((number, before))
        before += sizes[number]["n"]
    starts = docs.sparkSession.createDataFrame(starts, "part long, before long")
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("part", part).join(F.broadcast(starts), "part", "left").select(
        F.col("id").alias("doc_id"), "n_words", "n_features", "weight", "score", F.when(place <= most, place).alias("rank")
    )
