"""Byte-pair encoding and decoding of whole texts, long ones in parallel pieces.

A long text is halved until its pieces are short; the pieces are encoded in
different tasks, wherever the cuts fall. Two neighbours are then joined by
encoding a window around the cut again. The window grows until it agrees with
the left piece on a token before the cut and with the right piece on a token
after it. Whether two tokens may stand side by side depends on those two
alone, so from agreement to agreement the joined tokens are exactly those of
the undivided text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, packed, schema
from chartlake.llm.tokenizer import Remembered, WordPieces, read_definition, word_pieces

#: Texts longer than this many bytes are cut into halves of halves.
PIECE_BYTES = 16_384


class Encoder:
    """Encodes UTF-8 text to packed 32-bit ids, remembering words."""

    def __init__(self, pieces: WordPieces):
        self.words = Remembered(lambda word: np.array(pieces.ids(word.decode(errors="ignore")), np.int32).tobytes())

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


def halves(text: bytes, longest: int) -> list[bytes]:
    """The text cut in the middle, and again, until no piece is over ``longest`` bytes.

    A cut moves back to the start of a character.
    """
    pieces = [text]
    while max(map(len, pieces)) > longest:
        pieces = [half for piece in pieces for half in _cut(piece, len(piece) // 2)]
    return pieces


def _cut(text: bytes, at: int) -> tuple[bytes, bytes]:
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return text[:at], text[at:]


def join(encode: Encoder, a: tuple[bytes, bytes], b: tuple[bytes, bytes], reach: int = 32) -> tuple[bytes, bytes]:
    """Text and ids of two neighbouring pieces put together, each given as text and ids."""
    (left, left_ids), (right, right_ids) = a, b
    while reach < max(len(left), len(right)):
        before = _cut(left, max(0, len(left) - reach))[1]
        after = _cut(right, reach)[0]
        window = encode(before + after)
        # A token of the left part that the piece has, counted from its end, and the window has, counted from its start.
        alone = encode(before)
        head = _alike(alone, window)
        tail = _alike(alone, left_ids, from_end=True)
        alone_after = encode(after)
        tail_after = _alike(alone_after, window, from_end=True)
        head_after = _alike(alone_after, right_ids)
        starts, ends = len(alone) // 4 - tail, len(alone_after) // 4 - tail_after
        if head > starts and head_after > ends and starts + tail_after <= len(window) // 4:
            kept = len(left_ids) - 4 * tail
            return left + right, left_ids[:kept] + window[4 * starts : len(window) - 4 * tail_after] + right_ids[4 * ends :]
        reach *= 2
    return left + right, encode(left + right)


def _alike(a: bytes, b: bytes, from_end: bool = False) -> int:
    """How many ids two sequences share from the start, or from the end."""
    x, y = np.frombuffer(a, np.int32), np.frombuffer(b, np.int32)
    size = min(len(x), len(y))
    x, y = (x[len(x) - size :][::-1], y[len(y) - size :][::-1]) if from_end else (x[:size], y[:size])
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else size


def encode_in_halves(encode: Encoder, pieces: list[tuple[bytes, bytes]]) -> bytes:
    """Ids of a text from its pieces, joined pairwise up the tree."""
    while len(pieces) > 1:
        pairs = [join(encode, *pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0][1]


class Decoder:
    """Turns ids back into text as the tokenizer's own ``decode`` does, special tokens included."""

    def __init__(self, pieces: WordPieces):
        self.library = pieces.whole
        self.tokens = pa.array([pieces.whole.id_to_token(i) or "" for i in range(pieces.whole.get_vocab_size())])

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        if self.library.decoder is not None:
            return pa.array(self.library.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
        # Without a decoding step, a text is its tokens with spaces between.
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def _listed(ids: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(each) // 4 for each in ids])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _results(row: pa.Array, ids: list[bytes], decode: Decoder) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size with tokens and decoded text."""
    start, size = 0, 0
    for i, each in enumerate(ids):
        size += len(each)
        if size > 4_000_000 or i == len(ids) - 1:
            tokens = _listed(ids[start : i + 1])
            yield pa.RecordBatch.from_arrays([row.slice(start, i + 1 - start), tokens, decode(tokens)], ["row", "tokens", "decoded"])
            start, size = i + 1, 0


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The rows with ``tokens`` (ids) and ``decoded`` (the text they decode to) in place of the text.

    The result equals the tokenizer library's on the whole text, without added
    special tokens, truncation or padding. A null text counts as empty: no
    tokens and an empty decoded text. Input columns named ``tokens`` or
    ``decoded`` are replaced; repeated rows each keep their own result.
    """
    definition = read_definition(tokenizer_path)
    docs = docs.drop("tokens", "decoded")
    rows = docs.select(packed(docs, {text_col}).alias("row"), F.coalesce(column(text_col), F.lit("")).cast("binary").alias("text"))
    result = schema([rows.schema["row"]], "tokens array<int>, decoded string")

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(definition)
        encode, decode = Encoder(pieces), Decoder(pieces)
        for batch in batches:
            yield from _results(batch.column("row"), [encode(text.as_py()) for text in batch.column("text")], decode)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                pieces = halves(text.as_py(), piece_bytes)
                same = [batch.column(name).take(pa.array([i] * len(pieces))) for name in ("row", "text_hash", "copies")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], ["row", "text_hash", "copies", "number", "text"]
                )

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(word_pieces(definition))
        for batch in batches:
            ids = pa.array([encode(text.as_py()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(definition)
        encode, decode = Encoder(pieces), Decoder(pieces)

        def finish() -> Iterator[pa.RecordBatch]:
            ids = encode_in_halves(encode, held)
            for _ in range(copies):
                yield from _results(row, [ids], decode)

        held, row, copies = [], None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("number")[i].as_py() == 0:
                    if held:
                        yield from finish()
                    held, row, copies = [], batch.column("row").slice(i, 1), batch.column("copies")[i].as_py()
                held.append((batch.column("text")[i].as_py(), batch.column("ids")[i].as_py()))
        if held:
            yield from finish()

    size = F.octet_length("text")
    # Repeated rows are counted first, so that each key has one text and its pieces stay apart from others.
    long = rows.where(size > piece_bytes).groupBy("row", "text").agg(F.count(F.lit(1)).alias("copies"))
    long = long.select("row", F.xxhash64("text").alias("text_hash"), "copies", "text")
    piece = schema(long.schema.fields[:3], "number int, text binary")
    spread = long.mapInArrow(cut, piece).repartition("row", "text_hash", "number")
    encoded = spread.mapInArrow(encode_pieces, schema(piece.fields, "ids binary"))
    joined = encoded.repartition("row", "text_hash").sortWithinPartitions("row", "text_hash", "number").mapInArrow(put_together, result)
    done = rows.where(size <= piece_bytes).mapInArrow(short, result).unionByName(joined)
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name != text_col]
    return done.select(*kept, "tokens", "decoded")
