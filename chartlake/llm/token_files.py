"""Token ids on disk: one zstandard frame for each document, found through a table at the file's end.

A file holds, in ascending order of document id:

- a zstandard frame for each document, its ids as little-endian unsigned
  32-bit integers;
- a skippable frame with the document ids: how many are null, then the
  others as little-endian signed 64-bit integers;
- the seek table of the public seekable format: a skippable frame with the
  compressed size, plain size and checksum (lower half of XXH64) of every
  frame before it.

A plain ``zstd -d`` gives all ids in a row. A reader that wants single documents
fetches the table, then only their frames. ``files.parquet`` in the same folder
lists the finished files; what a lost or repeated task left behind is not in it.
"""

from __future__ import annotations

import re
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.bpe import Encoder
from chartlake.llm.rows import column
from chartlake.llm.tokenizer import Remembered, WordPieces, read_definition, word_pieces
from chartlake.session import with_known_size
from chartlake.sources.fs import filesystem_for

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_BUFFER = 4 << 20
#: Bytes of ids handed on at a time.
_BATCH = 8 << 20
FILES = "files.parquet"
FILES_SCHEMA = "part int, path string, first_id long, last_id long, n_documents long, n_tokens long"
# Characters that are cased, composed and classed alike in every Unicode version.
_UNCOMMON = re.compile(r"[^\t\n\r -~\xa1-\xac\xae-įı-ɏ]")


class DamagedFile(ValueError):
    """A frame or table does not read as it was written."""


class TextEncoder:
    """Packed ids of a whole text, merging each distinct pre-token once."""

    def __init__(self, pieces: WordPieces):
        self.pieces, self.by_word = pieces, Encoder(pieces)
        self.tokens = Remembered(self._merged)

    def _merged(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.pieces.letters)
        return np.array([token.id for token in self.pieces.whole.model.tokenize(letters)], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if (not text.isascii() or not text.isprintable()) and _UNCOMMON.search(text) or any(t in text for t in self.pieces.special):
            return self.by_word(text.encode())
        return b"".join(map(self.tokens.__getitem__, self.pieces.pattern.findall(text.lower())))


class TokenFileWriter:
    """Writes one file; documents come in ascending order of id, null ids first."""

    def __init__(self, out):
        self.out, self.ids, self.nulls, self.frames = out, [], 0, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.frames.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        if doc_id is None:
            self.nulls += 1
        else:
            self.ids.append(doc_id)

    def finish(self) -> None:
        held = struct.pack("<Q", self.nulls) + np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(held)) + held)
        frames = np.array([*self.frames, (8 + len(held), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
        table = frames.tobytes() + _FOOTER.pack(len(frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)


class TokenFile:
    """Reads one file: its tables at once, its documents when asked for."""

    def __init__(self, file, size: int):
        self.file = file
        n, flags, magic = _FOOTER.unpack(self._at(size - _FOOTER.size, _FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS or not n:
            raise DamagedFile("no seek table with checksums at the end of the file")
        table = size - _FOOTER.size - n * _ENTRY.itemsize
        frames = np.frombuffer(self._at(table, n * _ENTRY.itemsize), _ENTRY)
        self.frames = frames[:-1]
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        #: Ids before each document within the file.
        self.ids_before = np.concatenate([[0], np.cumsum(self.frames["plain"] // 4, dtype=np.int64)])
        held = self._at(int(self.starts[-1]) + 8, int(frames["packed"][-1]) - 8)
        self.nulls = struct.unpack_from("<Q", held)[0]
        self.doc_ids = np.frombuffer(held, "<i8", offset=8)
        if self.nulls + len(self.doc_ids) != len(self.frames):
            raise DamagedFile("document ids and frames differ in number")

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def places(self, doc_id: int) -> range:
        """The documents of this id, mostly one or none."""
        return range(self.nulls + bisect_left(self.doc_ids, doc_id), self.nulls + bisect_right(self.doc_ids, doc_id))

    def doc_id(self, place: int) -> int | None:
        return None if place < self.nulls else int(self.doc_ids[place - self.nulls])

    def read(self, place: int) -> bytes:
        """The ids of one document; only its own frame is read and decompressed."""
        frame = self.frames[place]
        plain = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[place]), int(frame["packed"])), max_output_size=int(frame["plain"]))
        if len(plain) != frame["plain"] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != frame["checksum"]:
            raise DamagedFile(f"checksum of document {self.doc_id(place)} differs")
        return plain


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and write the ids to files below the new ``folder``; return the list of files.

    Ids equal the tokenizer library's on the whole text, without added special
    tokens or truncation; ``end_id`` is appended to each document. Documents are in
    ascending order of ``id_col`` (an integer), also from file to file. A null
    text counts as empty; null ids come first; each repeated row is a document
    of its own, ordered by a hash of the text. An empty table gives no files.
    """
    definition = read_definition(tokenizer_path)
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch for batch in batches if batch.num_rows)
        if (batch := next(batches, None)) is None:
            return
        encode, part = TextEncoder(word_pieces(definition)), TaskContext.get().partitionId()
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex[:12]}.zst"
        fs, inner = filesystem_for(path)
        fs.create_dir(inner.rpartition("/")[0], recursive=True)
        with fs.open_output_stream(inner, compression=None, buffer_size=_BUFFER) as out:
            writer = TokenFileWriter(out)
            while batch is not None:
                for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                    writer.add(doc_id, encode(text.as_py() or "") + end)
                batch = next(batches, None)
            writer.finish()
        tokens = sum(plain for _, plain, _ in writer.frames) // 4
        ids = writer.ids or [None]
        row = {"part": part, "path": path, "first_id": ids[0], "last_id": ids[-1], "n_documents": len(writer.frames), "n_tokens": tokens}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), *[(name, pa.int64()) for name in list(row)[2:]]]))

    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange(F.asc_nulls_first("id"), "tie").sortWithinPartitions(F.asc_nulls_first("id"), "tie")
    ordered.select("id", "text").mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/{FILES}")
    return docs.sparkSession.read.schema(FILES_SCHEMA).parquet(f"{folder}/{FILES}")


def read_tokens(spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents from the files below ``folder``: ``doc_id``, ``start``, ``n_tokens`` and packed ``ids``.

    ``start`` counts the ids of all documents before it. With ``doc_ids``, only
    files that may hold them are opened, and only their own frames are read. A
    frame that does not match its checksum fails the read.
    """
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/{FILES}")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # a row for each file
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    if wanted is not None:
        files = files.where(F.exists(F.array(*map(F.lit, wanted)).cast("array<long>"), lambda i: i.between(F.col("first_id"), F.col("last_id"))))
    files = with_known_size(files, "token-files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                yield from _documents(path, before, wanted)

    tasks = max(1, files.count())
    return files.select("path", "before").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(path: str, before: int, wanted: list[int] | None) -> Iterator[pa.RecordBatch]:
    fs, inner = filesystem_for(path)
    with fs.open_input_file(inner) as file:
        tokens = TokenFile(file, file.size())
        places = range(len(tokens.frames)) if wanted is None else [place for doc_id in wanted for place in tokens.places(doc_id)]
        rows, size = [], 0
        for place in places:
            ids = tokens.read(place)
            rows.append((tokens.doc_id(place), before + int(tokens.ids_before[place]), len(ids) // 4, ids))
            size += len(ids) + 100
            if size > _BATCH:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())], list(kinds))
