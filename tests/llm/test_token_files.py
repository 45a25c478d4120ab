import os
import struct
from zlib import crc32

import pytest
import zstandard
from tokenizers import Tokenizer

from chartlake.llm import token_files
from chartlake.session import scratch_path


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture()
def written(spark, data_root, vocabulary, odd_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("-1 - doc_id AS doc_id", "text")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    folder = scratch_path(spark, "token-files-test")
    return folder, docs, token_files.write_tokens(docs, folder, vocabulary, end_id=1)


def unpacked(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def test_round_trip_equals_the_library(spark, written, library):
    folder, docs, _ = written
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    texts = {}
    for doc_id, text in docs.collect():
        texts.setdefault(doc_id, []).append(library(text))
    position = 0
    for row in rows:
        ids = unpacked(row.ids)
        texts[row.doc_id].remove(ids)
        assert (row.start, row.n_tokens) == (position, len(ids))
        position += len(ids)
    assert not any(texts.values())
    order = [row.doc_id for row in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i))


def test_single_documents(spark, written, library):
    folder, docs, _ = written
    got = token_files.read_tokens(spark, folder, [5, -3, 10**12]).collect()
    assert sorted((r.doc_id, crc32(r.ids)) for r in got) == sorted(
        (r.doc_id, crc32(struct.pack(f"<{len(ids)}I", *ids))) for r in docs.where("doc_id in (5, -3)").collect() for ids in [library(r.text)]
    )


def test_files_are_plain_zstandard_and_damage_is_noticed(spark, written, tmp_path):
    path = written[2].orderBy("part").first().path.removeprefix("file:")
    packed = open(path, "rb").read()
    with open(path, "rb") as file:
        tokens = token_files.TokenFile(file, len(packed))
        whole = b"".join(tokens.read(place) for place in range(len(tokens.frames)))
        start = int(tokens.starts[len(tokens.frames) - 1])
    assert zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read() == whole
    other = zstandard.ZstdCompressor().compress(bytes(int(tokens.frames["plain"][-1])))
    size = int(tokens.frames["packed"][-1])
    damaged = tmp_path / "damaged.zst"
    damaged.write_bytes(packed[:start] + other[:size].ljust(size, b"\0") + packed[start + size :])
    with open(damaged, "rb") as file, pytest.raises((token_files.DamagedFile, zstandard.ZstdError)):
        token_files.TokenFile(file, len(packed)).read(len(tokens.frames) - 1)


def test_an_empty_table_gives_no_files(spark, no_docs, vocabulary):
    folder = scratch_path(spark, "token-files-test")
    assert token_files.write_tokens(no_docs, folder, vocabulary).count() == 0
    assert token_files.read_tokens(spark, folder).count() == 0
