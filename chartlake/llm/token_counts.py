"""Counting tokens without merging the words a vocabulary already holds whole.

Most pre-tokens of ordinary text are single tokens. Which vocabulary strings
are, is proved once when the job is planned: each is encoded alone, and kept if
exactly one token comes back. Pre-tokens among them count as one; only the
others go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, packed, schema, unpacked
from chartlake.llm.tokenizer import Remembered, WordPieces, read_definition, word_pieces


def whole_tokens(pieces: WordPieces) -> frozenset[str]:
    """Vocabulary strings that, as a pre-token of their own, encode to one token."""
    model, suffix = pieces.whole.model, pieces.whole.model.end_of_word_suffix or ""
    strings = {token.removesuffix(suffix) for token in pieces.whole.get_vocab(with_added_tokens=False)}
    return frozenset(string for string in strings if string and len(model.tokenize(string)) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row.

    Counts equal the tokenizer library's on the whole text, without added
    special tokens or truncation; special strings in a text count as the library
    reads them. A null text counts as empty. Input columns of these names are replaced.
    """
    definition = read_definition(tokenizer_path)
    whole = whole_tokens(word_pieces(definition))
    docs = docs.drop("n_bytes", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = word_pieces(definition)

        def tokens(word: bytes) -> int:
            text = word.decode()
            if (found := pieces.pretokens(text)) is None:
                return len(pieces.ids(text))
            return sum(1 if piece in whole else len(pieces.whole.model.tokenize(piece)) for piece in found)

        known = Remembered(tokens)
        for batch in batches:
            counts = [sum(map(known.__getitem__, (text.as_py() or b"").split())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["row", "n_bytes", "n_tokens"])

    text = column(text_col).cast("binary")
    rows = docs.select(packed(docs, set()).alias("row"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, schema(rows.schema.fields[:2], "n_tokens long"))
    return counted.select(*unpacked(docs, "row", {}), "n_bytes", "n_tokens")
