import os
import random

import numpy as np
import pytest

from chartlake.llm.bpe import Encoder, encode_in_halves, encode_texts, halves
from chartlake.llm.token_counts import count_tokens
from chartlake.llm.tokenizer import read_definition, word_pieces


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_halves_join_to_the_library_s_tokens(vocabulary):
    pieces = word_pieces(read_definition(vocabulary))
    encode, rng = Encoder(pieces), random.Random(4)
    symbols = ["a", "th", "in", "'", "'s", "1", "..", "É", "\u0301", "Σ", "中", " ", "\n", "\u00a0", "<|endoftext|>", "<|", "\x1c", "한", "😀", "ll"]
    for case in range(400):
        some = symbols if case % 2 else rng.sample(symbols, 4)
        text = "".join(rng.choice(some) for _ in range(rng.randint(1, 400)))
        parts = [(part, encode(part)) for part in halves(text.encode(), 50)]
        assert np.frombuffer(encode_in_halves(encode, parts), np.int32).tolist() == pieces.whole.encode(text, add_special_tokens=False).ids


def test_odd_rows_encode_decode_and_count_as_the_library_does(odd_docs, no_docs, vocabulary):
    library = word_pieces(read_definition(vocabulary)).whole
    texts = {r.row: r.text or "" for r in odd_docs.collect()}
    counted = {r.row: (r.n_bytes, r.n_tokens) for r in count_tokens(odd_docs, vocabulary).collect()}
    encoded = {r.row: r for r in encode_texts(odd_docs, vocabulary, piece_bytes=1_000).collect()}
    assert len(encoded) == len(texts)
    for row, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoded[row].tokens == ids and encoded[row].decoded == library.decode(ids, skip_special_tokens=False)
        assert counted[row] == (len(text.encode()), len(ids)) and encoded[row].doc == "mine"
    assert encode_texts(no_docs, vocabulary).count() == count_tokens(no_docs, vocabulary).count() == 0
