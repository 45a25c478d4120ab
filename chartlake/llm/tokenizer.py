"""Byte-pair tokens of single words, for tokenizers whose tokens never cross white space.

White space always ends a pre-token here, so a text's tokens are those of its
words in turn, and each distinct word needs to be merged once per worker.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import regex

#: Distinct words remembered per worker before starting over.
REMEMBERED = 600_000


class WordPieces:
    """Splits words into pre-tokens and tokens exactly as the tokenizer file says."""

    def __init__(self, definition: str):
        # The library must not start threads of its own inside a task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        config = json.loads(definition)
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [token["content"] for token in config["added_tokens"]]
        split, byte_level = config["pre_tokenizer"]["pretokenizers"]
        if config["model"]["type"] != "BPE" or split["behavior"] != "Removed" or byte_level["type"] != "ByteLevel":
            raise ValueError("expected a BPE tokenizer that splits by a pattern and drops white space")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()

    def pretokens(self, word: str) -> list[str] | None:
        """The word's pre-tokens in byte letters, or None where only the library can tell.

        The pattern is applied here for characters up to U+024F, whose classes
        are the same in every Unicode version; special tokens are left to the library.
        """
        text = self.whole.normalizer.normalize_str(word)
        if max(text, default="") > "\u024f" or not text.isprintable() or any(token in word for token in self.special):
            return None
        found = self.pattern.findall(text)
        return found if text.isascii() else [piece.encode().decode("latin-1").translate(self.letters) for piece in found]

    def ids(self, word: str) -> list[int]:
        pieces = self.pretokens(word)
        if pieces is None:
            return self.whole.encode(word, add_special_tokens=False).ids
        return [token.id for piece in pieces for token in self.whole.model.tokenize(piece)]


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for U+0100 onwards.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in plain)
    return {byte: chr(byte) for byte in plain} | {byte: chr(0x100 + n) for n, byte in enumerate(others)}


@lru_cache(maxsize=2)
def word_pieces(definition: str) -> WordPieces:
    """One instance per worker and tokenizer."""
    return WordPieces(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, read where the job is planned and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Remembered(dict):
    """Results by word, computed on first use; starts over when full."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = self.compute(word)
        return value
