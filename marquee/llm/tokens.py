"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

Public tokenizer files split a text into short pieces before they look for
tokens, and no token crosses white space in front of a word.  So a text's ids
are the ids of its words in order, and a word that comes back needs no second
encoding.  That is many times faster than encoding every text in full.
"""

from __future__ import annotations

import os
import re
from functools import cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer

SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with one blank before it (letters before a comma or full stop come alone), white space up to the last one
#: before a word, or that last one.
WORDS = re.compile(rf" ?[^\W\d_]++(?=[.,])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Distinct words kept at a time; beyond it the memory starts anew.
KEPT_WORDS = 1_500_000


class WordMemory(dict):
    """Ids of words as little-endian bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer, code: str):
        self.tokenizer, self.code = tokenizer, code

    def encoded(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}{self.code}", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encoded(word)
        if len(word) < 100:
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as the tokenizer's own ``encode`` without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.memory = WordMemory(self.tokenizer, "H" if self.width == 2 else "I")
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: str | None) -> bytes:
        """The ids of a text (null: none), each as ``width`` little-endian bytes."""
        if len(self.memory) > KEPT_WORDS:
            self.memory.clear()
        if text and any(mark in text for mark in self.marks):  # such a mark ends the white space before it
            return self.memory.encoded(text)
        return b"".join(map(self.memory.__getitem__, WORDS.findall(text or "")))


@cache
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def wide(ids: bytes, width: int) -> bytes:
    """The same ids with four bytes each."""
    return ids if width == 4 else np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Where a tokenizer file lies: in ``folder``, else in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
