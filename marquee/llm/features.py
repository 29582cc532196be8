"""Hashed text features for linear models, computed once for each distinct word."""

from __future__ import annotations

import re
import zlib
from itertools import chain
from operator import eq

import numpy as np

KEPT_WORDS = 500_000
#: Turns the number of a feature into that of "three words share it".
SHARED = 0x9E3779B1
LETTERS = re.compile(r"[^\W\d_]+")


class CharacterKinds(dict):
    """For ``str.translate``: capitals become ``A``, other letters ``a``, digits ``0``; marks stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return kind


KINDS = CharacterKinds()
RUN = re.compile(r"(.)\1+")


class WordFeatures(dict):
    """Feature numbers of the words of a text: character n-grams and the word's shape.

    A word gives its letters in lower case whole, their first three to six
    characters, and its shape: runs of capitals, small letters and digits as one
    character each, marks as they are.  What three or more different words of a
    text share gives a feature of its own, and so does a pair of equal
    neighbouring words.  Numbers are hashes below ``2 ** bits``.
    """

    def __init__(self, bits: int):
        super().__init__()
        self.mask = (1 << bits) - 1

    def _number(self, name: str) -> int:
        return zlib.crc32(name.encode("utf-8", "surrogatepass")) & self.mask

    def __missing__(self, word: str) -> tuple[int, ...]:
        shape = RUN.sub(r"\1", word.translate(KINDS))
        names = {"shape " + shape}
        for letters in LETTERS.findall(word.lower()):
            names.add("word " + letters)
            names |= {"start " + letters[:k] for k in range(3, 7) if len(letters) >= k}
        numbers = tuple(map(self._number, names))
        if len(word) < 100:
            self[word] = numbers
        return numbers

    def of(self, text: str | None) -> np.ndarray:
        """The distinct feature numbers of a text, ascending; none for a null or empty text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        words = (text or "").split()
        found = np.fromiter(chain.from_iterable(map(self.__getitem__, set(words))), np.int64)
        numbers, times = np.unique(found, return_counts=True)
        shared = numbers[times > 2] * SHARED & self.mask
        pairs = sum(map(eq, words, words[1:]))
        again = [self._number(f"pairs {k}") for k in range(10 * pairs // max(1, len(words)) + (pairs > 0))]
        return np.union1d(np.union1d(numbers, shared), np.array(again, np.int64)).astype(np.int32)
