"""SentencePiece encoding and decoding by one automaton over all pieces.

An Aho-Corasick automaton reads a text once and names, at each position, every
piece that ends there (its output links lead from the longest to the shortest).
A Viterbi pass relaxes the best way to that position from each of them.  What
is best depends on the model file:

* a unigram model wants the highest sum of scores;
* a pair-merging (BPE) model has one result for each text, which merging in
  order of score would give.  A piece may follow the best way to its start only
  if merging those two pieces' text alone gives the same two pieces, and just
  one piece can at each position.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import sentencepiece_model_pb2

from marquee.llm.tokens import tokenizer_path
from marquee.tables import load_table

BLANK = "▁"  # stands for a blank inside pieces
#: Words and pairs of pieces remembered at a time; about 250 MB in each Python worker.
KEPT_WORDS = 600_000
KEPT_PAIRS = 500_000


class PieceModel(dict):
    """Encodes and decodes by a SentencePiece model; as a dict it keeps the ids of words it has met."""

    def __init__(self, path: str):
        super().__init__()
        self.normalizer = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.merging = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.texts = [p.piece.replace(BLANK, " ") for p in model.pieces]
        self.bytes = {i: int(p.piece[3:5], 16) for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.silent = {i for i, p in enumerate(model.pieces) if p.type == kinds.CONTROL}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        fixed = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.USER_DEFINED}
        scores = [s for _, s in normal.values()]
        self.unknown_score = min(scores, default=0.0) - 10
        if not self.merging:
            normal |= {p: (i, len(p.encode()) * max(scores, default=0.0) - 0.1) for p, i in fixed.items()}
            fixed = {}
        self.normal, self.fixed = normal, fixed
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(fixed, key=len, reverse=True))) + ")") if fixed else None
        whole = any(BLANK in p.lstrip(BLANK) for p in [*normal, *fixed])
        self.words = re.compile(".+" if whole else self._word_pattern(), re.DOTALL)
        self.automaton = ahocorasick.Automaton()
        for p, (i, score) in normal.items():
            self.automaton.add_word(p, (len(p), i, score, p))
        self.automaton.make_automaton()
        self.characters = {p for p in normal if len(p) == 1}
        #: Whether merging leaves two pieces as they are; with "" in front, whether it builds the second at all.
        self.pairs: dict[tuple[str, str], bool] = {}

    def _word_pattern(self) -> str:
        """Cuts a text at blanks, around line ends and before the mark that closes a word, where no piece crosses."""
        several = [p for p in [*self.normal, *self.fixed] if len(p) > 1]
        ends = "\n" if self.byte_ids and not any("\n" in p for p in several) else ""
        marks = ".,;:!?" if self.merging else ""
        joined = {a for p in several for a, b in zip(p, p[1:]) if b in marks and a.isalnum()}
        word = rf"{BLANK}*[^{BLANK}{ends}]+|{BLANK}+" + (f"|{ends}" if ends else "")
        return rf"{BLANK}*[^\W\d_{''.join(sorted(joined))}]++(?=[{marks}])|{word}" if marks else word

    def merged(self, text: str) -> list[str]:
        """The pieces that merging neighbours leaves, best score first, then leftmost."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                found = self.normal.get(parts[k] + parts[k + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        known = self.pairs[pair] = self.merged("".join(pair)) == [p for p in pair if p]
        return known

    def merged_pieces(self, text: str) -> list[tuple[int, str]]:
        """:meth:`best_pieces` for a merging model and a text whose characters are all pieces."""
        last, ids, known = [""] + [None] * len(text), [0] * (len(text) + 1), self.pairs.get
        for end, (length, i, _, piece) in self.automaton.iter(text):
            end += 1
            if last[end] is None and (before := last[end - length]) is not None:
                pair = before, piece
                apart = known(pair)
                if self._stay_apart(pair) if apart is None else apart:
                    last[end], ids[end] = piece, i
        out, at = [], len(text)
        while at:
            out.append((ids[at], last[at]))
            at -= len(last[at])
        return out[::-1]

    def best_pieces(self, text: str) -> list[tuple[int, str]]:
        """``(id, text)`` of the best pieces, by one pass over ``text``; -1 stands for a character without a piece."""
        if self.merging and self.characters.issuperset(text):
            return self.merged_pieces(text)
        n = len(text)
        score, came = [0.0] + [None] * n, [None] * (n + 1)
        ends: list[list] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(text):
            ends[end].append(piece)
        for end, found in enumerate(ends):
            if not found or found[-1][0] > 1:
                found.append((1, -1, self.unknown_score, text[end]))
            for length, i, gain, piece in found:
                start = end + 1 - length
                if score[start] is None:
                    continue
                if self.merging:
                    pair = came[start][2] if came[start] else "", piece
                    apart = self.pairs.get(pair)
                    if self._stay_apart(pair) if apart is None else apart:
                        score[end + 1], came[end + 1] = 0.0, (start, i, piece)
                        break
                elif score[end + 1] is None or score[start] + gain > score[end + 1]:
                    score[end + 1], came[end + 1] = score[start] + gain, (start, i, piece)
        out, at = [], n
        while at:
            at, i, piece = came[at]
            out.append((i, piece))
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        ids: list[int] = []
        for k, part in enumerate(self.cut.split(word) if self.cut else [word]):
            if k % 2:
                ids.append(self.fixed[part])
                continue
            was_unknown = False
            for i, piece in self.best_pieces(part):
                if i >= 0:
                    ids.append(i)
                elif self.byte_ids:
                    ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
                elif not was_unknown:
                    ids.append(self.unknown)
                was_unknown = i < 0
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) < 100:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a text (null: none), four little-endian bytes each."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, self.words.findall(self.normalizer.normalize(text)))) if text else b""

    def decode(self, packed: bytes) -> str:
        """The text that ids stand for; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        if self.bytes.keys().isdisjoint(ids) and self.silent.isdisjoint(ids):
            text = "".join(map(self.texts.__getitem__, ids))
        else:
            text = b"".join(bytes([self.bytes[i]]) if i in self.bytes else b"" if i in self.silent
                            else self.texts[i].encode() for i in ids).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once in each Python worker."""
    return PieceModel(path)


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text into pieces and decode the ids again.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_tokens``, ``ids``
    (little-endian, four bytes each), ``ids_crc32`` and ``decoded``.  A null or
    empty text has no ids and decodes to an empty text.  Other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [pieces.encode(text.as_py()) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array(map(zlib.crc32, ids), pa.int64()), pa.array(map(pieces.decode, ids), pa.string())],
                    ["doc_id", "n_tokens", "ids", "ids_crc32", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, ids_crc32 long, decoded string")


def encode_and_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts and checksums of all documents, and the length of each decoded text."""
    coded = encode_and_decode(load_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", "ids_crc32", F.char_length("decoded").cast("long").alias("decoded_chars"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
