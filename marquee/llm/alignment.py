"""Which tokens of two tokenizers cover the same bytes of a text.

Offsets where tokens of both end cut a text into groups.  A part of a text is a
fragment: an open group that began before it, closed groups, and an open group
that goes on after it.  Fragments can be joined in any grouping, so the parts of
a very long text are aligned by different tasks and joined as a tree.

Groups are written ``a1,a2|b1``: ids of the first tokenizer, then of the second.

How often two ids are linked is known only after all texts have been aligned, so
alignments are stored in files first.  A file names each of its distinct words
once, with the links in it, and gives documents as lists of words.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from marquee.llm.staging import staged
from marquee.llm.tokens import SPACE, tokenizer_path
from marquee.plans.physical import fixed_partitions
from marquee.session import scratch_path
from marquee.tables import load_table

#: Bytes of a text that one task aligns; longer texts are dealt to several.
PART_BYTES = 1 << 16
#: Parts joined in one step, and steps enough for the longest text a column can hold.
JOINED_AT_ONCE, STEPS = 64, 3
#: Distinct words in a file, and words of all its documents; both bound a task's memory.
FILE_WORDS, FILE_TOTAL = 200_000, 8_000_000
DOCS_AT_ONCE = 100
#: White space, except blanks and line ends.
RARE_SPACE = SPACE.replace("\\t-\\r ", "\\t\\x0b-\\r")
#: A word with the white space before it.  Both tokenizers begin anew at a blank or line end after a word.
WORDS = re.compile(rf"[{SPACE}]*+[^{SPACE}]++(?:[{RARE_SPACE}][{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
#: How byte-level tokenizers split a text before they merge: endings, letters, digits, other marks, white space.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_START = re.compile(rb"(?<=[!-~])[ \n]")
DOCS_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


class Fragment(NamedTuple):
    """A part of an alignment; ``closed`` is None where no offset begins tokens of both."""

    head: str
    closed: str | None = None
    tail: str = "|"


def _open(x: str, y: str) -> str:
    """Two halves of one group."""
    return "|".join(",".join(filter(None, ids)) for ids in zip(x.split("|"), y.split("|")))


def join_fragments(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring parts; the order in which several are joined makes no difference."""
    if x.closed is None:
        return Fragment(_open(x.head, y.head), y.closed, y.tail)
    if y.closed is None:
        return Fragment(x.head, x.closed, _open(x.tail, y.head))
    return Fragment(x.head, ";".join(filter(None, (x.closed, _open(x.tail, y.head), y.closed))), y.tail)


class TokenPair:
    """A byte-level tokenizer and a SentencePiece model, and the bytes of all their ids."""

    def __init__(self, byte_level: str, pieces: str):
        read = Tokenizer.from_file(byte_level)
        vocabulary, model = read.get_vocab(with_added_tokens=False), json.loads(read.to_str())["model"]
        merged = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
        if merged != sorted(merged) or read.normalizer is not None:
            raise ValueError(f"{byte_level}: not a byte-level vocabulary in order of merging, without a normalizer")
        # Byte-level vocabularies write printable bytes as themselves and all others as characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        control = read.get_added_tokens_decoder()  # no text is encoded to these
        self.first_bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocabulary.items() if i not in control}
        # For single words, this encoder takes a third of the time of the one that reads the file.
        self.first = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                                       mergeable_ranks={token: i for i, token in self.first_bytes.items()})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.blank = self.second.piece_to_id("▁")
        self.first_sizes = [len(self.first_bytes.get(i, b"")) for i in range(max(self.first_bytes) + 1)]
        self.second_sizes = list(map(len, self.second_bytes))
        self.names = list(map(str, range(max(len(self.first_sizes), len(self.second_sizes)))))

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids by both for each of several words that begin with a blank or a line end."""
        # The model puts a blank before each text; before a line end it is a piece of its own and not wanted.
        second = self.second.encode([word[1:] if word[0] == " " else word for word in words], num_threads=1)
        for word, a, b in zip(words, map(self.first.encode_ordinary, words), second):
            yield a, (b[1:] if word[0] != " " else b or [self.blank])

    def covers(self, word: bytes, a: list[int], b: list[int]) -> bool:
        """Whether both lists of ids stand for just these bytes."""
        return b"".join(map(self.second_bytes.__getitem__, b)) == word == b"".join(map(self.first_bytes.__getitem__, a))

    def link(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """Groups and links of ids that cover the same bytes; a link is the first id times 2^32 and the second."""
        if not a:
            return "", []
        names, sizes_a, sizes_b, n = self.names, self.first_sizes, self.second_sizes, len(a)
        x, y, i, j = a[0], b[0], 1, 1
        of_a, of_b, gap = names[x], names[y], sizes_a[x] - sizes_b[y]  # gap: bytes by which the first list is ahead
        groups, links = [], [x << 32 | y]
        while gap or i < n:
            if gap < 0:
                x, i = a[i], i + 1
                of_a, gap = f"{of_a},{names[x]}", gap + sizes_a[x]
            elif gap:
                y, j = b[j], j + 1
                of_b, gap = f"{of_b},{names[y]}", gap - sizes_b[y]
            else:
                groups.append(f"{of_a}|{of_b}")
                x, y, i, j = a[i], b[j], i + 1, j + 1
                of_a, of_b, gap = names[x], names[y], sizes_a[x] - sizes_b[y]
            links.append(x << 32 | y)
        groups.append(f"{of_a}|{of_b}")
        return ";".join(groups), links


def _group(a: list[int], b: list[int]) -> str:
    return ",".join(map(str, a)) + "|" + ",".join(map(str, b))


@cache
def token_pair(byte_level: str, pieces: str) -> TokenPair:
    """Both tokenizers, loaded once in each Python worker."""
    return TokenPair(byte_level, pieces)


# --- texts that are dealt to several tasks ------------------------------------------------------

def text_parts(text: bytes) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut a text into byte ranges: first byte, end, and the whole words that the range touches with their first byte."""
    start = 0
    while start < len(text):
        after = WORD_START.search(text, start + PART_BYTES)
        stop = after.start() if after else len(text)
        # A word longer than a part ends in the range where it began to be read, so it is read twice at most.
        end = len(text) if not after else max(start + PART_BYTES, stop // PART_BYTES * PART_BYTES)
        first = start
        while first and not WORD_START.match(text, first):
            first -= 1
        yield start, end, first, text[first:stop]
        start = end


def fragment_of(pair: TokenPair, start: int, end: int, first: int, words: bytes) -> Fragment | None:
    """Align the tokens that begin within a byte range; None if a tokenizer changes the text."""
    a, b, at = [], [], first
    split = WORDS.findall(words.decode())
    for word, (ids_a, ids_b) in zip(split, pair.encode(split)):
        raw = word.encode()
        if not pair.covers(raw, ids_a, ids_b):
            return None
        for ids, sizes, begun in ((ids_a, pair.first_bytes, a), (ids_b, pair.second_bytes, b)):
            offset = at
            for i in ids:
                if start <= offset < end:
                    begun.append((offset, i))
                offset += len(sizes[i])
        at += len(raw)
    groups: list[tuple[list[int], list[int]]] = [([], [])]
    shared = {offset for offset, _ in a} & {offset for offset, _ in b}
    cuts = [*sorted(shared), end]
    i = j = 0
    for cut in cuts:
        while i < len(a) and a[i][0] < cut:
            groups[-1][0].append(a[i][1])
            i += 1
        while j < len(b) and b[j][0] < cut:
            groups[-1][1].append(b[j][1])
            j += 1
        groups.append(([], []))
    head, *closed = [_group(*group) for group in groups[:-1]]
    return Fragment(head, ";".join(closed[:-1]), closed[-1]) if closed else Fragment(head)


def _long_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Groups of long texts, aligned part by part in different tasks: ``doc_id``, ``groups`` (null if not alignable)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                key = uuid.uuid4().hex
                for n, part in enumerate(text_parts(b" " + text.as_py().encode())):
                    columns = [[doc_id.as_py()], [key], [n], *([value] for value in part)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), *[pa.int64()] * 4, pa.binary()))],
                        ["doc_id", "text_key", "part", "start", "end", "first", "words"])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = token_pair(byte_level, pieces)
        for batch in batches:
            found = [fragment_of(pair, *part) for part in zip(batch.start, batch.end, batch["first"], batch.words)]
            kept = pd.DataFrame([f or (None, None, None) for f in found], columns=["head", "closed", "tail"], dtype=object)
            yield pd.concat([batch[["doc_id", "text_key", "part"]], kept], axis=1)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        joined = (None, None, None)
        if parts["head"].notna().all():
            joined = reduce(join_fragments, (Fragment(h, None if pd.isna(c) else c, t)
                                             for h, c, t in zip(parts["head"], parts.closed, parts["tail"])))
        return pd.DataFrame([(parts.doc_id.iloc[0], parts.text_key.iloc[0], parts.part.iloc[0] // JOINED_AT_ONCE, *joined)],
                            columns=parts.columns)

    # The parts are stored before they are dealt out, so a task that runs again finds the same keys.
    parts = staged(docs.mapInArrow(cut, "doc_id long, text_key string, part long, start long, end long, first long, words binary"),
                   "text-parts")
    schema = "doc_id long, text_key string, part long, head string, closed string, tail string"
    fragments = fixed_partitions(parts, "text_key", "part").mapInPandas(align, schema)
    for _ in range(STEPS):
        fragments = fragments.groupBy("text_key", F.floor(F.col("part") / JOINED_AT_ONCE)).applyInPandas(join, schema)
    whole = F.when(F.col("closed") == "", F.col("tail")).otherwise(F.concat_ws(";", "closed", "tail"))
    return fragments.select("doc_id", F.when(F.col("head").isNotNull(), whole).alias("groups"))


# --- alignment files ----------------------------------------------------------------------------

class WordTable(dict):
    """The distinct words of one alignment file, by number, with what is known of each.

    A key is a word, or a group of a long text (as bytes), which needs no tokenizer.
    """

    def __init__(self, pair: TokenPair):
        super().__init__()
        self.pair, self.groups, self.links, self.sizes = pair, [], array("q"), array("i")

    def learn(self, words: set[str | bytes]) -> None:
        plain = [word for word in words if isinstance(word, str)]
        for word, (a, b) in zip(plain, self.pair.encode(plain) if plain else ()):
            self._add(word, a, b, self.pair.covers(word.encode(), a, b))
        for group in words.difference(plain):
            self._add(group, *([int(i) for i in ids.split(b",")] for ids in group.split(b"|")), True)

    def _add(self, word: str | bytes, a: list[int], b: list[int], is_covered: bool) -> None:
        groups, links = self.pair.link(a, b) if is_covered else ("", [])
        self[word] = len(self)
        self.groups.append(groups.encode() if is_covered else None)
        self.links.extend(links)
        self.sizes.extend((len(a), len(b), groups.count(";") + 1, len(links)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` that end at ``ends``; a run can be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def align_texts(docs: DataFrame, byte_level: str, pieces: str, folder: str) -> DataFrame:
    """Align all texts, store the alignments as files in ``folder`` and return the links of each file.

    Returns ``file``, ``link`` (see :func:`linked_ids`) and ``n``, how often the
    file's documents hold it; link -1 stands for a file as a whole.  All
    executors must reach ``folder``.  Files of failed tasks are named nowhere.
    """
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        words, ids, digests, numbers, ends = WordTable(token_pair(byte_level, pieces)), [], [], array("i"), array("q")

        def close() -> pa.RecordBatch:
            name, sizes = f"{uuid.uuid4().hex}.alignment", np.array(words.sizes, np.int32).reshape(-1, 4)
            distinct, places = np.unique(np.array(words.links, np.int64), return_inverse=True)
            used = np.bincount(np.array(numbers, np.int32), minlength=len(words))
            n = np.zeros(len(distinct), np.int64)
            np.add.at(n, places, np.repeat(used, sizes[:, 3]))
            parts = [pa.table({"doc_id": pa.array(ids, pa.int64()), "digest": digests, "end": np.array(ends, np.int64)}),
                     pa.table({"word": np.array(numbers, np.int32)}),
                     pa.table({name: sizes[:, k] for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))}),
                     pa.table({"link": places.astype(np.int32)})]
            with target.open_output_stream(f"{root}/{name}") as out:
                for part in parts:
                    with pa.ipc.new_stream(out, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                        stream.write_table(part)
            return pa.RecordBatch.from_arrays([pa.array([name] * (len(distinct) + 1)), pa.array(np.append(-1, distinct)),
                                               pa.array(np.append(0, n))], ["file", "link", "n"])

        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                texts = [WORDS.findall(f" {text}") if text else groups.encode().split(b";") if groups else []
                         for text, groups in zip(part.column("text").to_pylist(), part.column("groups").to_pylist())]
                words.learn(set(chain.from_iterable(texts)).difference(words))
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    text = list(map(words.__getitem__, text))
                    groups = list(map(words.groups.__getitem__, text))
                    if None in groups:
                        text = groups = []
                    numbers.extend(text)
                    ids.append(doc_id)
                    digests.append(hashlib.sha256(b";".join(groups)).hexdigest() if groups else "")
                    ends.append(len(numbers))
                if len(words) > FILE_WORDS or len(numbers) > FILE_TOTAL:
                    yield close()
                    words, ids, digests, numbers, ends = WordTable(words.pair), [], [], array("i"), array("q")
        if ids:
            yield close()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > PART_BYTES
    short = docs.where(~is_long).withColumn("groups", F.lit(None).cast("string"))
    long = _long_texts(docs.where(is_long), byte_level, pieces).withColumn("text", F.lit(None).cast("string"))
    return staged(short.unionByName(long).mapInArrow(store, "file string, link long, n long"), "alignment-links")


def linked_ids(links: DataFrame) -> DataFrame:
    """How often ids are linked in all texts: ``first_id``, ``second_id``, ``n``, ``is_best``, and ``link`` for both ids.

    ``is_best`` marks the highest ``n`` of each ``second_id``, ties included: a
    map from one vocabulary to the other.
    """
    counts = links.where("link >= 0").groupBy("link").agg(F.sum("n").alias("n"))
    ids = counts.select("link", F.shiftright("link", 32).cast("int").alias("first_id"),
                        F.col("link").bitwiseAND(0xFFFFFFFF).cast("int").alias("second_id"), "n")
    # No second id has more rows than the first vocabulary has ids.
    return ids.withColumn("is_best", F.col("n") == F.max("n").over(Window.partitionBy("second_id")))


def aligned_documents(links: DataFrame, folder: str) -> DataFrame:
    """Read alignment files and describe each document, counting links by how common they are in all texts.

    Returns a row for each document of ``DOCS_SCHEMA``.  ``n_best`` counts its
    links that are the most common ones of their second id, ``count_sum`` adds up
    how common its links are.
    """
    def read(found: pa.Table) -> pa.Table:
        source, root = fs.FileSystem.from_uri(folder)
        with source.open_input_stream(f"{root}/{found.column('file')[0]}") as stored:
            docs, numbers, words, places = (pa.ipc.open_stream(stored).read_all() for _ in range(4))
        order = np.argsort(found.column("link").to_numpy())[1:]  # without the row for the whole file
        places = places.column("link").to_numpy()
        ends = np.cumsum(words.column("n_links").to_numpy(), dtype=np.int64)
        of_words = {name: words.column(name).to_numpy() for name in words.column_names}
        of_words["n_best"] = _sums(found.column("is_best").to_numpy()[order][places].astype(np.int64), ends)
        of_words["count_sum"] = _sums(found.column("total").to_numpy()[order][places], ends)
        numbers, ends = numbers.column("word").to_numpy(), docs.column("end").to_numpy()
        sums = [pa.array(_sums(of_words[name][numbers].astype(np.int64), ends))
                for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
        return pa.table([docs.column("doc_id"), *sums, docs.column("digest")], [f.split()[0] for f in DOCS_SCHEMA.split(", ")])

    totals = linked_ids(links).select(F.col("link").alias("of"), F.col("n").alias("total"), "is_best")
    found = links.join(totals, F.col("link") == F.col("of"), "left").select(
        "file", "link", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("is_best", F.lit(False)).alias("is_best"))
    return fixed_partitions(found, "file").groupBy("file").applyInArrow(read, DOCS_SCHEMA)


def align_documents(docs: DataFrame, byte_level: str, pieces: str, folder: str) -> DataFrame:
    """Align every whole text between a byte-level tokenizer and a SentencePiece model.

    Both encode the text with a blank before it; control strings in it are text.
    Returns a row for each row of ``docs`` as :func:`aligned_documents` does.
    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest.  Repeated rows and rows without a ``doc_id`` are
    documents of their own; other columns are ignored; an empty table gives no
    rows.  A single word without white space is encoded by one task, whatever
    its length.
    """
    return aligned_documents(align_texts(docs, byte_level, pieces, folder), folder)


def align_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of all documents between a byte-level vocabulary and one of pieces."""
    return align_documents(load_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                           tokenizer_path("piece_bpe_32k.model"), scratch_path(spark, "alignments"))
