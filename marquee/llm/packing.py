"""Training sequences without padding and without text of two documents in one sequence."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged
from marquee.llm.tokens import encoder, tokenizer_path, wide
from marquee.tables import load_table

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
                "part int, place long")
#: Bytes of ids that a task gathers before it hands pieces on.
BATCH_BYTES = 8 << 20


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Powers of two, largest first and none over ``longest``, that add up to ``n_tokens``."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_binary(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Split each document's ids into pieces with power-of-two lengths, each a sequence of its own.

    A document is the ids of its text (null: none) and ``end_id``.  Sequences of
    equal length have neighbouring ``sequence_id`` values, so a training batch
    of one length is a range of ids and needs no padding.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32`` (of the ids with four bytes each),
    ``doc_tokens``, ``sequence_id``, ``offset`` (always 0: a sequence has one
    piece) and ``ids`` (little-endian, four bytes each).  Repeated rows and rows
    with a null ``doc_id`` are documents of their own; other columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("longest must be a power of two")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part, places = encoder(tokenizer), TaskContext.get().partitionId(), Counter()
        end, rows, held = end_id.to_bytes(texts.width, "little"), [], 0
        names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
        types = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.int64()]
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = wide(texts.ids(text.as_py()) + end, texts.width)
                start = 0
                for length in binary_lengths(len(ids) // 4, longest):
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids) // 4, piece, part, places[length]))
                    places[length] += 1
                    start += length
                held += len(ids)
                if held > BATCH_BYTES:
                    yield table()
                    rows, held = [], 0
        if rows:
            yield table()

    pieces = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, PIECE_SCHEMA), "pieces")
    counts = pieces.groupBy("length", "part").count()  # a few rows for each task
    before = F.sum("count").over(Window.orderBy("length", "part")) - F.col("count")
    bases = counts.select(F.col("length").alias("of"), F.col("part").alias("at"), before.alias("base"))
    return (pieces.join(F.broadcast(bases), (F.col("length") == F.col("of")) & (F.col("part") == F.col("at")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("base") + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids"))


def pack_binary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of all documents, of up to 4096 tokens, without the ids themselves."""
    return pack_binary(load_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2).drop("ids")
