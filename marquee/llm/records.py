"""Token files for training: one framed binary record for each document, and an index of offsets.

A record is, all numbers little-endian::

    length    8 bytes   bytes of the payload
    check     4 bytes   masked CRC-32 of the length bytes
    payload             token ids, 2 bytes each where the vocabulary allows it, else 4
    check     4 bytes   masked CRC-32 of the payload

The mask keeps a checksum from matching when records are themselves stored in
checked data.  The index is a Parquet table with file, offset and length of
every record, so a reader can visit records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from marquee.llm.staging import staged
from marquee.llm.tokens import encoder, tokenizer_path, wide
from marquee.plans.physical import fixed_partitions
from marquee.session import scratch_path
from marquee.tables import load_table

MASK_DELTA = 0xA282EAD8
FRAME_BYTES = 16
INDEX_SCHEMA = "doc_id long, part int, file string, offset long, n_tokens long, width int, before long"


class DamagedRecord(ValueError):
    """A record whose length or checksum does not fit its bytes."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around ``payload``."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises :class:`DamagedRecord` if anything changed."""
    if len(record) < FRAME_BYTES or struct.unpack("<I", record[8:12])[0] != masked_crc(record[:8]):
        raise DamagedRecord("damaged length")
    if struct.unpack("<Q", record[:8])[0] != len(record) - FRAME_BYTES:
        raise DamagedRecord("the record ends early")
    if struct.unpack("<I", record[-4:])[0] != masked_crc(record[12:-4]):
        raise DamagedRecord("damaged payload")
    return record[12:-4]


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts, write them as records in ascending ``doc_id`` order and return the index.

    Every document becomes the ids of its text (null: none) and ``end_id``.
    Files lie in ``folder``, which all executors must reach (a local or shared
    path, or a URI that Arrow can open).  Each attempt of a task writes its own
    file and the index names only files of attempts that ended well, so a lost
    executor leaves at most an unused file.  Rows with a null ``doc_id`` come
    first; repeated rows get a record each; other columns are ignored.

    Index columns: ``doc_id``, ``part``, ``file``, ``offset``, ``n_tokens``,
    ``width`` (bytes of an id) and ``start``, the number of ids before the record.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part = encoder(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, before = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens", 0, 0
        end = end_id.to_bytes(texts.width, "little")
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                ids, offsets, counts, starts = batch.column("doc_id"), [], [], []
                for text in batch.column("text"):
                    payload = texts.ids(text.as_py()) + end
                    offsets.append(offset)
                    counts.append(len(payload) // texts.width)
                    starts.append(before)
                    offset += out.write(frame(payload))
                    before += counts[-1]
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(offsets, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array([texts.width] * n, pa.int32()), pa.array(starts, pa.int64())],
                    ["doc_id", "part", "file", "offset", "n_tokens", "width", "before"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    index = staged(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    bases = files.select(F.col("part").alias("at"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return (index.join(F.broadcast(bases), F.col("part") == F.col("at"))
            .select("doc_id", "part", "file", "offset", "n_tokens", "width", (F.col("base") + F.col("before")).alias("start")))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index names and check them.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of
    the ids with four bytes each.  Any subset or order of index rows can be
    read; each task opens the files it needs and seeks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            checks = []
            for row in batch.select(["file", "offset", "n_tokens", "width"]).to_pylist():
                if row["file"] != name:
                    if source:
                        source.close()
                    name, source = row["file"], store.open_input_file(f"{root}/{row['file']}")
                source.seek(row["offset"])
                ids = unframe(source.read(row["n_tokens"] * row["width"] + FRAME_BYTES))
                checks.append(zlib.crc32(wide(ids, row["width"])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                                              pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
        if source:
            source.close()

    by_file = fixed_partitions(index, "file").sortWithinPartitions("file", "offset")
    return by_file.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records in the shared scratch folder and read them back."""
    out = scratch_path(spark, "token-records")
    index = write_token_records(load_table(spark, folder, "documents"), out, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_records(index, out)
