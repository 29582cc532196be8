"""Token records, packing, length counts and pieces against the tokenizers' own libraries."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from marquee.llm.packing import binary_lengths, pack_binary
from marquee.llm.pieces import PieceModel, encode_and_decode
from marquee.llm.records import DamagedRecord, frame, read_token_records, unframe, write_token_records
from marquee.llm.token_counts import context_limits, length_histogram
from marquee.llm.tokens import TextEncoder, tokenizer_path
from tests.llm.rows import documents, odd_documents, prose

PARTS = ["a", "B", "é", "é", " ", "  ", "\n", "\t", "\xa0", "　", "23", "'s", "!", "***", "\x1c", "\x85", "ΑΣ", "日本",
         "<|endoftext|>", "​", "\U0001f600", "\x00", "the", "\r\n", " \n ", "_", "aaa", "▁", ",", ".", "a.", "²", "ñ,", "<0x41>", "ing"]
BYTE, WORD, PIECE = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"


def odd_texts(n):
    """Texts put together at random from parts that tokenizers treat in special ways."""
    rnd = random.Random(n)
    return ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("name", [BYTE, WORD])
def test_encoder_equals_the_tokenizer(name):
    encoder, whole = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    for text in odd_texts(3000) + prose(5):
        assert np.frombuffer(encoder.ids(text), f"<u{encoder.width}").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_records_detect_damage():
    record = frame(b"payload")
    assert unframe(record) == b"payload" and unframe(frame(b"")) == b""
    for i in range(len(record)):
        with pytest.raises(DamagedRecord):
            unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])
    with pytest.raises(DamagedRecord):
        unframe(record[:-1])


def test_token_records_round_trip(spark, tmp_path):
    docs = documents(spark, prose(40) + odd_texts(20), first_id=-5).unionByName(odd_documents(spark).where("doc_id > 100"))
    index = write_token_records(docs.repartition(5), str(tmp_path / "out"), tokenizer_path(BYTE), end_id=2)
    got = sorted(tuple(r) for r in read_token_records(index, str(tmp_path / "out")).collect())
    whole, start, want = Tokenizer.from_file(tokenizer_path(BYTE)), 0, []
    for doc_id, text in sorted((r.doc_id, r.text) for r in docs.collect()):
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    some = read_token_records(index.where("doc_id % 7 = 0"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in some.collect()) == [r for r in want if r[0] % 7 == 0]


def test_token_records_of_odd_and_no_rows(spark, tmp_path):
    index = write_token_records(odd_documents(spark), str(tmp_path / "odd"), tokenizer_path(BYTE), end_id=2)
    rows = read_token_records(index, str(tmp_path / "odd")).collect()
    assert len(rows) == 10 and [r.start for r in rows if r.doc_id is None] == [0]
    assert [r.n_tokens for r in rows if r.doc_id == 1] == [1]
    none = write_token_records(documents(spark, []), str(tmp_path / "none"), tokenizer_path(BYTE), end_id=2)
    assert read_token_records(none, str(tmp_path / "none")).count() == 0


def test_binary_lengths():
    assert binary_lengths(4096 * 2 + 7, 4096) == [4096, 4096, 4, 2, 1]
    for n in (1, 2, 4095, 4096, 4097, 9999):
        assert sum(binary_lengths(n, 4096)) == n


def test_packed_pieces_hold_every_id_once(spark):
    docs = documents(spark, prose(30, words=900)).unionByName(
        odd_documents(spark).where("doc_id > 4").withColumn("doc_id", F.col("doc_id") + 100))
    rows = pack_binary(docs.repartition(4), tokenizer_path(WORD), end_id=2, longest=256).collect()
    whole = Tokenizer.from_file(tokenizer_path(WORD))
    for doc in docs.collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = whole.encode(doc.text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own[:-1]]).tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    by_id = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert by_id == sorted(by_id) and all(n & (n - 1) == 0 and n <= 256 for n in by_id)
    assert pack_binary(documents(spark, []), tokenizer_path(WORD), end_id=2).count() == 0
    assert pack_binary(odd_documents(spark), tokenizer_path(WORD), end_id=2).where("doc_id = 1").first().length == 1


def test_context_limits_equal_direct_sums(spark):
    docs = documents(spark, prose(60, words=1500) + ["", None, "a"] * 3)
    whole = Tokenizer.from_file(tokenizer_path(BYTE))
    sizes = [len(whole.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    rows = context_limits(length_histogram(docs, tokenizer_path(BYTE))).collect()
    assert {r.n_tokens: r.n_docs for r in rows} == Counter(sizes)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes) and r.total_tokens == sum(sizes)
        assert r.docs_at_least == sum(n >= r.n_tokens for n in sizes)
        assert r.tokens_at_least == sum(n for n in sizes if n >= r.n_tokens)
        assert r["quantile"] == pytest.approx(sum(n <= r.n_tokens for n in sizes) / len(sizes))
    assert context_limits(length_histogram(documents(spark, []), tokenizer_path(BYTE))).count() == 0


def test_pieces_equal_the_library():
    model = PieceModel(tokenizer_path(PIECE))
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE))
    for text in odd_texts(4000) + prose(20):
        ids = library.encode(text)
        assert np.frombuffer(model.encode(text), "<u4").tolist() == ids
        assert model.decode(model.encode(text)) == library.decode(ids)


def test_unigram_pieces_reach_the_best_score(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_path(PIECE), "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    rnd = random.Random(0)
    for piece in proto.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -len(piece.piece) ** 0.5 - rnd.random() * 4
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    model, library = PieceModel(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    assert not model.merging
    for text in prose(20):
        assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)


def test_piece_rows(spark):
    rows = encode_and_decode(odd_documents(spark), tokenizer_path(PIECE)).collect()
    texts = {r.doc_id: r.text for r in odd_documents(spark).collect()}
    assert len(rows) == 10 and all(r.decoded == (texts[r.doc_id] or "") for r in rows)
    assert encode_and_decode(documents(spark, []), tokenizer_path(PIECE)).count() == 0
