"""Aligned tokens against both tokenizers run on whole texts."""

from __future__ import annotations

import hashlib
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm import alignment
from marquee.llm.alignment import Fragment, TokenPair, align_documents, fragment_of, join_fragments, text_parts
from marquee.llm.tokens import tokenizer_path
from marquee.tables import load_table
from tests.conftest import sf_dir
from tests.llm.rows import documents, odd_documents, prose
from tests.llm.test_tokens import odd_texts

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def whole_texts():
    """A function that aligns a list of texts, each encoded as a whole and compared byte by byte."""
    first, second = Tokenizer.from_file(tokenizer_path(FILES[0])), sentencepiece.SentencePieceProcessor(tokenizer_path(FILES[1]))
    first.encode_special_tokens = True
    table = TokenPair(*map(tokenizer_path, FILES))

    def spans(ids, sizes):
        at, out = 0, []
        for i in ids:
            out.append((at, at + len(sizes[i]), i))
            at += len(sizes[i])
        return out

    def align(texts):
        docs = []
        for text in texts:
            want = f" {text}".encode()
            a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
            b = second.encode(text) if text else []
            same = all(b"".join(sizes[i] for i in ids) == want for ids, sizes in ((a, table.first_bytes), (b, table.second_bytes)))
            if not text or not same:
                docs.append(([], [], [], []))
                continue
            a, b = spans(a, table.first_bytes), spans(b, table.second_bytes)
            cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
            groups = [([], []) for _ in cuts]
            for k, tokens in enumerate((a, b)):
                for start, _, i in tokens:
                    groups[bisect_right(cuts, start)][k].append(str(i))
            groups = ["|".join(map(",".join, group)) for group in groups]
            begins, ends = [t[0] for t in b], [t[1] for t in b]
            links = [(i, b[k][2]) for start, end, i in a for k in range(bisect_right(ends, start), bisect_left(begins, end))]
            docs.append((a, b, groups, links))
        n = Counter(link for *_, links in docs for link in links)
        best = defaultdict(int)
        for (_, b), count in n.items():
            best[b] = max(best[b], count)
        return [(len(a), len(b), len(groups), len(links), sum(n[link] == best[link[1]] for link in links),
                 sum(n[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for a, b, groups, links in docs]
    return align


def check(spark, docs, tmp_path, whole_texts):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = [(doc_id, *counts) for (doc_id, _), counts in zip(rows, whole_texts([text for _, text in rows]))]
    got = align_documents(docs.repartition(3), *map(tokenizer_path, FILES), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_odd_texts_and_rows(spark, tmp_path, whole_texts):
    texts = odd_texts(1500) + ["▁", "a ▁b", " ", "  ", "\n", "a ", "a \n", "a\n \tb\x85", "</s> <s> <unk> <0x41>"]
    check(spark, documents(spark, texts, first_id=100).unionByName(odd_documents(spark)), tmp_path, whole_texts)


def test_texts_of_several_parts(spark, tmp_path, whole_texts, monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 200)
    texts = prose(25) + [t * 9 for t in odd_texts(25)] + ["日本語" * 500, "x" * 3000 + " y " * 300, "a ▁" + "b c " * 300]
    check(spark, documents(spark, texts), tmp_path, whole_texts)


def test_very_long_text(spark, tmp_path, whole_texts):
    check(spark, documents(spark, [" ".join(prose(700)), "short"]), tmp_path, whole_texts)


def test_stored_documents(spark, tmp_path, whole_texts):
    check(spark, load_table(spark, sf_dir("sf0.001"), "documents"), tmp_path, whole_texts)


def test_several_files_of_words(spark, tmp_path, whole_texts, monkeypatch):
    monkeypatch.setattr(alignment, "DOCS_AT_ONCE", 5)
    monkeypatch.setattr(alignment, "FILE_WORDS", 300)
    check(spark, documents(spark, prose(60) + odd_texts(60)), tmp_path, whole_texts)
    assert len(list((tmp_path / "out").iterdir())) > 6


def test_no_rows(spark, tmp_path):
    assert align_documents(documents(spark, []), *map(tokenizer_path, FILES), str(tmp_path / "none")).count() == 0


def test_fragments_join_in_any_grouping(monkeypatch):
    monkeypatch.setattr(alignment, "PART_BYTES", 23)
    pair, rnd = TokenPair(*map(tokenizer_path, FILES)), random.Random(5)
    for text in prose(20) + odd_texts(300):
        parts = [fragment_of(pair, *part) for part in text_parts(f" {text}".encode())]
        if None in parts:
            continue
        want = reduce(join_fragments, parts)
        assert want.head == "|"
        while len(parts) > 1:
            k = rnd.randrange(len(parts) - 1)
            parts[k:k + 2] = [join_fragments(*parts[k:k + 2])]
        assert parts == [want]
        assert join_fragments(Fragment("|"), want) == want == join_fragments(want, Fragment("|"))
