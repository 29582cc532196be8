"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, score double, n_words string, component_id string, spans string, node string"


def documents(spark, texts, first_id=0):
    """A table of ``texts``, with extra columns named like ones that operators make."""
    rows = [(first_id + i, t, 0.1, "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Made-up rows: nulls, empty and blank texts, a repeated row, a null id and a very long word."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "Ein Wort"), (4, "Ein Wort"), (None, "no id here"), (5, "x" * 30_000),
            (6, "é ü 日本 \U0001f600 " * 40), (7, "a\x00b\x1fc"), (8, "same words again " * 50)]
    return spark.createDataFrame([(i, t, 0.5, "x", "y", "z", "w") for i, t in rows], SCHEMA)


def prose(n: int, seed: int = 0, words: int = 80) -> list[str]:
    """Invented prose without long repeats."""
    rnd = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabulary = ["".join(rnd.choices(letters, k=rnd.randint(2, 9))) for _ in range(3000)]
    return [" ".join(rnd.choices(vocabulary, k=rnd.randint(words // 2, words))) for _ in range(n)]
