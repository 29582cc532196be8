"""Quality rules for texts as one short-circuit cascade of column expressions.

Everything here is built-in expressions: no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.tables import load_table

#: White space inside texts: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A text fails when ``fails`` is true of its measures (see :func:`text_measures`)."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


#: Rules that any text must pass: long enough, and mostly not the same few words again and again.
BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50),
    Rule("repeats_itself", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
#: Further signs of text that nobody wrote to be read.
MORE_RULES = (
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    Rule("repeated_lines", lambda m: 10 * m["n_dup_lines"] > 3 * F.regexp_count(m["text"], F.lit("\n")) + 20),
    Rule("shouting", lambda m: 2 * F.char_length(F.regexp_replace(m["text"], r"[^\p{Lu}]+", "")) > m["word_chars"]),
)
#: Rows on which cost and selectivity are estimated; they decide the order of rules, never a verdict.
SAMPLE_ROWS = 2000


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _words(text: Column) -> Column:
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in ``words``.

    Windows are compared by 64-bit hashes after sorting, so the work grows as
    n log n, also for a text that is one phrase over and over.
    """
    def positions(windows: Column) -> Column:
        def again(x: Column, k: Column) -> Column:
            return ((k > 0) & (F.get(windows, k - 1)["h"] == x["h"])) | F.coalesce(
                F.get(windows, k + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, again), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get(at, k - 1))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def of(w: Column) -> Column:
        windows = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))
        return F.when(F.size(w) < 3, 0).otherwise(_bound(_bound(windows, positions), covered))

    return _bound(words, of)


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Counts that the rules use, all ``long``, for a text that is not null and its words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (see :func:`repeated_words`).
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    size = F.octet_length
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(text) - size(text) + size(_without(text, BLANKS)),
        "n_symbols": size(text) - size(_without(text, SYMBOLS)),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def cheapest_first(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order rules by rejected texts for each second they take, both measured on a sample.

    A text is rejected by the first rule it fails, so this order decides the
    time but not the verdict.
    """
    sample = docs.limit(sample_rows).select(F.coalesce("text", F.lit("")).alias("text")).persist()
    rows = max(1, sample.count())
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        failed = sample.agg(F.count_if(passes([rule], F.col("text")) == F.lit(False))).first()[0]
        worth[rule] = (failed + 0.5) / rows / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=worth.get, reverse=True)


def cascade(rules: list[Rule], measures: Mapping[str, Column]) -> Column:
    """True for texts that fail no rule; a rule is evaluated only when all before it passed."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.fails(measures), False)
    return verdict.otherwise(True) if rules else F.lit(True)


def passes(rules: list[Rule], text: Column) -> Column:
    """The cascade on a text column that is not null, measuring only what the rules reached need."""
    return _bound(_words(text), lambda words: cascade(rules, text_measures(text, words)))


def passing(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The rows of ``docs`` that fail no rule, with all their columns; a null text counts as empty."""
    return docs.where(passes(cheapest_first(docs, rules), F.coalesce("text", F.lit(""))))


def quality_verdicts(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """Measure every text and judge it.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (a base rule fails) and ``kept`` (no rule fails).  Null
    texts count as empty and fail; repeated rows and null ids are judged like
    any other; other columns are ignored.
    """
    order = cheapest_first(docs, more)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(text: Column) -> Column:
        def of(words: Column) -> Column:
            return _bound(F.struct(*(c.alias(name) for name, c in text_measures(text, words).items())), verdicts)

        def verdicts(m: Column) -> Column:
            base_failed = ~cascade(list(base), m)
            return F.struct(*(m[c].alias(c) for c in counts), base_failed.alias("base_failed"),
                            F.when(base_failed, False).otherwise(cascade(order, m)).alias("kept"))
        return _bound(_words(text), of)

    judged = docs.select("doc_id", judge(F.coalesce("text", F.lit(""))).alias("judged"))
    return judged.select("doc_id", *(F.col("judged")[c].alias(c) for c in [*counts, "base_failed", "kept"]))


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the quality rules on all documents."""
    return quality_verdicts(load_table(spark, folder, "documents"))
