"""Sorting suffixes in bounded memory, and finding those that begin alike.

Suffixes are sorted one bucket at a time.  Where many begin with the same long
text, comparing them byte by byte would take as long as that text.  So a sample
of suffixes is ranked first: those at a difference cover, a few positions of
each 31 chosen so that any two suffixes reach sampled ones after the same number
of steps, fewer than 31.  Two suffixes that agree so far compare as those do.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo PERIOD occurs between two members of COVER.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Bytes compared directly before ranks decide; at least PERIOD.
DIRECT = 32
#: Zero bytes that must follow the text, so that every comparison stays inside.
PADDING = 256
#: Suffixes sorted at a time.
BUCKET = 1 << 20


def _steps() -> np.ndarray:
    """For two positions modulo PERIOD, how many steps bring both onto the cover."""
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for i in range(PERIOD):
        for j in range(PERIOD):
            table[i, j] = next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER)
    return table


STEPS = _steps()


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts as they do."""
    words = text[:len(text) - 7].astype(np.uint64)
    for k in range(1, 8):
        words <<= np.uint64(8)
        words |= text[k:len(text) - 7 + k]
    return words


def _dense(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Ranks from zero, equal for equal keys, given the order that sorts them."""
    changed = np.zeros(len(order), bool)
    for key in keys:
        sorted_key = key[order]
        changed[1:] |= sorted_key[1:] != sorted_key[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changed)
    return ranks


def cover_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the sampled suffixes by their first 125 bytes; other positions hold zero."""
    sampled = np.flatnonzero(np.isin(np.arange(PERIOD), COVER))
    at = (np.arange(0, length, PERIOD)[:, None] + sampled).ravel()
    at = at[at < length]
    keys = [words[at + 8 * k] for k in range(DIRECT // 8)]
    ranks = np.zeros(length + PADDING, np.int64)
    ranks[at] = _dense(np.lexsort(keys[::-1]), *keys) + 1
    for further in (PERIOD, 2 * PERIOD):  # a sampled position plus PERIOD is sampled too
        pair = ranks[at] << 32 | ranks[at + further]
        ranks[at] = _dense(np.argsort(pair), pair) + 1
    return ranks


def _settle(at: np.ndarray, group: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sort suffixes within groups that agree in their first bytes, by the ranks of the cover sample.

    Splits all groups at once around their first suffix, as quicksort does,
    until every group is one suffix or suffixes of one rank.
    """
    at, open_at = at.copy(), np.arange(len(at))
    while len(open_at):
        own, g = at[open_at], group[open_at]
        first = np.r_[True, g[1:] != g[:-1]]
        pivot = own[np.flatnonzero(first)][np.cumsum(first) - 1]
        step = STEPS[own % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[own + step] - ranks[pivot + step]) + 1
        key = (np.cumsum(first) - 1) * 3 + side
        order = np.argsort(key, kind="stable")
        at[open_at], key = own[order], key[order]
        group[open_at] = key
        size = np.bincount(key)[key]
        open_at = open_at[(key % 3 != 1) & (size > 1)]
    return at


def first_alike(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``at``, the earliest of them with the same first ``depth`` bytes.

    ``text`` ends with PADDING zero bytes; ``depth`` lies between DIRECT and 125.
    """
    words, length = words_at(text), len(text) - PADDING
    ranks = cover_ranks(words, length)
    earliest = np.empty(len(at), np.int64)
    heads = words[at]
    cuts = np.unique(np.sort(heads[::max(1, len(at) // 4096)])[:: max(1, 4096 * BUCKET // max(1, len(at)))])
    bucket = np.searchsorted(cuts, heads, "right")
    for b in np.unique(bucket):
        rows = np.flatnonzero(bucket == b) if len(cuts) > 1 else np.arange(len(at))
        own = at[rows]
        keys = [heads[rows], *(words[own + 8 * k] for k in range(1, DIRECT // 8))]
        order = np.lexsort(keys[::-1])
        group = np.empty(len(own), np.int64)
        group[:] = _dense(order, *keys)[order]
        begins_alike = np.r_[False, group[1:] == group[:-1]]
        tied = begins_alike | np.r_[begins_alike[1:], False]
        ordered = own[order]
        ordered[tied] = _settle(ordered[tied], group[tied], ranks)
        same = np.flatnonzero(begins_alike)
        for offset in [*range(DIRECT, depth - 8, 8), depth - 8]:
            same = same[words[ordered[same] + offset] == words[ordered[same - 1] + offset]]
        starts = np.ones(len(own), bool)
        starts[same] = False
        runs = np.flatnonzero(starts)
        least = np.minimum.reduceat(ordered, runs)[np.cumsum(starts) - 1]
        back = np.argsort(ordered)
        earliest[rows[np.argsort(own)]] = least[back]
    return earliest
