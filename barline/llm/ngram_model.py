"""A modified Kneser-Ney model over short n-grams of characters, kept in sorted arrays.

Characters fold to 64 symbols: the Latin letters, white space, digits and punctuation have 32, and all others share 32 by the
last bits of their code points. That keeps the letters of an alphabet apart, and upper case mostly with lower case. A
model of order four has at most 64^4 entries, whatever the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 6
ORDER = 4
SPACE, DIGIT, STOP, OTHER_ASCII, BEYOND_ASCII = 0, 27, 28, 29, 32


def _symbols() -> np.ndarray:
    table = np.full(256, OTHER_ASCII, np.int32)
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[ord("0"): ord("9") + 1] = DIGIT
    table[[ord(c) for c in ".,;:!?'\"-()"]] = STOP
    for first in "aA":
        table[ord(first): ord(first) + 26] = np.arange(1, 27)
    table[0x80:] = BEYOND_ASCII + (np.arange(0x80, 0x100) & 31)
    return table


SYMBOL = _symbols()


def grams(data: np.ndarray, doc_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, its newest symbol lowest, and each document's range of characters.

    Before a document stand spaces. A character's last byte gives its symbol.
    """
    last = np.append(data[1:], 0) & 0xC0 != 0x80
    symbol, bounds = SYMBOL[data[last]], np.append(0, np.cumsum(last))[doc_bounds]
    code = symbol.copy()
    for back in range(1, ORDER):
        code[back:] |= symbol[:-back] << BITS * back if len(symbol) > back else 0
    for ahead in range(ORDER - 1):
        at = bounds[:-1] + ahead
        at = at[at < bounds[1:]]
        code[at] &= (1 << BITS * (ahead + 1)) - 1
    return code, bounds


class Level(NamedTuple):
    """One order: sorted n-grams with their probabilities, sorted contexts with their back-off weights."""

    gram: np.ndarray
    chance: np.ndarray
    context: np.ndarray
    backoff: np.ndarray


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def probabilities(levels: list[Level], gram: np.ndarray) -> np.ndarray:
    """The probability of each n-gram's newest symbol after the others."""
    chance = np.full(len(gram), 2.0**-BITS)
    for order, level in enumerate(levels, 1):
        gram_n = gram & ((1 << BITS * order) - 1)
        seen = _find(level.gram, level.chance, gram_n, -1.0)
        chance = np.where(seen >= 0, seen, chance * _find(level.context, level.backoff, gram_n >> BITS, 1.0))
    return chance


def fit(gram: np.ndarray, count: np.ndarray) -> list[Level]:
    """Levels 1 to ``ORDER`` from the counts of the highest order; lower orders count distinct continuations."""
    order = np.argsort(gram)
    counts = [(gram[order].astype(np.int64), count[order].astype(np.int64))]
    for n in range(ORDER - 1, 0, -1):
        counts.append(np.unique(counts[-1][0] & ((1 << BITS * n) - 1), return_counts=True))
    levels: list[Level] = []
    for keys, c in reversed(counts):
        of = [max(1, int((c == i).sum())) for i in range(1, 5)]
        y = of[0] / (of[0] + 2 * of[1])
        discount = np.clip([0, *(i - (i + 1) * y * of[i] / of[i - 1] for i in (1, 2, 3))], [0, .1, .2, .3], [0, .9, 1.8, 2.7])[np.minimum(c, 3)]
        context, group = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(group, c, len(context))
        backoff = np.bincount(group, discount, len(context)) / np.maximum(total, 1)
        lower = probabilities(levels, keys)
        levels.append(Level(keys, (c - discount) / total[group] + backoff[group] * lower, context, backoff))
    return levels
