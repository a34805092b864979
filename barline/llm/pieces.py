"""A growing table from text pieces to token ids, so that each distinct piece is encoded once per worker."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np

MAX_PIECES = 500_000


def runs(flat: np.ndarray, bounds: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``flat[bounds[i]:bounds[i + 1]]`` for each picked i; also where each begins."""
    size = bounds[picked + 1] - bounds[picked]
    at = np.zeros(len(picked) + 1, np.int64)
    np.cumsum(size, out=at[1:])
    return flat[np.repeat(bounds[picked] - at[:-1], size) + np.arange(at[-1])], at


class PieceTable:
    """Remembers the ids of up to ``most`` pieces between calls, then starts afresh.

    ``encode`` turns a list of distinct pieces into one list of ids each, all in one call.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MAX_PIECES):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_texts(self, texts: Iterable[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts given as their pieces, concatenated, and where each text begins."""
        if len(self.number) > self.most:
            self.clear()
        known, number = len(self.number), self.number.__getitem__
        picked = [np.fromiter(map(number, pieces), np.int64) for pieces in texts]
        if len(self.number) > known:
            flat, size = self.encode(list(self.number)[known:])
            self.ids = np.concatenate([self.ids, flat])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(size)])
        of_text = np.zeros(len(picked) + 1, np.int64)
        np.cumsum([len(p) for p in picked], out=of_text[1:])
        ids, at = runs(self.ids, self.bounds, np.concatenate([np.zeros(0, np.int64), *picked]))
        return ids, at[of_text]
