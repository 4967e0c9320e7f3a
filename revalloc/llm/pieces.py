"""Token ids of texts from a table of their distinct pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np

# Distinct pieces that a table keeps between batches.
KEPT_PIECES = 400_000


class _Index(dict):
    """Numbers keys in the order of their first appearance."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class PieceTable:
    """Encodes each distinct piece once; ``encode`` turns a list of pieces into all their ids and the number of each."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], kept: int = KEPT_PIECES):
        self.encode, self.kept = encode, kept
        self._clear()

    def _clear(self):
        self.index = _Index()
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's begin and end."""
        texts = list(texts)
        if len(self.index) > self.kept:
            self._clear()
        count = np.fromiter(map(len, texts), np.int64, len(texts))
        known = len(self.index)
        piece = np.fromiter(map(self.index.__getitem__, chain.from_iterable(texts)), np.int64, count.sum())
        if len(self.index) > known:
            ids, counts = self.encode(list(islice(self.index, known, None)))
            self.ids = np.r_[self.ids, np.asarray(ids, np.int32)]
            self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(counts)]
        length = self.starts[piece + 1] - self.starts[piece]
        before = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.repeat(self.starts[piece] - before[:-1], length) + np.arange(before[-1])]
        return ids, before[np.r_[0, np.cumsum(count)]]
