"""Products of many sparse vectors at once."""

from __future__ import annotations

import numpy as np

SLICE = 1024         # terms in one dense product
EXPANDED = 1 << 21   # products of single values held at once
DENSE = 256          # a dense product of a term is worth it from one pair of vectors in so many


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each span, one span after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Vectors:
    """Sparse vectors as cells (vector number, term, value); no vector has a term twice."""

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> None:
        order = np.argsort(term, kind="stable")
        self.rows, self.row, self.value = rows, row[order], value[order]
        self.terms, self.starts, self.sizes = np.unique(term[order], return_index=True, return_counts=True)

    def _dense(self, terms: np.ndarray) -> np.ndarray:
        found = np.zeros((len(terms), self.rows))
        cells = _spans(self.starts[terms], self.sizes[terms])
        found[np.repeat(np.arange(len(terms)), self.sizes[terms]), self.row[cells]] = self.value[cells]
        return found

    def products(self, other: Vectors) -> np.ndarray:
        """Dot product of each vector with each of ``other``.

        Terms that many vectors have are multiplied as dense matrices, rare ones value by value.
        """
        _, own, others = np.intersect1d(self.terms, other.terms, assume_unique=True, return_indices=True)
        pairs = self.sizes[own] * other.sizes[others]
        total = np.zeros((self.rows, other.rows))
        common = np.flatnonzero(pairs * DENSE >= total.size)
        for start in range(0, len(common), SLICE):
            at = common[start:start + SLICE]
            total += self._dense(own[at]).T @ other._dense(others[at])
        rare = np.flatnonzero(pairs * DENSE < total.size)
        piece = np.cumsum(pairs[rare]) // EXPANDED
        for at in np.split(rare, np.flatnonzero(np.diff(piece)) + 1):
            a = _spans(self.starts[own[at]], self.sizes[own[at]])
            width = np.repeat(other.sizes[others[at]], self.sizes[own[at]])  # partners of each cell in ``a``
            b = _spans(np.repeat(other.starts[others[at]], self.sizes[own[at]]), width)
            a = np.repeat(a, width)
            np.add.at(total, (self.row[a], other.row[b]), self.value[a] * other.value[b])
        return total
