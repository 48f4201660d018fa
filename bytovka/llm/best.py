"""The best rows of many searches at once, kept by a task while it reads its part of a table."""

from __future__ import annotations

import numpy as np

#: Score of a row that doesn't count.
NONE = np.iinfo(np.int64).min


class Best:
    """The ``k`` best rows of each of ``n`` searches: higher scores first, equal ones by smaller id."""

    def __init__(self, n: int, k: int) -> None:
        self.k = k
        self.search, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))
        #: The last of a search's rows once it has ``k``; only better ones are of use from then on.
        self.last_score, self.last_row = np.full(n, NONE), np.zeros(n, np.int64)

    def add(self, search: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        search, score, row = (np.concatenate(x) for x in ((self.search, search), (self.score, score), (self.row, row)))
        order = np.lexsort((row, -score, search))
        search, score, row = search[order], score[order], row[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        keep, last = place < self.k, place == self.k - 1
        self.search, self.score, self.row = search[keep], score[keep], row[keep]
        self.last_score[search[last]], self.last_row[search[last]] = score[last], row[last]

    def add_scores(self, search: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Take the best of a matrix of scores, searches by rows; ``rows`` ascend, and places with ``NONE`` don't count."""
        found = []
        for _ in range(min(self.k, len(rows))):
            at = scores.argmax(1)
            top, row = scores[np.arange(len(at)), at], rows[at]
            last = self.last_score[search]
            better = (top != NONE) & ((top > last) | ((top == last) & (row < self.last_row[search])))
            search, scores, top, row, at = search[better], scores[better], top[better], row[better], at[better]
            if not len(search):
                break
            found.append((search, top, row))
            scores[np.arange(len(at)), at] = NONE
        if found:
            self.add(*(np.concatenate(x) for x in zip(*found, strict=True)))
