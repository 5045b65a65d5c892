"""The best rows of many groups at once, kept in arrays."""

from __future__ import annotations

import numpy as np

#: The score of a place that no row has taken yet.
NONE = -np.iinfo(np.int64).max


class BestLists:
    """The highest scores of each of several groups, equal ones by the smaller id."""

    def __init__(self, groups: int, size: int) -> None:
        self.size = size
        self.score = np.full((groups, size), NONE)
        self.id = np.full((groups, size), np.iinfo(np.int64).max)

    @property
    def last(self) -> np.ndarray:
        """The score that a further row must reach, per group."""
        return self.score[:, -1]

    def add(self, group: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(group):
            return
        groups = np.unique(group)
        group = np.concatenate([group, np.repeat(groups, self.size)])
        score = np.concatenate([score, self.score[groups].ravel()])
        row_id = np.concatenate([row_id, self.id[groups].ravel()])
        order = np.lexsort((row_id, -score, group))
        start = np.searchsorted(group[order], groups)
        best = order[start[:, None] + np.arange(self.size)]
        self.score[groups], self.id[groups] = score[best], row_id[best]
