"""The best rows of many queries at once, in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Stands for a missing id: it comes after all others of the same score.
NO_ID = 2**63 - 1


class TopK:
    """Each query's ``k`` highest scores so far; equal ones by ascending id.

    ``floor`` is a score that each query's k-th best row is known to reach. It rises as better rows
    are offered, so callers can leave out whatever stays below it.
    """

    def __init__(self, floor: np.ndarray, k: int) -> None:
        self.k, self.floor = k, floor.astype(np.int64)
        self.query, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))

    def offer(self, query: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        if not len(query):
            return
        query, score, row_id = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, row_id)))
        order = np.lexsort((row_id, -score, query))
        query = query[order]
        starts = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
        sizes = np.diff(np.append(starts, len(query)))
        rank = np.arange(len(query)) - np.repeat(starts, sizes)
        keep = rank < self.k
        self.query, self.score, self.id = query[keep], score[order][keep], row_id[order][keep]
        full = starts[sizes >= self.k]
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[order][full + self.k - 1])

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({"query": self.query, "id": self.id, "score": self.score})
