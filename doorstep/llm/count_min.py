"""Count-min sketch (Cormode and Muthukrishnan, 2005) over arrays of 64-bit keys."""

import numpy as np

from doorstep.llm.arrays import hash64


class CountMinSketch:
    """A sketch with ``depth`` rows of ``width`` counters. Never underestimates a count, but saturates at ``CEILING``."""

    CEILING = np.iinfo(np.uint16).max

    def __init__(self, depth: int, width: int):
        self.counters = np.zeros((depth, width), dtype=np.uint16)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge in sketches of the same shape, given in sparse form as keys and their counts."""
        for row, counters in enumerate(self.counters):
            sums = counters.astype(np.int64)
            np.add.at(sums, self._cells(keys, row), counts.astype(np.int64))
            counters[:] = np.minimum(sums, self.CEILING, out=sums)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum.reduce(
            [
                counters[self._cells(keys, row)]
                for row, counters in enumerate(self.counters)
            ]
        )

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        return (hash64(keys, row + 1) % np.uint64(self.counters.shape[1])).view(
            np.int64
        )
