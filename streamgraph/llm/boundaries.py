"""A compressed set of positions in a text that finds the n-th one quickly.

Positions are cut into chunks of 65,536. Each chunk that holds any is one container: a
sorted array if it holds few, a bitmap if it holds many, or a list of runs where most
positions follow each other. Running totals lead to the container of the n-th position.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

CHUNK = 1 << 16
ARRAY_LIMIT = 4096


class ArrayContainer:
    """Few positions, as sorted 16-bit numbers."""

    def __init__(self, positions: np.ndarray):
        self._positions = positions.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._positions[rank])


class BitmapContainer:
    """Many positions, as one bit each, with the number of set bits up to each 64-bit word."""

    def __init__(self, positions: np.ndarray):
        present = np.zeros(CHUNK, np.uint8)
        present[positions] = 1
        self._bits = np.packbits(present)
        self._totals = np.cumsum(np.bitwise_count(self._bits.view(np.uint64)), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self._totals, rank, "right"))
        before = int(self._totals[word - 1]) if word else 0
        inside = np.flatnonzero(np.unpackbits(self._bits[8 * word : 8 * word + 8]))
        return 64 * word + int(inside[rank - before])


class RunContainer:
    """Runs of successive positions: where each starts and how many positions lie before it."""

    def __init__(self, positions: np.ndarray, starts: np.ndarray):
        self._before = starts
        self._positions = positions[starts].astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._before, rank, "right")) - 1
        return int(self._positions[run]) + rank - int(self._before[run])


def container(positions: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below 65,536."""
    starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    if 2 * len(starts) < min(len(positions), ARRAY_LIMIT):
        return RunContainer(positions, starts)
    return ArrayContainer(positions) if len(positions) <= ARRAY_LIMIT else BitmapContainer(positions)


class PositionSet:
    """Positions added chunk by chunk in ascending order."""

    def __init__(self):
        self._starts: list[int] = []
        self._containers: list = []
        self._totals: list[int] = []

    def __len__(self) -> int:
        return self._totals[-1] if self._totals else 0

    def add_chunk(self, start: int, positions: np.ndarray) -> None:
        """Add ``start + p`` for each of the sorted ``positions``, all below 65,536."""
        if len(positions):
            self._totals.append(len(self) + len(positions))
            self._starts.append(start)
            self._containers.append(container(positions))

    def select(self, rank: int) -> int:
        """The position with ``rank`` smaller ones before it."""
        at = bisect_left(self._totals, rank + 1)
        before = self._totals[at - 1] if at else 0
        return self._starts[at] + self._containers[at].select(rank - before)
