"""Arrays and a priority queue that spill to disk when a task's data does not fit in memory.

Spill files are anonymous and scoped to the task: they are deleted when the task ends or its process dies, and are
recreated on retry.
"""

import sys
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from spendloom.llm.arrays import concat_ranges, find_runs

MEMORY_ITEMS = 2**23

_ITEMS_PER_SLICE = 2**17


@dataclass(frozen=True)
class ScratchSpace:
    """Keeps arrays of up to ``memory_items`` elements in memory and memory-maps longer ones in ``folder``, if set."""

    folder: str | None = None
    memory_items: int = MEMORY_ITEMS

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if self.folder is None or length <= self.memory_items:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate a stream of chunks into a single read-only array."""
        max_memory_bytes = (
            sys.maxsize
            if self.folder is None
            else self.memory_items * np.dtype(dtype).itemsize
        )
        with tempfile.SpooledTemporaryFile(max_memory_bytes, dir=self.folder) as file:
            bytes_written = sum(
                file.write(chunk.astype(dtype, copy=False).tobytes())
                for chunk in chunks
            )
            file.seek(0)
            if bytes_written <= max_memory_bytes:
                return np.frombuffer(file.read(), dtype)
            return np.asarray(np.memmap(file, dtype, "r"))

    def slices(self, length: int, start: int = 0) -> list[slice]:
        """Split ``[start, length)`` into slices small enough to process in memory."""
        step = min(self.memory_items, _ITEMS_PER_SLICE)
        return [
            slice(offset, min(offset + step, length))
            for offset in range(start, length, step)
        ]


def index_type(length: int) -> type:
    """Return the narrower of int32 and int64 that can index an array of this length."""
    return np.int32 if length < 2**31 else np.int64


class SuffixQueue:
    """A disk-backed priority queue of (rank, position, common prefix length) tuples, with one tuple per rank.

    Ranks are partitioned into pages that fit in memory. A tuple for a later page is appended to that page's file
    region and moved to its final index only when the page is loaded, so writes outside the current page are
    sequential. Popped tuples are retained, so ``positions`` and ``prefixes`` end up holding all of them by rank.
    """

    def __init__(self, size: int, position_type: type, scratch: ScratchSpace):
        self.positions = scratch.zeros(size, position_type)
        self.prefixes = scratch.zeros(size + 1, np.int16)
        self._size = size
        self._page = scratch.memory_items
        self._waiting_ranks = scratch.zeros(
            size if size > self._page else 0, index_type(size)
        )
        self._region_ends = np.arange(0, size, self._page)
        self._turn_to(0)

    def push(
        self, ranks: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        """Add tuples to the queue. Their ranks must exceed every rank already popped."""
        if self._end < self._size:
            deferred = np.flatnonzero(ranks >= self._end)
            deferred = deferred[np.argsort(ranks[deferred])]
            self._append(ranks[deferred], positions[deferred], prefixes[deferred])
            ranks, positions, prefixes = (
                np.delete(field, deferred) for field in (ranks, positions, prefixes)
            )
        self.positions[ranks], self.prefixes[ranks] = positions, prefixes
        self._is_present[ranks - self._start] = True

    def pops(self, max_items: int) -> Iterator[slice]:
        """Yield slices of up to ``max_items`` consecutive ranks, lowest first.

        A slice stops before a missing rank, which must be pushed before the next slice is requested.
        """
        rank = 0
        while rank < self._size:
            if rank == self._end:
                self._turn_to(rank)
            is_present = self._is_present[rank - self._start :][:max_items]
            popped = slice(rank, rank + (int(is_present.argmin()) or len(is_present)))
            yield popped
            rank = popped.stop

    def _append(
        self, ranks: np.ndarray, positions: np.ndarray, prefixes: np.ndarray
    ) -> None:
        run_starts, counts = find_runs(ranks // self._page)
        pages = ranks[run_starts] // self._page
        indices = concat_ranges(self._region_ends[pages], counts)
        self._region_ends[pages] += counts
        (
            self._waiting_ranks[indices],
            self.positions[indices],
            self.prefixes[indices],
        ) = (ranks, positions, prefixes)

    def _turn_to(self, start: int) -> None:
        self._start, self._end = start, min(start + self._page, self._size)
        self._is_present = np.zeros(self._end - start, bool)
        pending = slice(start, self._region_ends[start // self._page])
        self.push(
            self._waiting_ranks[pending],
            self.positions[pending].copy(),
            self.prefixes[pending].copy(),
        )
