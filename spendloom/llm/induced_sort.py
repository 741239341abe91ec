"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

A suffix is S-type (``_RISING``) if it sorts before the next suffix and L-type (``_FALLING``) otherwise. An S-type
suffix that follows an L-type one is a leftmost S-type (LMS) suffix. Given the sorted LMS suffixes, an ascending scan of
a priority queue induces the order of the L-type suffixes, and a descending scan that of the S-type suffixes. The LMS
suffixes are sorted by naming the LMS substrings and recursing on the names. Each queue entry carries its LCP with the
previous entry, which is induced in the same scan. See Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in
External Memory" (2013).

``ScratchSpace`` bounds memory usage: queues are paged, and all other arrays that grow with the text are memory-mapped
and processed in chunks. A scan pops all ready entries as one batch, so each step is a few vectorised operations.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from spendloom.llm.arrays import concat_ranges, find_runs
from spendloom.llm.scratch import ScratchSpace, SuffixQueue, index_type

MAX_LIMIT = np.iinfo(np.int16).max - 1

_FALLING, _RISING = 0, 1
_TUPLES_PER_POP = 2**14


class SortedSuffixes(NamedTuple):
    """A suffix array and its LCP array.

    ``prefixes[i]`` is the LCP length of the suffixes at ``positions[i - 1]`` and ``positions[i]``. The first and last
    entries are 0.
    """

    positions: np.ndarray
    prefixes: np.ndarray


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, scratch: ScratchSpace
) -> SortedSuffixes:
    """Build the suffix and LCP arrays of ``text``, capping LCP values at ``max_lcp``.

    All symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if alphabet_size == len(text) and _all_distinct(text, scratch):
        return _invert_permutation(text, scratch)
    level = _RecursionLevel(text, alphabet_size, scratch)
    names, n_distinct = level.name_substrings()
    # Each name represents at least two symbols, so the LCP cap can be halved.
    sorted_lms = level.translate(
        sort_suffixes(names, n_distinct, -(-max_lcp // 2), scratch), max_lcp
    )
    positions, lcp = level.induce(sorted_lms, max_lcp)
    # Extend the LCPs: scans compare suffix types as well as symbols, and types can differ in the last run before a
    # mismatch.
    for chunk in scratch.slices(len(text), 1):
        lcp[chunk] = _common_prefix_lengths(
            text, positions[_before(chunk)], positions[chunk], lcp[chunk], max_lcp
        )
    return SortedSuffixes(positions, lcp)


class _RecursionLevel:
    """The state for one level of the recursion.

    A suffix's bucket key is ``2 * symbol + suffix_type``. ``valleys`` holds the LMS positions in text order.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self.scratch = scratch
        self.index = index_type(len(text))
        self.keys = keys = scratch.zeros(
            len(text),
            np.int16 if alphabet_size < 2**14 else index_type(2 * alphabet_size),
        )
        keys[-1] = _RISING
        for chunk in reversed(scratch.slices(len(text) - 1)):
            symbols = text[chunk.start : chunk.stop + 1].astype(keys.dtype)
            run_starts, run_lengths = find_runs(symbols)
            symbols = symbols[run_starts]
            is_s_type = np.append(symbols[:-1] < symbols[1:], keys[chunk.stop] & 1)
            keys[chunk] = np.repeat(2 * symbols + is_s_type, run_lengths)[:-1]

        chunks = scratch.slices(len(text), 1)
        lms_chunks = (
            chunk.start + np.flatnonzero(keys[chunk] & 1 > keys[_before(chunk)] & 1)
            for chunk in chunks
        )
        self.valleys = scratch.concatenate(lms_chunks, self.index)
        self.bucket_sizes = self._count(
            (keys[chunk] for chunk in scratch.slices(len(text))), 2 * alphabet_size
        )
        # The ascending scan processes only the L-type and LMS suffixes.
        chunks = scratch.slices(len(self.valleys))
        self.upward_sizes = self._count(
            (keys[self.valleys[chunk]] for chunk in chunks), 2 * alphabet_size
        )
        self.upward_sizes[_FALLING::2] = self.bucket_sizes[_FALLING::2]

    def name_substrings(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (dense rank) of each LMS substring and the number of distinct names."""
        scratch = self.scratch
        lms_positions = self.valleys
        last_idx = len(self.valleys) - 1
        positions, _ = self.induce(
            SortedSuffixes(lms_positions, scratch.zeros(len(lms_positions), np.int16)),
            0,
        )
        lms_ids = scratch.zeros(len(positions), self.index)
        for chunk in scratch.slices(len(lms_positions)):
            lms_ids[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        id_chunks = (
            lms_ids[positions[chunk]] for chunk in scratch.slices(len(positions))
        )
        order = scratch.concatenate(
            (chunk[chunk > 0] - 1 for chunk in id_chunks), self.index
        )

        names = scratch.zeros(len(lms_positions), self.index)
        last_name = 0
        for chunk in scratch.slices(len(lms_positions), 1):
            starts = lms_positions[order[chunk]]
            lengths = lms_positions[np.minimum(order[chunk] + 1, last_idx)] - starts + 1
            differs = (
                _common_prefix_lengths(
                    self.keys, lms_positions[order[_before(chunk)]], starts, 0, lengths
                )
                < lengths
            )
            names[order[chunk]] = last_name + np.cumsum(differs)
            last_name += int(differs.sum())
        return names, last_name + 1

    def translate(self, reduced: SortedSuffixes, max_lcp: int) -> SortedSuffixes:
        """Map the reduced text's suffix and LCP arrays back to the sorted LMS suffixes of this level."""
        lms_positions, (order, reduced_lcp) = self.valleys, reduced
        sorted_chunks = (
            lms_positions[order[chunk]] for chunk in self.scratch.slices(len(order))
        )
        positions = self.scratch.concatenate(sorted_chunks, self.index)
        lcp = self.scratch.zeros(len(order), np.int16)
        for chunk in self.scratch.slices(len(order), 1):
            min_lcp = (
                lms_positions[order[chunk] + reduced_lcp[chunk]] - positions[chunk]
            )
            lcp[chunk] = _common_prefix_lengths(
                self.keys, positions[_before(chunk)], positions[chunk], min_lcp, max_lcp
            )
        return SortedSuffixes(positions, lcp)

    def induce(self, lms_suffixes: SortedSuffixes, max_lcp: int) -> SortedSuffixes:
        """Induce the order of all suffixes from the LMS suffixes.

        If ``lms_suffixes`` is unsorted, each suffix is sorted only up to its next LMS position.
        """
        ascending = self._scan(lms_suffixes, _FALLING, self.upward_sizes, max_lcp)
        descending = self._scan(
            _reverse_suffix_order(ascending), _RISING, self.bucket_sizes, max_lcp
        )
        return _reverse_suffix_order(descending)

    def _count(self, key_chunks: Iterable[np.ndarray], buckets: int) -> np.ndarray:
        sizes = self.scratch.zeros(buckets, np.int64)
        for keys in key_chunks:
            np.add.at(sizes, keys, 1)
        return sizes

    def _scan(
        self,
        seeds: SortedSuffixes,
        suffix_type: int,
        bucket_sizes: np.ndarray,
        max_lcp: int,
    ) -> SortedSuffixes:
        """Run one induction scan for the suffixes of ``suffix_type``.

        Enqueue the seeds of the opposite type, then pop each suffix and push its predecessor if it has ``suffix_type``.
        """
        next_ranks = self.scratch.zeros(len(bucket_sizes), np.int64)
        scan_order = slice(None, None, 1 if suffix_type == _FALLING else -1)
        np.cumsum(bucket_sizes[scan_order][:-1], out=next_ranks[scan_order][1:])
        queue = SuffixQueue(int(bucket_sizes.sum()), self.index, self.scratch)
        for chunk in self.scratch.slices(len(seeds.positions)):
            assigned = _assign_bucket_ranks(
                self.keys.take(seeds.positions[chunk]), 1 - suffix_type, next_ranks
            )
            queue.push(
                assigned.ranks,
                seeds.positions[chunk][assigned.rows],
                seeds.prefixes[chunk][assigned.rows],
            )

        inducer = _LcpInducer(self.scratch.zeros(len(bucket_sizes), np.int64), max_lcp)
        for popped in queue.pops(_TUPLES_PER_POP):
            # Wrap around so that the sentinel is the predecessor of position 0.
            prev_pos = queue.positions[popped] - 1
            prev_pos[prev_pos < 0] = len(self.keys) - 1
            assigned = _assign_bucket_ranks(
                self.keys.take(prev_pos), suffix_type, next_ranks
            )
            queue.push(
                assigned.ranks,
                prev_pos[assigned.rows],
                inducer.induce(popped, queue.prefixes[popped], assigned),
            )
        return SortedSuffixes(queue.positions, queue.prefixes)


class _BucketAssignment(NamedTuple):
    """Selected rows of a batch and their ranks, grouped by bucket, with each bucket's key, start offset and count."""

    rows: np.ndarray
    ranks: np.ndarray
    buckets: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def _assign_bucket_ranks(
    keys: np.ndarray, suffix_type: int, next_ranks: np.ndarray
) -> _BucketAssignment:
    """Assign each row of ``suffix_type`` the next free rank in its bucket, in row order, and advance ``next_ranks``."""
    rows = np.flatnonzero(keys & 1 == suffix_type)
    row_bits = len(keys).bit_length()
    packed = np.sort(keys[rows].astype(np.int64) << row_bits | rows)
    buckets = packed >> row_bits
    run_starts, counts = find_runs(buckets)
    buckets = buckets[run_starts]
    starts = next_ranks[buckets]
    next_ranks[buckets] = starts + counts
    return _BucketAssignment(
        packed & (2**row_bits - 1),
        concat_ranges(starts, counts),
        buckets,
        run_starts,
        counts,
    )


class _LcpInducer:
    """Induces LCP values during a scan using range minimum queries.

    The LCP of adjacent suffixes in a bucket is one more than the minimum LCP popped between the suffixes that induced
    them. An earlier value can only be that minimum if it is smaller than all later ones, so a monotonic stack of at
    most ``max_lcp`` values is sufficient.
    """

    def __init__(self, last_pushed: np.ndarray, max_lcp: int):
        self._since, self._limit = last_pushed, max_lcp
        # A bucket with no pushes yet queries from rank 0, where the -1 sentinel gives its first suffix an LCP of 0.
        self._ranks = np.zeros(1, np.int64)
        self._minima = np.array([-1, max_lcp], np.int16)

    def induce(
        self, popped: slice, lcp: np.ndarray, assigned: _BucketAssignment
    ) -> np.ndarray:
        """Return the LCP values of the assigned rows' predecessors, given the LCP values of all popped rows."""
        range_min = np.zeros(len(assigned.rows), np.int16)
        if not self._limit:
            return range_min
        lcp = np.concatenate([lcp, self._minima[-1:]])
        range_min[1:] = np.minimum.reduceat(lcp, assigned.rows + 1)[:-1]
        prev_min = self._minima[self._ranks.searchsorted(self._since[assigned.buckets])]
        range_min[assigned.firsts] = np.minimum(
            prev_min, np.minimum.accumulate(lcp)[assigned.rows[assigned.firsts]]
        )
        self._since[assigned.buckets] = assigned.rows[
            assigned.firsts + assigned.counts - 1
        ] + (popped.start + 1)

        reverse_cummin = np.minimum.accumulate(lcp[::-1])[::-1]
        n_retained = self._minima.searchsorted(reverse_cummin[0])
        new_idx = np.flatnonzero(lcp[:-1] < reverse_cummin[1:])
        self._ranks = np.concatenate([self._ranks[:n_retained], new_idx + popped.start])
        self._minima = np.concatenate(
            [self._minima[:n_retained], lcp[new_idx], self._minima[-1:]]
        )
        return np.minimum(range_min + 1, self._limit)


def _common_prefix_lengths(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_lcp: np.ndarray | int,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at ``max_lcp``.

    The first ``min_lcp`` symbols are assumed to match.
    """
    limits = np.broadcast_to(max_lcp, len(left))
    lengths = np.minimum(min_lcp, limits, dtype=np.int64)
    active_rows = np.flatnonzero(lengths < limits)
    while len(active_rows):
        offsets = lengths[active_rows]
        active_rows = active_rows[
            symbols[left[active_rows] + offsets]
            == symbols[right[active_rows] + offsets]
        ]
        lengths[active_rows] += 1
        active_rows = active_rows[lengths[active_rows] < limits[active_rows]]
    return lengths


def _all_distinct(text: np.ndarray, scratch: ScratchSpace) -> bool:
    seen = scratch.zeros(len(text), bool)
    for chunk in scratch.slices(len(text)):
        seen[text[chunk]] = True
    return bool(seen.all())


def _invert_permutation(
    permutation: np.ndarray, scratch: ScratchSpace
) -> SortedSuffixes:
    positions = scratch.zeros(len(permutation), index_type(len(permutation)))
    for chunk in scratch.slices(len(permutation)):
        positions[permutation[chunk]] = np.arange(chunk.start, chunk.stop)
    return SortedSuffixes(positions, scratch.zeros(len(permutation) + 1, np.int16))


def _reverse_suffix_order(suffixes: SortedSuffixes) -> SortedSuffixes:
    return SortedSuffixes(suffixes.positions[::-1], suffixes.prefixes[::-1])


def _before(chunk: slice) -> slice:
    return slice(chunk.start - 1, chunk.stop - 1)
