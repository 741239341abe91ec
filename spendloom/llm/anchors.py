"""Winnowing fingerprints: identical byte windows always get the same fingerprint, regardless of position.

A window's anchor is its n-gram with the minimum hash, and that hash is the window's fingerprint. Adjacent windows
usually share an anchor, so each text yields few segments. See Schleimer, Wilkerson and Aiken, "Winnowing: Local
Algorithms for Document Fingerprinting" (2003).
"""

import numpy as np
import pyarrow as pa

from spendloom.llm.arrays import (
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    is_run_start,
)

# Segments are split at every multiple of this many windows within a text, even in a long run of one repeated byte.
SECTION_SIZE = 4096
SEGMENTS_SCHEMA = "segments array<struct<fingerprint: bigint, start: int, windows: int, anchors: int>>"

_WINDOWS_PER_SLICE = 2**15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def segments(texts: pa.Array, window_size: int, gram_size: int) -> pa.Array:
    """Split each text into runs of consecutive windows that share a ``fingerprint``.

    Texts must be at least ``window_size`` bytes long. ``anchors`` counts the positions first selected as an anchor
    within the run. If it sums to 1 across all segments with a given fingerprint, their windows occur nowhere else.
    """
    data, offsets = flat_bytes(texts)
    window_counts = np.diff(offsets) - window_size + 1
    ends = offsets[:-1] + window_counts
    section_counts = -(-window_counts // SECTION_SIZE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.repeat(offsets[:-1], section_counts)
        + SECTION_SIZE * concat_ranges(0, section_counts)
    ] = True
    is_boundary[ends] = True

    runs = []
    for slice_start in range(0, ends[-1], _WINDOWS_PER_SLICE):
        hashes = _gram_hashes(
            data[slice_start : slice_start + _WINDOWS_PER_SLICE + window_size - 1],
            gram_size,
        )
        anchors = _sliding_argmin(
            hashes,
            window_size - gram_size + 1,
            (_WINDOWS_PER_SLICE + window_size).bit_length(),
        )
        starts = np.flatnonzero(
            is_run_start(anchors)
            | is_boundary[slice_start : slice_start + len(anchors)]
        )
        runs.append(
            (
                slice_start + starts,
                slice_start + anchors[starts],
                hashes[anchors[starts]].view(np.int64),
            )
        )
    starts, anchors, fingerprints = map(np.concatenate, zip(*runs))

    text_indices = np.searchsorted(offsets, starts, "right") - 1
    first_run_indices = np.flatnonzero(is_run_start(fingerprints) | is_boundary[starts])
    new_anchor_counts = np.add.reduceat(
        is_run_start(anchors, text_indices), first_run_indices, dtype=np.int32
    )
    starts = starts[first_run_indices]
    text_indices = text_indices[first_run_indices]
    windows_per_segment = np.diff(starts, append=ends[-1]).astype(np.int32)
    fields = [
        fingerprints[first_run_indices],
        (starts - offsets[text_indices]).astype(np.int32),
        windows_per_segment,
        new_anchor_counts,
    ]
    is_within_text = starts < ends[text_indices]
    runs = pa.StructArray.from_arrays(
        fields, ["fingerprint", "start", "windows", "anchors"]
    ).filter(is_within_text)
    return list_array(
        runs,
        lengths_to_offsets(
            np.bincount(text_indices[is_within_text], minlength=len(texts))
        ),
    )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    """Hash the n-gram at each position by combining hashes of shorter n-grams of doubling width."""
    width = 8 if gram_size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < gram_size:
        step = min(width, gram_size - width)
        mixed = hashes[:-step] * _GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return mix64(hashes)


def _sliding_argmin(
    hashes: np.ndarray, window_size: int, index_bits: int
) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, ignoring the low ``index_bits`` bits."""
    mask, width = np.uint64(2**index_bits - 1), 1
    minima = hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & mask).view(np.int64)
