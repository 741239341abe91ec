"""NumPy and Arrow helpers for ragged data, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.add.accumulate(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each row."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    (starts,) = is_run_start(*columns).nonzero()
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(columns[0])
    return starts, ends - starts


def bounded_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total cost of at most ``max_cost``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_cost, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its value offsets. The array must not contain nulls."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flat_values(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. The inverse of ``flat_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_words(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in the flattened texts, and each text's offset into those hashes.

    A word is a run of bytes with the same class in the ``byte_classes`` lookup table. Class 0 marks separators.
    """
    classes = byte_classes.take(data)
    is_start = is_run_start(classes)
    is_start[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    is_word = classes[starts] != 0
    words = (
        binary_array(data, np.append(starts, len(data)))
        .filter(is_word)
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(starts[is_word], offsets)
