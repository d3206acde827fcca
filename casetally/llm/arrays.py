"""Helpers for flattened variable-length data such as texts, words and runs of equal keys."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Zero padding after the last text, so that 16 bytes can be read from any position.
_PADDING = np.zeros(16, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Distinct inputs never collide."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded data buffer and value offsets of a string or binary column."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return np.concatenate([data, _PADDING]), offsets - offsets[0]


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy each span of `data` into a binary column. Spans may overlap."""
    spans = pa.LargeListViewArray.from_arrays(starts, ends - starts, data)
    buffers = map(
        pa.py_buffer, (counts_to_offsets(ends - starts), spans.flatten().to_numpy())
    )
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 starting at byte offset i."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment index for each element of the flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in a sorted table, and their positions in it."""
    if not len(table):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    positions = np.searchsorted(table, keys)
    matched = np.flatnonzero(table.take(positions, mode="clip") == keys)
    return matched, positions[matched]


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size, excluding the last item of each, is under `limit`."""
    for start, end in pairwise(
        run_offsets(counts_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)
