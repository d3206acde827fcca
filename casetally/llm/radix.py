"""A depth-limited most-significant-digit (MSD) radix sort of suffixes."""

import numpy as np

from casetally.llm.arrays import sliding_uint64_view, counts_to_offsets, run_offsets


def equal_prefix_groups(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of suffixes into subgroups that share their first `depth` bytes.

    `suffixes` holds offsets into the padded byte buffer `data`, stored contiguously by group, and
    `sizes` holds the group sizes. The result has the same layout, is sorted lexicographically
    within each original group, and omits singleton groups.

    Each pass sorts every group by its next digit and splits it where the digit changes. A digit
    has as many bytes as fit in a 64-bit key alongside the group id and the index within the group.
    """
    uint64_view = sliding_uint64_view(data)
    prefix_len = 0
    while prefix_len < depth and len(suffixes):
        index_bits = int(sizes.max() - 1).bit_length()
        digit_bytes = min(
            (64 - len(sizes).bit_length() - index_bits) // 8, depth - prefix_len
        )
        group_starts = np.repeat(counts_to_offsets(sizes)[:-1], sizes)

        keys = uint64_view[suffixes + prefix_len].byteswap() >> (64 - 8 * digit_bytes)
        keys |= np.repeat(
            np.arange(len(sizes), dtype=np.uint64) << (8 * digit_bytes), sizes
        )
        keys <<= index_bits
        keys |= (np.arange(len(suffixes)) - group_starts).view(np.uint64)
        keys.sort()

        order = group_starts + (keys & ((1 << index_bits) - 1)).view(np.int64)
        sizes = np.diff(run_offsets(keys >> index_bits))
        suffixes = suffixes[order[np.repeat(sizes > 1, sizes)]]
        sizes = sizes[sizes > 1]
        prefix_len += digit_bytes
    return suffixes, sizes
