"""Compute one task's shard of the Gram matrix CᵀWC.

C holds the feature counts per passage and W the passage weights, so the product sums word
co-occurrences within passages. It is symmetric, so only a block lower-triangular part L with
L + Lᵀ = CᵀWC is stored, using the sparse `PAIR_ROWS` schema. Each row covers one `feature` and one
`tile` of columns, with a `present` bitmap of the non-zero columns and their `sums`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from casetally.llm.arrays import (
    get_byte_buffers,
    counts_to_offsets,
    run_offsets,
    take_spans,
)

PAIR_ROWS = "tile BIGINT, feature BIGINT, present BINARY, n_sums BIGINT, sums BINARY"
# Features are sharded across tasks by their low bits, so each task holds 70 MB of sums.
N_SHARES = 1 << 3

_TILE_COLUMNS = 256
_HELD_STRIDES = 1 << 20
_WORDS_AT_ONCE = 1024


class CooccurrenceAccumulator:
    """Accumulate the rows of L for the feature shard given by `share`. Feature 0 is padding.

    A passage spans two adjacent strides, so a word co-occurs with the words in its own stride and
    both neighbouring strides. Strides are buffered so that each row is updated once per flush.
    """

    def __init__(self, n_features: int, stride_words: int, share: int):
        self._share = share
        self._features = np.arange(share, n_features, N_SHARES)
        self._offsets = counts_to_offsets(self._features // _TILE_COLUMNS + 1)
        self._sums = np.zeros((self._offsets[-1], _TILE_COLUMNS), np.float32)
        # Row i + 1 stores stride i and the weight of the passage that starts there.
        self._strides = np.zeros((_HELD_STRIDES + 2, stride_words), np.uint16)
        self._weights = np.zeros(_HELD_STRIDES + 1, np.float32)
        key_type = np.min_scalar_type(len(self._features) * _HELD_STRIDES - 1)
        self._keys = np.empty(self._strides.size, key_type)
        self._n_strides = self._n_keys = 0

    def add(
        self, strides: np.ndarray, passage_starts: np.ndarray, weights: np.ndarray
    ) -> None:
        """Buffer the weighted passages that start at the stride indices `passage_starts`."""
        if self._n_strides + len(strides) > _HELD_STRIDES:
            self._settle()
        self._strides[self._n_strides + 1 :][: len(strides)] = strides
        weights_by_start = np.bincount(passage_starts, weights, len(strides))
        self._weights[self._n_strides + 1 :][: len(strides)] = weights_by_start
        positions = np.flatnonzero(
            ((strides & (N_SHARES - 1)) == self._share) & (strides != 0)
        )
        rows = strides.take(positions).astype(np.int64) // N_SHARES
        keys = rows * _HELD_STRIDES + positions // strides.shape[1] + self._n_strides
        self._keys[self._n_keys :][: len(keys)] = keys
        self._n_strides += len(strides)
        self._n_keys += len(keys)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the accumulated sums as `PAIR_ROWS` record batches, omitting all-zero rows."""
        self._settle()
        n_tiles = np.diff(self._offsets)
        for tile in range(n_tiles[-1]):
            rows = np.flatnonzero(n_tiles > tile)
            sums = self._sums[self._offsets[rows] + tile]
            present = sums != 0
            counts = np.count_nonzero(present, axis=1)
            columns = {
                "tile": np.full(len(rows), tile),
                "feature": self._features[rows],
                "present": _to_binary_array(
                    np.packbits(present), np.full(len(rows), _TILE_COLUMNS // 8)
                ),
                "n_sums": counts,
                "sums": _to_binary_array(sums.take(np.flatnonzero(present)), counts),
            }
            yield pa.record_batch(columns).filter(counts > 0)

    def _settle(self) -> None:
        """Flush the buffered strides, adding their co-occurrences to the sums."""
        keys = self._keys[: self._n_keys]
        keys.sort()
        row_starts = keys.searchsorted(
            np.arange(len(self._features), dtype=keys.dtype) * _HELD_STRIDES
        )
        keys &= _HELD_STRIDES - 1
        for row, stride_indices in enumerate(np.split(keys, row_starts[1:])):
            if len(stride_indices):
                sums = self._sums[self._offsets[row] : self._offsets[row + 1]].ravel()
                sums[1:] += self._around(stride_indices)[1 : len(sums)].astype(
                    np.float32
                )
        self._n_strides = self._n_keys = 0

    def _around(self, stride_indices: np.ndarray) -> np.ndarray:
        """Return the weighted count of each feature in the passages containing the given strides."""
        # Accumulate in float64: frequent pairs have too many terms to sum accurately in float32.
        counts = np.zeros(len(self._features) * N_SHARES, np.float64)
        for start in range(0, len(stride_indices), _WORDS_AT_ONCE):
            rows = (
                stride_indices[start : start + _WORDS_AT_ONCE] + np.arange(3)[:, None]
            )
            left_weights, right_weights = self._weights.take(rows[:2])
            weights = np.concatenate(
                [left_weights, left_weights + right_weights, right_weights],
                dtype=np.float64,
            )
            context_features = self._strides.take(rows, axis=0).astype(np.intp)
            np.add.at(
                counts,
                context_features.ravel(),
                weights.repeat(context_features.shape[2]),
            )
        return counts


def multiply_gram_matrix(
    pair_batches: Iterable[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    """Return the partial product CᵀWC @ `basis` for `PAIR_ROWS` given in any order."""
    product = np.zeros_like(basis)
    for batch in pair_batches:
        tiles = batch["tile"].to_numpy()
        features = batch["feature"].to_numpy()
        run_ids = np.cumsum(np.diff(features, prepend=0) <= 0)
        for start, end in pairwise(run_offsets(tiles, run_ids)):
            rows = features[start:end]
            sums = np.zeros((end - start, _TILE_COLUMNS), np.float32)
            present = np.unpackbits(_concat_bytes(batch["present"][start:end])).view(
                bool
            )
            sums.ravel()[np.flatnonzero(present)] = _concat_bytes(
                batch["sums"][start:end]
            ).view("<f4")
            # Diagonal tiles store each pair in both orders, so halve them to avoid double counting.
            sums[rows // _TILE_COLUMNS == tiles[start]] /= 2
            columns = slice(
                tiles[start] * _TILE_COLUMNS, (tiles[start] + 1) * _TILE_COLUMNS
            )
            product[rows] += sums @ basis[columns]
            product[columns] += sums.T @ basis[rows]
    return product


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    byte_offsets = counts_to_offsets(counts) * values.itemsize
    return take_spans(values.view(np.uint8), byte_offsets[:-1], byte_offsets[1:]).cast(
        pa.binary()
    )


def _concat_bytes(column: pa.Array) -> np.ndarray:
    data, offsets = get_byte_buffers(column)
    return data[: offsets[-1]]
