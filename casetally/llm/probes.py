"""Find candidate spans for approximate multi-pattern matching on words."""

from collections.abc import Iterator, Sequence

import numpy as np

from casetally.llm.arrays import (
    split_by_size,
    counts_to_offsets,
    counts_to_segment_ids,
    lookup_sorted,
    ranges,
    segment_sums,
)

# A higher value means more word lookups and fewer candidates to verify. Matches are unaffected.
_REQUIRED_HITS = 4
_HIT_BATCH_SIZE = 1 << 18


class RareWordIndex:
    """A prefix-filter index over the rarest words of each pattern.

    A span missing at most m of a pattern's words contains at least k of any m + k of them, so
    probing only the rarest m + k produces no false negatives.
    """

    def __init__(self, patterns: Sequence[tuple[np.ndarray, int]]):
        """Build the index from (word hashes, maximum missing words) pairs.

        Hashes must be ordered rarest first, and the maximum must be less than the word count.
        """
        probes = [
            hashes[: max_missing + _REQUIRED_HITS] for hashes, max_missing in patterns
        ]
        sizes = np.array([len(hashes) for hashes in probes], np.int64)
        self._needed = sizes - np.array(
            [max_missing for _, max_missing in patterns], np.int64
        )
        self._offsets = counts_to_offsets(sizes)
        self._owners = counts_to_segment_ids(sizes)
        probe_hashes = np.concatenate([np.empty(0, np.uint64), *probes])
        self._vocabulary, self._codes = np.unique(probe_hashes, return_inverse=True)
        self._is_ending = (
            np.bincount(probe_hashes.astype(np.uint16), minlength=1 << 16) > 0
        )

    def runs(
        self, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate spans as (pattern ids, first positions, last positions).

        Each span is a run of exactly the number of hits its pattern requires.
        """
        # Prefilter on the low 16 hash bits, which rules out most words far faster than a search.
        candidates = np.flatnonzero(self._is_ending.take(hashes.astype(np.uint16)))
        positions, codes = lookup_sorted(self._vocabulary, hashes[candidates])
        positions = candidates[positions[np.argsort(codes)]]
        counts = np.bincount(codes, minlength=len(self._vocabulary))
        starts = counts_to_offsets(counts)[self._codes]
        counts = counts[self._codes]
        for batch in split_by_size(
            segment_sums(counts, self._offsets), _HIT_BATCH_SIZE
        ):
            probe_slice = slice(self._offsets[batch.start], self._offsets[batch.stop])
            keys = np.repeat(self._owners[probe_slice] << 32, counts[probe_slice])
            keys = np.sort(
                keys | positions[ranges(starts[probe_slice], counts[probe_slice])]
            )
            pattern_ids, hits = keys >> 32, keys & 0xFFFFFFFF
            run_ends = np.arange(len(keys)) + self._needed[pattern_ids] - 1
            is_complete = (run_ends < len(keys)) & (
                pattern_ids.take(run_ends, mode="clip") == pattern_ids
            )
            yield pattern_ids[is_complete], hits[is_complete], hits[
                run_ends[is_complete]
            ]
