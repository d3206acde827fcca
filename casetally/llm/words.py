"""Vectorised word tokenization and hashing for batches of texts."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from casetally.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    get_byte_buffers,
    mix64,
    ranges,
    run_offsets,
    take_spans,
)


def byte_set(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


_NON_WHITESPACE = ~byte_set(string.whitespace)
_LETTERS = byte_set(string.ascii_letters + string.digits) | (np.arange(256) >= 0x80)
_LETTER_OR_MARK = _NON_WHITESPACE.astype(np.uint8) + _LETTERS

# UTF-8 prefixes of the non-ASCII punctuation blocks: Latin-1 (first of two bytes), and General
# and CJK punctuation (first two of three bytes).
_LATIN_PUNCTUATION = 0xC2
_WIDE_PUNCTUATION = (0xE280, 0xE281, 0xE380)


def between_spaces(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that words are delimited by ASCII whitespace."""
    return _NON_WHITESPACE.take(data)


def letters_and_marks(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that alphanumeric runs and ASCII punctuation runs are separate words."""
    return _LETTER_OR_MARK.take(data)


def letters_only(data: np.ndarray) -> np.ndarray:
    """Classify bytes so that words are alphanumeric runs in any script."""
    is_letter = _LETTERS.take(data)
    two_byte = np.flatnonzero(data == _LATIN_PUNCTUATION)
    three_byte = np.flatnonzero(data >= 0xE2)
    three_byte = three_byte[
        np.isin(
            data[three_byte].astype(int) << 8 | data[three_byte + 1], _WIDE_PUNCTUATION
        )
    ]
    is_letter[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return is_letter


@dataclass(frozen=True)
class Words:
    """The words of a text column, stored as byte spans.

    `data` holds the concatenated texts, each terminated by a newline. The words of text i have
    indices from `offsets[i]` up to `offsets[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, classify_bytes: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """Split texts into words: byte runs with the same non-zero class from `classify_bytes`."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        terminated = pc.binary_join_element_wise(
            texts, empty, newline, null_handling="replace"
        )
        data, text_offsets = get_byte_buffers(terminated)
        byte_classes = classify_bytes(data)[: text_offsets[-1]]
        boundaries = run_offsets(byte_classes)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray) -> pa.Array:
        return take_spans(self.data, self.starts[indices], self.ends[indices]).cast(
            pa.large_string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Nearly all words fit in one or two uint64 values."""
        lengths = self.ends - self.starts
        uint64_view = sliding_uint64_view(self.data)
        heads = uint64_view[self.starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        over_8_idx = np.flatnonzero(lengths > 8)
        tails = uint64_view[self.starts[over_8_idx] + 8] & LOW_BYTE_MASKS.take(
            lengths[over_8_idx] - 8, mode="clip"
        )
        hashes[over_8_idx] = mix64(hashes[over_8_idx] + tails)
        over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
        buffer = self.data.data
        spans = zip(self.starts[over_16_idx], self.ends[over_16_idx])
        hashes[over_16_idx] = [
            xxh3_64_intdigest(buffer[start:end]) for start, end in spans
        ]
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of `width`-word n-grams within texts, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.offsets[:-1], counts), counts


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of up to `width` words starting at each word."""
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes[:-offset] = hashes[:-offset] * GOLDEN_RATIO_64 + word_hashes[offset:]
    return mix64(hashes)
