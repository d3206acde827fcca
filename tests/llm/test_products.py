"""Tests comparing co-occurrence matrix multiplication with a dense NumPy reference."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from casetally.llm import products
from casetally.llm.latent import BLANK, STRIDE_WORDS
from casetally.llm.products import (
    N_SHARES,
    CooccurrenceAccumulator,
    multiply_gram_matrix,
)

N_FEATURES = 1536


def pairs_of(blocks: list[tuple]) -> pa.Table:
    batches = []
    for shard in range(N_SHARES):
        accumulator = CooccurrenceAccumulator(N_FEATURES, STRIDE_WORDS, shard)
        for block in blocks:
            accumulator.add(*block)
        batches += accumulator.batches()
    return pa.Table.from_batches(batches)


@pytest.mark.parametrize("order", [None, "tile", "feature"])
def test_gram_product_is_independent_of_batching_and_order(order):
    rng = np.random.default_rng(0)
    basis = rng.random((N_FEATURES, 5), np.float32)
    blocks, expected = [], np.zeros(basis.shape)
    for size in (256, 100, 2, 90, 200, 7):
        strides = (rng.zipf(1.2, (size, STRIDE_WORDS)) - 1) * 77 % N_FEATURES
        passage_starts = np.flatnonzero(np.arange(size - 1) % 7 < 6)
        weights = rng.random(len(passage_starts))
        blocks.append((strides, passage_starts, weights))
        passages = (strides[start : start + 2] for start in passage_starts)
        counts = np.array(
            [np.bincount(p[p != BLANK], minlength=N_FEATURES) for p in passages]
        )
        expected += counts.T @ (weights[:, None] * counts @ basis)
    with mock.patch.object(products, "_HELD_STRIDES", 256):
        pairs = pa.concat_tables(map(pairs_of, (blocks[:4], [], blocks[4:])))
    batches = (
        (pairs.sort_by(order) if order else pairs).combine_chunks().to_batches(700)
    )
    assert multiply_gram_matrix(batches, basis) == pytest.approx(expected, rel=1e-5)


def test_high_frequency_pair_does_not_lose_precision():
    n_passages, word_id = 30_000, 700
    strides = np.full((n_passages + 1, STRIDE_WORDS), word_id)
    pairs = pairs_of([(strides, np.arange(n_passages), np.full(n_passages, 0.1))])
    product = multiply_gram_matrix(
        pairs.to_batches(), np.ones((N_FEATURES, 1), np.float32)
    )
    assert np.flatnonzero(product).tolist() == [word_id] and len(pairs) == 1
    assert product[word_id, 0] == pytest.approx(
        0.1 * n_passages * (2 * STRIDE_WORDS) ** 2, rel=1e-6
    )
