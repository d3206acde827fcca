"""Latent semantic analysis of short passages, using a distributed randomised SVD of TF-IDF rows.

A passage is a row of `PASSAGE_WORDS` hashed words, padded with `BLANK`. Passages are sliding
windows that start every `STRIDE_WORDS` words, so each spans two strides and overlaps its
neighbours by half.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casetally.llm.arrays import (
    get_byte_buffers,
    counts_to_offsets,
    counts_to_segment_ids,
    ranges,
    take_spans,
)
from casetally.llm.products import (
    N_SHARES,
    PAIR_ROWS,
    CooccurrenceAccumulator,
    multiply_gram_matrix,
)
from casetally.llm.tasks import map_slices, ship_library, valid_text
from casetally.llm.words import Words, letters_only
from casetally.parallel import run_concurrently
from casetally.sources.workspace import materialise, materialise_and_release

STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
N_FEATURES = 1 << 14
BLANK = 0

_OVERSAMPLING = 32
_POWER_PASSES = 2
# A partition's partial sums take up to 0.6 GB, so amortise them over many rows (256 MB of input).
_MAX_ROWS_PER_PART = 1 << 23
# Each power iteration task emits a product as large as the basis, so amortise it over many sums.
_MAX_SUMS_PER_TASK = 1 << 26
_ROWS_PER_BLOCK = 1 << 15
_ROWS_AT_ONCE = 128
_SLABS = 32
_SLAB_ROWS = "slab BIGINT, floats BINARY"
_ROUNDING_NOISE = 1e-11


@dataclass(frozen=True)
class Passages:
    """Passages for a batch of texts. Passage i spans strides `firsts[i]` and `firsts[i] + 1`.

    Text t has passages `offsets[t]` to `offsets[t + 1]` and word hashes `word_offsets[t]` to
    `word_offsets[t + 1]`. Both ranges are empty for a text without words.
    """

    hashes: np.ndarray
    word_offsets: np.ndarray
    strides: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages, treating lowercased runs of letters and digits as words."""
        words = Words.of(pc.utf8_lower(texts), letters_only)
        hashes = words.hashes()
        passage_counts = np.maximum(
            (words.counts - 1) // STRIDE_WORDS, words.counts > 0
        )
        stride_offsets = counts_to_offsets(passage_counts + 1)
        strides = np.full(stride_offsets[-1] * STRIDE_WORDS, BLANK, np.int32)
        strides[ranges(stride_offsets[:-1] * STRIDE_WORDS, words.counts)] = _features(
            hashes
        )
        starts = ranges(stride_offsets[:-1], passage_counts)
        strides = strides.reshape(-1, STRIDE_WORDS)
        return cls(
            hashes, words.offsets, strides, starts, counts_to_offsets(passage_counts)
        )

    def rows(self, indices: list[int] | slice = slice(None)) -> np.ndarray:
        """Return the sorted features of each selected passage (all passages by default)."""
        return _build_sorted_passage_rows(self.strides, self.firsts[indices])

    def words_of(self, text_idx: int) -> np.ndarray:
        return self.hashes[
            self.word_offsets[text_idx] : self.word_offsets[text_idx + 1]
        ]


@dataclass(frozen=True)
class LatentSpace:
    """Each feature's IDF weight and its per-occurrence contribution to a latent vector.

    The model size depends only on `N_FEATURES` and the rank: 17 MB at rank 256.
    """

    idf: np.ndarray
    word_vectors: np.ndarray

    def directions(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's latent vector, with unit length unless its projection is near zero."""
        embeddings = np.zeros((len(rows), self.word_vectors.shape[1]), np.float32)
        for start in range(0, len(embeddings), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            for features in rows[chunk].T:
                embeddings[chunk] += self.word_vectors.take(features, axis=0)
        return embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True).clip(
            min=1e-6
        )

    def rarest_first(self, hashes: np.ndarray) -> np.ndarray:
        """Return the word hashes sorted by descending IDF."""
        return hashes[np.argsort(-self.idf[_features(hashes)], kind="stable")]


def fit_latent_space(docs: DataFrame, queries: DataFrame, rank: int) -> LatentSpace:
    """Fit a latent space for comparing passages of `docs` with passages of `queries`.

    IDF weights are computed from all document passages. The SVD is fitted on all document and
    query passages, with both sides given equal total weight; otherwise the rare words that
    distinguish a query would barely affect the leading components. Texts are tokenised once and
    materialised for fitting at two bytes per word.
    """

    def extract_passages(texts: DataFrame, side: int) -> DataFrame:
        packed = map_slices(
            texts.select(valid_text()), _pack_features, "features BINARY, size BIGINT"
        )
        return packed.withColumn("side", lit(side))

    passages = materialise(
        extract_passages(docs, 0).union(extract_passages(queries, 1))
    )
    counts_by_side = dict(passages.groupBy("side").sum("size").collect())
    passage_counts = [counts_by_side.get(side, 0) for side in (0, 1)]

    frequencies = _count_passage_frequencies(passages.filter(col("side") == 0))
    idf = np.log((frequencies[BLANK] + 2) / (frequencies + 1)).astype(np.float32)
    # Cap the IDF so that an unseen word is weighted like one that occurs in a single passage.
    idf = np.minimum(idf, np.log(frequencies[BLANK] / 2 + 2), dtype=np.float32)
    idf[BLANK] = 0

    weight = lit([max(count, 1) ** -0.5 for count in passage_counts])[col("side")]
    rows = passages.select("features", weight.alias("weight"))
    vectors = right_singular_vectors(
        rows, idf, rank, sum(passage_counts) // _MAX_ROWS_PER_PART + 1
    )
    vectors *= idf[:, None]
    return LatentSpace(idf, vectors)


def right_singular_vectors(
    rows: DataFrame, idf: np.ndarray, rank: int, n_parts: int
) -> np.ndarray:
    """Return the leading right singular vectors of a weighted TF-IDF matrix A, as columns.

    Each record in `rows` holds the `features` of two or more strides, as an array or packed as
    16-bit integers, and the `weight` of the passages they form.

    Power iteration repeatedly multiplies a random basis by A^T A and orthonormalises it, so that
    it converges towards the leading vectors (Halko, Martinsson and Tropp, 2011). The Gram matrix
    A^T A is computed once and materialised: rows are coalesced into at most `n_parts` partitions,
    and each task handles one feature shard of one partition. Iterations reuse those partial sums
    without rereading the words. Input rows are never shuffled. Only the fixed-size basis and its
    products are transferred, and their copies are released after each iteration.
    """
    ship_library(rows.sparkSession)
    shape = (N_FEATURES, rank + _OVERSAMPLING)
    gram_matrices = _compute_gram_matrices(rows.coalesce(n_parts), idf)
    n_tasks = (
        gram_matrices.agg(F.sum("n_sums")).first()[0] or 0
    ) // _MAX_SUMS_PER_TASK + 1

    def sum_chunks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (chunk.as_buffer() for batch in batches for chunk in batch["floats"])
        total = sum(np.frombuffer(buffer, np.float32) for buffer in buffers)
        yield pa.record_batch({"slab": [key[0].as_py()], "floats": [total.tobytes()]})

    def run_power_iteration(basis: DataFrame | None, n_vectors: int) -> DataFrame:
        broadcast_basis = rows.sparkSession.sparkContext.broadcast(
            None if basis is None else _collect_matrix(basis, shape[1])
        )

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vectors = broadcast_basis.value
            if vectors is None:
                vectors = np.random.default_rng(0).standard_normal(shape, np.float32)
            product = multiply_gram_matrix(batches, vectors * idf[:, None])
            product *= idf[:, None]
            yield from _matrix_to_chunks(product).to_batches()

        partials = gram_matrices.coalesce(n_tasks).mapInArrow(
            multiply_partition, _SLAB_ROWS
        )
        # Without this shuffle, a single task would hold a Python worker for each of the three steps.
        product = (
            partials.repartition("slab")
            .groupBy("slab")
            .applyInArrow(sum_chunks, _SLAB_ROWS)
        )
        next_basis = product.groupBy().applyInArrow(
            lambda chunks: _matrix_to_chunks(
                _top_singular_vectors(_chunks_to_matrix(chunks), n_vectors)
            ),
            _SLAB_ROWS,
        )
        try:
            # Use small files so that reads and writes don't need buffers as large as the basis.
            return materialise_and_release(next_basis.repartition(_SLABS))
        finally:
            broadcast_basis.destroy()

    basis = None
    for _ in range(_POWER_PASSES):
        basis = run_power_iteration(basis, rank + _OVERSAMPLING)
    return _collect_matrix(run_power_iteration(basis, rank), rank)


def _top_singular_vectors(matrix: np.ndarray, n_vectors: int) -> np.ndarray:
    """Return a tall matrix's leading left singular vectors, with zero columns beyond its rank."""
    chunks = (chunk.astype(np.float64) for chunk in np.split(matrix, _SLABS))
    eigvals, eigvecs = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    eigvals[eigvals <= _ROUNDING_NOISE * eigvals[-1]] = np.inf
    return matrix @ (eigvecs / np.sqrt(eigvals))[:, : -n_vectors - 1 : -1].astype(
        np.float32
    )


def _matrix_to_chunks(matrix: np.ndarray) -> pa.Table:
    buffers = [chunk.tobytes() for chunk in np.split(matrix, _SLABS)]
    return pa.table({"slab": np.arange(_SLABS), "floats": buffers})


def _chunks_to_matrix(chunks: pa.Table) -> np.ndarray:
    buffer = b"".join(chunk.as_buffer() for chunk in chunks.sort_by("slab")["floats"])
    return np.frombuffer(buffer, np.float32).reshape(N_FEATURES, -1)


def _collect_matrix(chunks: DataFrame, n_cols: int) -> np.ndarray:
    matrix = np.zeros((N_FEATURES, n_cols), np.float32)
    for chunk_id, buffer in chunks.toLocalIterator():
        matrix.reshape(_SLABS, -1)[chunk_id] = np.frombuffer(buffer, np.float32)
    return matrix


def _compute_gram_matrices(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """Materialise A^T A for each partition of `rows`, before IDF-scaling its rows and columns."""
    shards = (_compute_gram_shard(rows, idf, share) for share in range(N_SHARES))
    # Spark would run a union of single partitions as one task, so run each shard as its own job.
    jobs = (lambda share=share: materialise(share) for share in shards)
    return reduce(DataFrame.union, run_concurrently(rows.sparkSession, *jobs))


def _compute_gram_shard(rows: DataFrame, idf: np.ndarray, share: int) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulator = CooccurrenceAccumulator(N_FEATURES, STRIDE_WORDS, share)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for strides, starts, text_indices in _iter_feature_blocks(
                batch["features"]
            ):
                scales = weights[text_indices] / _compute_tfidf_norms(
                    _build_sorted_passage_rows(strides, starts), idf
                )
                accumulator.add(strides, starts, np.square(scales))
        yield from accumulator.batches()

    return rows.mapInArrow(aggregate_partition, PAIR_ROWS)


def _features(hashes: np.ndarray) -> np.ndarray:
    return hashes % (N_FEATURES - 1) + 1


def _pack_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the packed stride `features` and passage count (`size`) of each text with words."""
    passages = Passages.of(batch["text"])
    sizes = np.diff(passages.offsets)
    data = passages.strides.astype("<u2").view(np.uint8)
    byte_offsets = counts_to_offsets(sizes + 1) * data.shape[1]
    nonempty_idx = np.flatnonzero(sizes)
    features = take_spans(
        data.ravel(), byte_offsets[nonempty_idx], byte_offsets[nonempty_idx + 1]
    )
    return pa.record_batch(
        {"features": features.cast(pa.binary()), "size": sizes[nonempty_idx]}
    )


def _iter_feature_blocks(
    encoded_texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of strides, with the starting stride index and text index of each passage."""
    if pa.types.is_list(encoded_texts.type):
        features = encoded_texts.flatten().to_numpy()
        counts = encoded_texts.value_lengths().to_numpy()
    else:
        data, offsets = get_byte_buffers(encoded_texts)
        features = data[: offsets[-1]].view("<u2")
        counts = np.diff(offsets) // 2
    strides = features.reshape(-1, STRIDE_WORDS)
    counts = counts // STRIDE_WORDS
    starts = ranges(counts_to_offsets(counts)[:-1], counts - 1)
    text_indices = counts_to_segment_ids(counts - 1)
    for block_start in range(0, len(starts), _ROWS_PER_BLOCK):
        block = slice(block_start, block_start + _ROWS_PER_BLOCK)
        low, high = starts[block][[0, -1]]
        yield strides[low : high + 2], starts[block] - low, text_indices[block]


def _build_sorted_passage_rows(strides: np.ndarray, starts: np.ndarray) -> np.ndarray:
    rows = strides.take(starts[:, None] + [0, 1], axis=0).reshape(-1, PASSAGE_WORDS)
    return np.sort(rows.astype(np.int32, copy=False))


def _count_passage_frequencies(passages: DataFrame) -> np.ndarray:
    """Count the passages containing each feature. Index `BLANK` holds the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES, np.int64)
        for batch in batches:
            for strides, starts, _ in _iter_feature_blocks(batch["features"]):
                rows = _build_sorted_passage_rows(strides, starts)
                counts += np.bincount(
                    rows[np.diff(rows, prepend=BLANK) != 0], minlength=N_FEATURES
                )
                counts[BLANK] += len(rows)
        seen_features = np.flatnonzero(counts)
        yield pa.record_batch({"feature": seen_features, "n": counts[seen_features]})

    partials = passages.select("features").mapInArrow(
        count_partition, "feature BIGINT, n BIGINT"
    )
    feature_counts = partials.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(N_FEATURES, np.int64)
    totals[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    return totals


def _compute_tfidf_norms(rows: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute the TF-IDF L2 norms of sorted rows, accumulating squared counts as 1 + 3 + 5 + ..."""
    idf_squared = np.square(idf)
    by_position = rows.T.astype(np.uint16, order="C")
    squared_norms = idf_squared.take(by_position[0])
    increments = np.ones(len(rows), np.int8)
    for previous, features in pairwise(by_position):
        increments = (increments + 1) * (features == previous) + 1
        squared_norms += idf_squared.take(features) * increments
    return np.sqrt(squared_norms)
