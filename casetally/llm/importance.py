"""Selecting documents similar to a target corpus by importance resampling (Xie et al., 2023).

The target and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's weight is its likelihood ratio under the two models, and the Gumbel top-k trick samples
documents without replacement in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from casetally.llm.arrays import counts_to_segment_ids
from casetally.llm.tasks import count_features, add_text_columns
from casetally.llm.words import Words, letters_and_marks, window_hashes
from casetally.operators.quantiles import GROUP_SIZE, values_at_ranks
from casetally.sources.workspace import materialise

# Gumbel keys are quantised to integers for comparison, with this many steps per nat.
_KEY_STEPS = 1 << 28
_UNIFORM_STEPS = 1 << 52


def importance_weights(
    docs: DataFrame, target: DataFrame, n_buckets: int = 10_000, smoothing: float = 1.0
) -> DataFrame:
    """Add the columns `n_ngrams` and `log_weight`, defined as log p(target) - log p(raw).

    The raw model is fitted on all of `docs`, and the target model on all of `target`. The target
    model gets `smoothing` pseudo-counts per bucket, distributed as in the raw model, so a small
    target has little effect and an empty one has none. Null or empty text has no n-grams and a log
    weight of 0. Duplicate rows are all counted. Existing columns of the same name are overwritten.
    """

    def extract_features(texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [buckets for buckets, _ in _hash_ngrams(texts, n_buckets)]
        )

    raw_probs = count_features(docs, extract_features, n_buckets) + 0.5
    raw_probs /= raw_probs.sum()
    target_counts = (
        count_features(target, extract_features, n_buckets)
        + smoothing * n_buckets * raw_probs
    )
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        np.log(target_counts / target_counts.sum() / raw_probs)
    )

    def compute_weights(texts: pa.Array) -> dict:
        n_ngrams = np.zeros(len(texts), np.int64)
        log_weight = np.zeros(len(texts))
        for buckets, counts in _hash_ngrams(texts, n_buckets):
            n_ngrams += counts
            log_weight += np.bincount(
                counts_to_segment_ids(counts), log_ratios_bc.value[buckets], len(texts)
            )
        return {"n_ngrams": n_ngrams, "log_weight": log_weight}

    return add_text_columns(docs, compute_weights, "n_ngrams BIGINT, log_weight DOUBLE")


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `gumbel_key` to the output of `importance_weights` and flag the top k as `selected`.

    The noise depends only on `doc_id` and `seed`, so it is deterministic across reruns and task
    retries. Rows tied at the cutoff, such as duplicates, are all selected. Rows without n-grams
    have a null key and are never selected. The rows are materialised once, so drop unneeded
    columns first.
    """
    doc_hash = pmod(xxhash64("doc_id", lit(seed)), lit(_UNIFORM_STEPS))
    noise = -log(-log((doc_hash + 0.5) / _UNIFORM_STEPS))
    key = when(col("n_ngrams") > 0, col("log_weight") + noise)
    keyed_docs = materialise(weighted_docs.withColumn("gumbel_key", key))

    quantised_key = floor(col("gumbel_key") * _KEY_STEPS)
    cutoff_rank = {"cut": greatest(col(GROUP_SIZE) - k, lit(0))}
    quantised_df = keyed_docs.select(quantised_key.alias("level")).dropna()
    cutoff = values_at_ranks(quantised_df, [], "level", cutoff_rank).first().cut
    return keyed_docs.withColumn(
        "selected", coalesce(quantised_key >= lit(cutoff), lit(False))
    )


def _hash_ngrams(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened bucket indices and per-text counts, for unigrams and then bigrams.

    A word that repeats the previous word gets the sentinel hash 0, so that consecutive repeats
    share one feature instead of creating a rare feature for each word.
    """
    words = Words.of(texts, letters_and_marks)
    hashes = words.hashes()
    bigram_starts, n_bigrams = words.window_starts(2)
    hashes[bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]] + 1] = 0
    yield (hashes % n_buckets).view(np.int64), words.counts
    yield (window_hashes(hashes, 2)[bigram_starts] % n_buckets).view(
        np.int64
    ), n_bigrams
