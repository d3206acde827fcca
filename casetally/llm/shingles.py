"""Build word shingle sets and prune them for a prefix-filtered similarity join."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from xxhash import xxh3_128_digest

from casetally.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    lookup_sorted,
    ranges,
    run_offsets,
)
from casetally.llm.exchange import (
    PACKET_SCHEMA,
    PACKING_BYTES,
    Exchange,
    HotKeys,
    ShuffleConfig,
    hash_doc_ids,
)
from casetally.llm.tasks import map_slices, iter_text_slices
from casetally.llm.words import Words, between_spaces, window_hashes

_POSTINGS_SCHEMA = pa.schema({"shingle": pa.int64(), "doc_id": pa.int64()})
_SHARED_TOKENS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "token", "frequency", "group"], pa.int64())
)
_TOKEN_SETS_SCHEMA = (
    "doc_id BIGINT, size BIGINT, tokens ARRAY<BIGINT>, "
    "groups ARRAY<STRUCT<group: BIGINT, max_partner: BIGINT>>"
)

# Hot shingles are not counted exactly. This frequency offset sorts them after all others.
_HOT_FREQUENCY = 1 << 48


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their shingle sets is at least `threshold`.

    Texts are split on ASCII whitespace with A-Z lower-cased, and a shingle is `shingle_words`
    consecutive words. A shorter text is a single shingle. A null text, or one without words, has
    no shingles and matches nothing. Shingles are identified by 64-bit hashes.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with a similar set."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def max_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given each set's size and the overlap."""
        numerator, denominator = self.ratio
        return overlaps * (numerator + denominator) // numerator - sizes

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, concatenated, and the count per text."""
        words = Words.of(pc.ascii_lower(texts), between_spaces)
        # Zero-pad each text so that a short text still yields one full shingle.
        padded_offsets = counts_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = window_hashes(padded, self.shingle_words)[
            ranges(padded_offsets[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        unique_indices = run_offsets(shingles, counts_to_segment_ids(counts))[:-1]
        return shingles[unique_indices].view(np.int64), np.diff(
            np.searchsorted(unique_indices, offsets)
        )


def compute_shingle_digests(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `doc_id`, `n_shingles` and a 128-bit `digest` of the shingle set (null if empty)."""

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, counts = similarity.shingle_sets(batch["text"])
        shingle_sets = np.split(shingles, np.cumsum(counts)[:-1])
        digests = pa.array(
            [
                xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.binary(),
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": counts, "digest": digests}
        )

    return map_slices(
        docs, compute_digests, "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
    )


def build_token_sets(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    shuffle_config: ShuffleConfig,
) -> DataFrame:
    """Build token sets for the `candidates` (`doc_id`, `size`) that may have a similar document.

    Shingles are counted across all documents. A shingle that occurs once cannot be part of an
    overlap, so it only counts towards the `size` of its set, and sets with too many of these are
    pruned. The remaining shingles become `tokens`, in ascending order of frequency.

    Under this ordering, similar sets share a token in their prefixes. Each token is assigned to a
    group identified by one document containing it, so the many tokens of a cluster of related
    texts map to very few groups. `groups` lists the groups in a set's prefix, each with the
    maximum size of a similar set whose first common token can be in that group.
    """

    def extract_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = batch["text"]
        parts = [
            similarity.shingle_sets(texts[rows]) for rows in iter_text_slices(texts)
        ]
        shingles, counts = map(np.concatenate, zip(*parts))
        return shingles, np.repeat(batch["doc_id"].to_numpy(), counts)

    n_buckets = shuffle_config.count_buckets(docs)
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        shuffle_config.find_hot_keys(docs, extract_postings)
    )
    shingle_exchange = Exchange(_POSTINGS_SCHEMA, n_buckets, shuffle_config.fan_out)
    doc_exchange = Exchange(_SHARED_TOKENS_SCHEMA, n_buckets, shuffle_config.fan_out)

    def pack_postings(batch: pa.RecordBatch) -> pa.Table:
        shingles, doc_ids = extract_postings(batch)
        shuffle_keys = shingles.copy()
        hot_indices, _ = lookup_sorted(hot_shingles.value.keys, shingles)
        shuffle_keys[hot_indices] = doc_ids[hot_indices]
        return shingle_exchange.pack(
            pa.record_batch([shingles, doc_ids], schema=_POSTINGS_SCHEMA), shuffle_keys
        )

    def pack_shared_tokens(packets: pa.Table) -> pa.Table:
        shared_tokens = _find_shared_tokens(
            shingle_exchange.unpack(packets),
            packets["bucket"][0].as_py(),
            hot_shingles.value,
        )
        return doc_exchange.pack(shared_tokens, shared_tokens["doc_id"].to_numpy())

    def assemble_bucket(packets: pa.Table, sizes: pa.Table) -> pa.Table:
        return _assemble_token_sets(
            doc_exchange.unpack(packets), sizes.sort_by("doc_id"), similarity
        )

    shingle_buckets = shingle_exchange.deliver(
        map_slices(docs, pack_postings, PACKET_SCHEMA, PACKING_BYTES)
    )
    doc_buckets = doc_exchange.deliver(
        shingle_buckets.applyInArrow(pack_shared_tokens, PACKET_SCHEMA)
    )
    sizes = candidates.withColumn("bucket", pmod("doc_id", lit(n_buckets)).cast("int"))
    return doc_buckets.cogroup(sizes.groupBy("bucket")).applyInArrow(
        assemble_bucket, _TOKEN_SETS_SCHEMA
    )


def _find_shared_tokens(
    postings: pa.RecordBatch, bucket: int, hot_shingles: HotKeys
) -> pa.RecordBatch:
    """Keep a bucket's postings whose shingle occurs in multiple documents and assign token ids."""
    shingles = postings["shingle"].to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    offsets = run_offsets(shingles)
    counts = np.diff(offsets)
    is_shared = counts > 1
    is_shared[lookup_sorted(hot_shingles.keys, shingles[offsets[:-1]])[0]] = True
    starts, counts = offsets[:-1][is_shared], counts[is_shared]

    rows = order[ranges(starts, counts)]
    doc_ids = postings["doc_id"].to_numpy()[rows]
    tokens = np.arange(len(starts)) + (bucket << 32)
    frequencies = counts.copy()
    groups = np.minimum.reduceat(hash_doc_ids(doc_ids), counts_to_offsets(counts)[:-1])
    # Hot shingles are salted across all buckets, which must agree on token, frequency and group.
    hot_indices, key_indices = lookup_sorted(hot_shingles.keys, shingles[starts])
    tokens[hot_indices] = -1 - key_indices
    frequencies[hot_indices] = _HOT_FREQUENCY + hot_shingles.hits[key_indices]
    groups[hot_indices] = hot_shingles.first_holders[key_indices]
    token_columns = [
        np.repeat(column, counts) for column in (tokens, frequencies, groups)
    ]
    return pa.record_batch([doc_ids, *token_columns], schema=_SHARED_TOKENS_SCHEMA)


def _assemble_token_sets(
    shared_tokens: pa.RecordBatch, candidates: pa.Table, similarity: Similarity
) -> pa.Table:
    """Build a bucket's `_TOKEN_SETS_SCHEMA` rows. `candidates` must be sorted by `doc_id`."""
    token_doc_ids, tokens, frequencies, groups = (
        column.to_numpy() for column in shared_tokens.columns
    )
    doc_ids = candidates["doc_id"].to_numpy()
    sizes = candidates["size"].to_numpy()
    rows, doc_indices = lookup_sorted(doc_ids, token_doc_ids)
    counts = np.bincount(doc_indices, minlength=len(doc_ids))
    can_match = counts >= similarity.least_overlap(sizes)
    doc_ids = doc_ids[can_match]
    sizes = sizes[can_match]
    counts = counts[can_match]
    rows = rows[can_match[doc_indices]]
    rows = rows[
        np.lexsort((mix64(tokens[rows]), frequencies[rows], token_doc_ids[rows]))
    ]

    offsets = counts_to_offsets(counts)
    doc_indices = counts_to_segment_ids(counts)
    prefix = ranges(offsets[:-1], counts - similarity.least_overlap(sizes) + 1)
    prefix = prefix[np.lexsort((groups[rows[prefix]], doc_indices[prefix]))]
    first_indices = prefix[run_offsets(doc_indices[prefix], groups[rows[prefix]])[:-1]]
    group_doc_indices = doc_indices[first_indices]
    max_partner_sizes = similarity.max_partner(
        sizes[group_doc_indices], offsets[group_doc_indices + 1] - first_indices
    )
    prefix_groups = pa.record_batch(
        {"group": groups[rows[first_indices]], "max_partner": max_partner_sizes}
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(offsets, tokens[rows]),
            "groups": pa.ListArray.from_arrays(
                run_offsets(group_doc_indices), prefix_groups.to_struct_array()
            ),
        }
    )
