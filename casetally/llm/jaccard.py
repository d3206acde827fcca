"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global token ordering, two similar sets must share a token in their short prefixes. Sets
are grouped using the rarest-first ordering. Within a group, a candidate pair must share a prefix
token under that ordering and several random ones before its overlap is counted (Rong et al., 2013).

Documents with identical sets form an equivalence class, and only its smallest id is compared.
Groups are split into blocks of bounded size, and a task never holds more than two blocks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from casetally.llm.arrays import (
    split_by_size,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    ranges,
)
from casetally.llm.components import connected_components
from casetally.llm.corpus import deduplicate_docs
from casetally.llm.exchange import ShuffleConfig
from casetally.llm.shingles import Similarity, compute_shingle_digests, build_token_sets
from casetally.operators.joins import lookup_join
from casetally.sources.workspace import materialise, materialise_and_release

_BLOCK_TOKENS = 1 << 18
_BITSET_WORDS = 1 << 18
_PAIRS_SCHEMA = "doc_id BIGINT, other_id BIGINT, similarity DOUBLE"
_ROOTS_SCHEMA = "group BIGINT, doc_id BIGINT, root BIGINT, is_stray BOOLEAN"


class JaccardJoin:
    """Find similar documents in a corpus (`doc_id`, `text`), as connected components or pairs.

    Rows with a null id are excluded from matching, and the rest are deduplicated by id (see
    `deduplicate_docs`). A document without words forms its own class and component. Other
    columns are ignored, and an empty corpus gives empty results. `n_orders`, `block_docs` and
    `layout` affect performance only.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        n_orders: int = 3,
        block_docs: int = 256,
        layout: ShuffleConfig = ShuffleConfig(),
    ):
        self._docs = docs
        self._named = deduplicate_docs(docs)
        self._texts = self._named.select(col("doc_id").cast("bigint"), "text")
        self._similarity = similarity
        self._matcher = _BlockMatcher(similarity, n_orders)
        self._block_docs = block_docs
        self._layout = layout

    def components(self) -> DataFrame:
        """Return each document's `n_shingles` and `component_id` (its component's smallest id).

        A large near-duplicate cluster takes time linear in its size, not in its number of pairs.
        Each block is joined with itself and with its group's hub. Documents that reach the hub
        are already connected, so only the remaining ones are compared with the other blocks.
        """
        group_members = self._seats
        own_block = array(_assign_block("n_blocks"))
        block_ids = when(col("is_hub"), _all_block_ids("n_blocks")).otherwise(own_block)
        block_members = group_members.withColumn("block", explode(block_ids))
        roots = materialise(
            self._matcher.roots(block_members.groupBy("group", "block"))
        )
        edges = roots.select("doc_id", "root")
        disconnected = roots.filter("is_stray")
        if not disconnected.isEmpty():
            probes = materialise(
                group_members.join(disconnected, ["group", "doc_id"], "left_semi")
            )
            edges = edges.union(
                self._matcher.roots(self._tiles(probes)).select("doc_id", "root")
            )

        components = connected_components(edges).withColumnRenamed("node", "class_id")
        classes = self._classes.join(components, "class_id", "left")
        component_id = coalesce("component", "class_id", "doc_id").alias("component_id")
        return lookup_join(self._digests, classes, "digest").select(
            "doc_id", "n_shingles", component_id
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the document with the smallest id in each component.

        Rows with a null id cannot be compared and are retained.
        """
        duplicates = self.components().filter(col("doc_id") != col("component_id"))
        deduped = self._named.join(
            materialise(duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        return self._docs.filter(col("doc_id").isNull()).unionByName(deduped)

    def membership(self) -> DataFrame:
        """Return each document's `n_shingles` and `class_id` (smallest id with the same set)."""
        return lookup_join(self._digests, self._classes, "digest").select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )

    def pairs(self) -> DataFrame:
        """Return distinct pairs of similar classes (`doc_id` < `other_id`) with `similarity`."""
        return self._matcher.pairs(self._tiles(self._seats)).distinct()

    def link_counts(self) -> DataFrame:
        """Return `membership` with `n_links`, the number of other documents similar to each."""
        classes = self._classes.select("class_id", "n_members")
        symmetric_pairs = stack(lit(2), "doc_id", "other_id", "other_id", "doc_id")
        neighbours = self.pairs().select(symmetric_pairs.alias("own_id", "class_id"))
        counts = (
            lookup_join(materialise(neighbours), classes, "class_id")
            .select(col("own_id").alias("class_id"), "n_members")
            .union(classes)
            .groupBy("class_id")
            .agg((F.sum("n_members") - 1).alias("n_links"))
        )
        return lookup_join(self.membership(), counts, "class_id").fillna(0, "n_links")

    @cached_property
    def _digests(self) -> DataFrame:
        return materialise(compute_shingle_digests(self._texts, self._similarity))

    @cached_property
    def _classes(self) -> DataFrame:
        by_digest = self._digests.filter(col("digest").isNotNull()).groupBy("digest")
        return materialise(
            by_digest.agg(
                F.min("doc_id").alias("class_id"),
                F.min("n_shingles").alias("size"),
                count("*").alias("n_members"),
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        representatives = self._classes.select(col("class_id").alias("doc_id"), "size")
        token_sets = build_token_sets(
            self._texts, representatives, self._similarity, self._layout
        )
        return materialise_and_release(token_sets)

    @cached_property
    def _seats(self) -> DataFrame:
        """Group memberships that pass the size filter: one row per set and group, with its tokens.

        A group's hub is the set with the highest ratio of `max_partner` to `size`. In a
        near-duplicate cluster, this is the one with the fewest edits.
        """
        size = col("size")
        max_partner = col("max_partner")
        group_members = self._sets.select("doc_id", "size", inline("groups"))
        hub_sort_key = struct(
            (max_partner / size).alias("room"), xxhash64("doc_id"), "doc_id"
        )
        group_stats = group_members.groupBy("group").agg(
            count("*").alias("n_seats"),
            F.min(size).alias("smallest"),
            F.max(max_partner).alias("largest"),
            F.max(hub_sort_key).alias("hub"),
            self._blocks_needed().alias("n_blocks"),
        )
        # A pair can only match if its smaller set has max_partner >= size.
        group_stats = group_stats.filter((col("n_seats") > 1) & (col("hub.room") >= 1))
        candidates = (
            lookup_join(group_members, group_stats, "group", "inner")
            .filter((size <= col("largest")) & (max_partner >= col("smallest")))
            .withColumn("is_hub", col("doc_id") == col("hub.doc_id"))
            .select("group", "doc_id", "size", "max_partner", "n_blocks", "is_hub")
        )
        return materialise(
            candidates.join(self._sets.select("doc_id", "tokens"), "doc_id")
        )

    def _tiles(self, probes: DataFrame) -> GroupedData:
        """Pair each block of `probes` (`row`) with every block in its group (`column`)."""
        block_counts = materialise(
            probes.groupBy("group").agg(self._blocks_needed().alias("n_rows"))
        )
        probe_side = lookup_join(probes, block_counts, "group", "inner").select(
            "*",
            _assign_block("n_rows").alias("row"),
            explode(_all_block_ids("n_blocks")).alias("column"),
            lit(True).alias("is_probe"),
        )
        candidate_side = lookup_join(
            self._seats, block_counts, "group", "inner"
        ).select(
            "*",
            explode(_all_block_ids("n_rows")).alias("row"),
            _assign_block("n_blocks").alias("column"),
            lit(False).alias("is_probe"),
        )
        return probe_side.unionByName(candidate_side).groupBy("group", "row", "column")

    def _blocks_needed(self) -> Column:
        return ceil(
            greatest(count("*") / self._block_docs, F.sum("size") / _BLOCK_TOKENS)
        )


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "group"), col(n_blocks_col))


def _all_block_ids(n_blocks_col: str) -> Column:
    return sequence(lit(0), col(n_blocks_col) - 1)


@dataclass(frozen=True)
class _BlockMatcher:
    """Match sets within one block of a group, or within a tile (a pair of blocks)."""

    similarity: Similarity
    n_orders: int

    def pairs(self, tiles: GroupedData) -> DataFrame:
        """Return the similar pairs in each tile."""
        return tiles.applyInArrow(lambda tile: self._pairs(tile), _PAIRS_SCHEMA)

    def roots(self, tiles: GroupedData) -> DataFrame:
        """Return the smallest id reachable from each set in its tile, without emitting pairs."""
        return tiles.applyInArrow(lambda tile: self._roots(tile), _ROOTS_SCHEMA)

    def _pairs(self, tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        sizes = tile["size"].to_numpy()
        left, right, overlaps = self._links(tile)
        similarities = overlaps / (sizes[left] + sizes[right] - overlaps)
        pairs = pa.table(
            {"doc_id": ids[left], "other_id": ids[right], "similarity": similarities}
        )
        return pairs.filter(ids[left] < ids[right])

    def _roots(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        left, right, _ = self._links(tile)
        roots = np.arange(len(tile))
        while (roots[left] != roots[right]).any():
            edge_roots = np.sort([roots[left], roots[right]], axis=0)
            np.minimum.at(roots, edge_roots[1], edge_roots[0])
            while (roots[roots] != roots).any():
                roots = roots[roots]
        reaches_hub = np.isin(roots, roots[tile["is_hub"].to_numpy()])
        return pa.table(
            {
                "group": tile["group"],
                "doc_id": tile["doc_id"],
                "root": tile["doc_id"].take(roots),
                "is_stray": ~reaches_hub & (tile["n_blocks"].to_numpy() > 1),
            }
        )

    def _links(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left row indices, right row indices and overlaps of the similar pairs."""
        sizes = tile["size"].to_numpy()
        size_mask = sizes <= tile["max_partner"].to_numpy()[:, None]
        if "is_probe" in tile.column_names:
            is_probe = tile["is_probe"].to_numpy()
            left, right = np.nonzero(
                size_mask & size_mask.T & np.outer(is_probe, ~is_probe)
            )
        else:
            left, right = np.nonzero(np.triu(size_mask & size_mask.T, 1))
        if not len(left):
            return left, right, np.zeros_like(left)

        token_sets = tile["tokens"].combine_chunks()
        tokens = token_sets.flatten().to_numpy()
        counts = token_sets.value_lengths().to_numpy()
        set_ids = counts_to_segment_ids(counts)
        # Shingles that occur only once sort first in every ordering, which shortens the prefix.
        prefix = ranges(
            counts_to_offsets(counts)[:-1],
            counts - self.similarity.least_overlap(sizes) + 1,
        )
        sort_keys = tokens
        for order in range(self.n_orders):
            sort_keys = mix64(sort_keys)
            prefix_idx = np.lexsort((sort_keys, set_ids))[prefix] if order else prefix
            prefix_mask = (
                _count_shared_tokens(
                    set_ids[prefix_idx], tokens[prefix_idx], left, right
                )
                > 0
            )
            left = left[prefix_mask]
            right = right[prefix_mask]

        overlaps = _count_shared_tokens(set_ids, tokens, left, right)
        is_similar = sizes[right] <= self.similarity.max_partner(sizes[left], overlaps)
        return left[is_similar], right[is_similar], overlaps[is_similar]


def _count_shared_tokens(
    set_ids: np.ndarray, tokens: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of token sets using bitsets."""
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    bitsets = np.zeros((set_ids[-1] + 1, len(vocabulary) // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (set_ids, token_ids // 64),
        np.uint64(1) << (token_ids % 64).astype(np.uint64),
    )
    overlaps = np.zeros(len(left), np.int64)
    for chunk in split_by_size(np.full(len(left), bitsets.shape[1]), _BITSET_WORDS):
        overlaps[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return overlaps
