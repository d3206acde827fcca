"""Exact substring deduplication across documents, using a depth-limited suffix sort.

To find duplicate n-byte windows, suffixes only need to be sorted by their first n bytes. The
groups that are still tied at that depth are exactly the duplicate windows.

The first radix pass is a shuffle keyed by each window's anchor, or minimizer: the smallest hash
of any short byte n-gram in it. Equal windows share an anchor, as do most adjacent windows, which
can therefore be shuffled together as one text segment. Partitioning windows by their leading
bytes would instead shuffle n bytes per window. All later passes compare the actual bytes, so hash
collisions cannot affect the result.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit

from casetally.llm.arrays import (
    LOW_BYTE_MASKS,
    MIX_MULTIPLIERS,
    sliding_uint64_view,
    split_by_size,
    get_byte_buffers,
    merge_spans,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    lookup_sorted,
    ranges,
    run_offsets,
    segment_sums,
    take_spans,
    find_true_runs,
)
from casetally.llm.corpus import deduplicate_docs
from casetally.llm.exchange import PACKET_SCHEMA, PACKING_BYTES, Exchange, ShuffleConfig
from casetally.llm.radix import equal_prefix_groups
from casetally.llm.tasks import map_slices
from casetally.sources.workspace import materialise_and_release

# `is_settled` marks segments that are already known to be duplicates and skip the sort.
_SEGMENTS_SCHEMA = pa.schema(
    {
        "anchor": pa.uint32(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "is_settled": pa.bool_(),
        "content": pa.binary(),
    }
)
_SPANS_SCHEMA = "doc_id BIGINT, start INT, end INT"
_DEDUPLICATED_TEXTS_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept BINARY"

_MAX_ANCHOR_BYTES = 16
# Anchors are computed and suffixes sorted in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 50,
    shuffle_config: ShuffleConfig = ShuffleConfig(),
    waves: int = 2,
) -> DataFrame:
    """Remove every `width`-byte window that also occurs in a document with a smaller id.

    Texts are processed as UTF-8 bytes, so a removal may split a character. Null is treated as
    empty. Windows are matched against the original input, so the first document containing a
    passage always keeps it. Repeats within a single text are ignored. Returns one row per document
    with `doc_id`, `n_bytes`, the maximal `removed` spans (end exclusive) and the `kept` bytes.

    Rows that share an id are one document (see `deduplicate_docs`). Rows with a null id cannot be
    ordered against the others and are kept whole. Other columns are ignored.

    The sort shuffles about 2.5 times the size of the texts. Anchors are processed in `waves`
    rounds, each with its own scan, so only one wave's shuffle data is on disk at a time.
    """
    if width < 2 or waves < 1:
        raise ValueError(
            "a window needs at least two bytes, and the sort at least one wave"
        )
    docs = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    unique_docs = deduplicate_docs(docs)
    duplicate_spans = _find_duplicate_spans(unique_docs, width, shuffle_config, waves)
    # The collected lists are bounded: a document has at most one span per byte.
    spans_by_doc = duplicate_spans.groupBy("doc_id").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    docs_with_spans = unique_docs.join(spans_by_doc, "doc_id", "left").unionByName(
        docs.filter(col("doc_id").isNull()), allowMissingColumns=True
    )
    return map_slices(docs_with_spans, _remove_spans, _DEDUPLICATED_TEXTS_SCHEMA)


def _find_duplicate_spans(
    docs: DataFrame, width: int, shuffle_config: ShuffleConfig, waves: int
) -> DataFrame:
    """Return possibly overlapping spans covering all windows that occur in an earlier document."""

    def extract_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_byte_buffers(batch["text"])
        starts, _, anchors = _find_segments(data, offsets, width)
        return (
            anchors,
            batch["doc_id"].to_numpy()[_positions_to_text_indices(offsets, starts)],
        )

    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        shuffle_config.find_hot_keys(docs, extract_anchors).keys
    )
    exchange = Exchange(
        _SEGMENTS_SCHEMA, shuffle_config.count_buckets(docs), shuffle_config.fan_out
    )

    def sort_bucket(packets: pa.Table) -> pa.Table:
        return _find_duplicate_windows(exchange.unpack(packets), width)

    def sort_wave(wave: int) -> DataFrame:
        def pack_segments(batch: pa.RecordBatch) -> pa.Table:
            return exchange.pack(
                *_build_segment_batch(batch, width, hot_anchors.value, wave, waves)
            )

        buckets = exchange.deliver(
            map_slices(docs, pack_segments, PACKET_SCHEMA, PACKING_BYTES)
        )
        return materialise_and_release(buckets.applyInArrow(sort_bucket, _SPANS_SCHEMA))

    return reduce(DataFrame.union, map(sort_wave, range(waves)))


def _positions_to_text_indices(
    offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1


def _window_anchors(data: np.ndarray, start: int, count: int, width: int) -> np.ndarray:
    """Compute the anchors of `count` consecutive windows, beginning at byte `start`."""
    anchor_bytes = min(_MAX_ANCHOR_BYTES, (width + 2) // 3)
    n_candidates = width - anchor_bytes + 1
    uint64_view = sliding_uint64_view(data)[start:]
    min_hashes = np.zeros(count + n_candidates - 1, np.uint64)
    for offset, multiplier in zip(range(0, anchor_bytes, 8), MIX_MULTIPLIERS):
        mask = LOW_BYTE_MASKS[min(anchor_bytes - offset, 8)]
        min_hashes += (
            uint64_view[offset : offset + len(min_hashes)] & mask
        ) * multiplier
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor of each run of same-anchor windows within a text."""
    n_windows = max(int(offsets[-1]) - width + 1, 0)
    # Also split runs where windows start or stop crossing a text boundary.
    is_boundary = np.zeros(n_windows + 1, bool)
    is_boundary[
        np.clip(np.concatenate([offsets, offsets - width + 1]), 0, n_windows)
    ] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        min_hashes = _window_anchors(
            data, chunk_start, min(_CHUNK_SIZE, n_windows - chunk_start), width
        )
        is_new_anchor = np.append(True, min_hashes[1:] != min_hashes[:-1])
        run_starts = np.flatnonzero(
            is_new_anchor | is_boundary[chunk_start : chunk_start + len(min_hashes)]
        )
        starts.append(run_starts + chunk_start)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = mix64(np.concatenate(anchors))
    ends = np.append(starts, n_windows)[1:] + width - 1
    in_bounds = ends <= offsets[_positions_to_text_indices(offsets, starts) + 1]
    return starts[in_bounds], ends[in_bounds], anchors[in_bounds]


def _build_segment_batch(
    batch: pa.RecordBatch, width: int, hot_anchors: np.ndarray, wave: int, waves: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one wave's `_SEGMENTS_SCHEMA` rows and their shuffle keys for a batch of documents.

    Segments with a hot anchor would skew a bucket. Their duplicates within the batch are marked
    `is_settled` and partitioned by document id. The remaining hot segments are split into single
    windows, each anchored by a hash of all of its bytes.
    """
    data, offsets = get_byte_buffers(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()

    def has_earlier_copy(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        content_codes = (
            take_spans(data, starts, ends).dictionary_encode().indices.to_numpy()
        )
        span_doc_ids = doc_ids[_positions_to_text_indices(offsets, starts)]
        min_doc_ids = np.full(len(starts), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, content_codes, span_doc_ids)
        return span_doc_ids > min_doc_ids[content_codes]

    starts, ends, anchors = _find_segments(data, offsets, width)
    hot_indices, _ = lookup_sorted(hot_anchors, anchors.view(np.int64))
    is_known_duplicate = np.zeros(len(starts), bool)
    is_known_duplicate[hot_indices] = has_earlier_copy(
        starts[hot_indices], ends[hot_indices]
    )
    split_indices = hot_indices[~is_known_duplicate[hot_indices]]
    window_starts = ranges(
        starts[split_indices], ends[split_indices] - starts[split_indices] - width + 1
    )
    window_hashes = np.zeros(len(window_starts), np.uint64)
    for offset in range(0, width, 8):
        blocks = (
            sliding_uint64_view(data)[window_starts + offset]
            & LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        window_hashes = mix64(window_hashes + blocks)
    window_columns = (
        window_starts,
        window_starts + width,
        window_hashes,
        has_earlier_copy(window_starts, window_starts + width),
    )
    in_wave = (anchors >> 32) % waves == wave
    in_wave[split_indices] = False
    starts, ends, anchors, is_known_duplicate = (
        np.concatenate(
            [column[in_wave], window_column[(window_hashes >> 32) % waves == wave]]
        )
        for column, window_column in zip(
            (starts, ends, anchors, is_known_duplicate), window_columns
        )
    )

    text_indices = _positions_to_text_indices(offsets, starts)
    content = take_spans(data, starts, ends).cast(pa.binary())
    columns = [
        anchors >> 32,
        doc_ids[text_indices],
        starts - offsets[text_indices],
        is_known_duplicate,
        content,
    ]
    shuffle_keys = np.where(is_known_duplicate, mix64(doc_ids[text_indices]), anchors)
    return pa.record_batch(columns, schema=_SEGMENTS_SCHEMA), shuffle_keys


def _find_duplicate_windows(segments: pa.RecordBatch, width: int) -> pa.Table:
    """Sort a bucket's suffixes and return spans of windows that occur in an earlier document."""
    data, offsets = get_byte_buffers(segments["content"])
    anchors = segments["anchor"].to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    n_windows = np.diff(offsets) - width + 1
    is_known_duplicate = segments["is_settled"].to_numpy(zero_copy_only=False)
    is_duplicate_window = np.zeros(offsets[-1], bool)
    is_duplicate_window[
        ranges(offsets[:-1][is_known_duplicate], n_windows[is_known_duplicate])
    ] = True

    # The anchor is the leading sort key. Segments with a unique anchor need no further sorting.
    order = np.flatnonzero(~is_known_duplicate)
    order = order[np.argsort(anchors[order])]
    sizes = np.diff(run_offsets(anchors[order]))
    order = order[np.repeat(sizes > 1, sizes)]
    group_offsets = counts_to_offsets(sizes[sizes > 1])
    n_suffixes = segment_sums(n_windows[order], group_offsets)
    for chunk in split_by_size(n_suffixes, _CHUNK_SIZE):
        rows = order[group_offsets[chunk.start] : group_offsets[chunk.stop]]
        text, starts = get_byte_buffers(
            take_spans(data, offsets[rows], offsets[rows + 1])
        )
        suffixes = ranges(starts[:-1], n_windows[rows])
        suffixes, sizes = equal_prefix_groups(text, suffixes, n_suffixes[chunk], width)
        segment_indices = counts_to_segment_ids(np.diff(starts))[suffixes]
        suffix_doc_ids = doc_ids[rows][segment_indices]
        min_doc_ids = np.minimum.reduceat(suffix_doc_ids, counts_to_offsets(sizes)[:-1])
        positions = suffixes + (offsets[rows] - starts[:-1])[segment_indices]
        is_duplicate_window[
            positions[suffix_doc_ids > np.repeat(min_doc_ids, sizes)]
        ] = True

    run_starts, run_ends = find_true_runs(is_duplicate_window)
    run_rows = _positions_to_text_indices(offsets, run_starts)
    starts = (
        segments["start"].to_numpy()[run_rows] + run_starts - offsets[run_rows]
    ).astype(np.int32)
    ends = (starts + run_ends - run_starts + width - 1).astype(np.int32)
    return pa.table({"doc_id": doc_ids[run_rows], "start": starts, "end": ends})


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge and remove each text's spans, returning `_DEDUPLICATED_TEXTS_SCHEMA` rows."""
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    removed_spans, deduplicated_texts = [], []
    for text, starts, ends in zip(texts, batch["starts"], batch["ends"]):
        spans = []
        if starts.is_valid:
            merged = merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
            spans = list(zip(*(bounds.tolist() for bounds in merged)))
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        deduplicated_texts.append(
            b"".join(text[before[1] : after[0]] for before, after in gaps)
        )
        removed_spans.append(spans)
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "removed": pa.array(removed_spans, pa.list_(span_type)),
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
