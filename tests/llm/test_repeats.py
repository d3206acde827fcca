"""Tests comparing substring deduplication with a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm.arrays import get_byte_buffers
from casetally.llm.exchange import ShuffleConfig
from casetally.llm.radix import equal_prefix_groups
from casetally.llm.repeats import remove_duplicate_substrings
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_documents, random_prose
from tests.support import make_df


def brute_force(texts: list, width: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + width] = b"\1" * width
        seen.update(windows)
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return rows


def collect_rows(df) -> list[tuple]:
    rows = df.orderBy("doc_id").collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    ]


def generate_corpus(seed: int) -> list:
    rng = random.Random(seed)
    passage = random_prose(rng, 4) + " żółć \U0001f600 " + random_prose(rng, 2)
    long_text = random_prose(rng, 1200)
    texts = [
        random_prose(rng, 1) + passage[rng.randrange(200) :] + random_prose(rng, 1)
        for _ in range(40)
    ]
    texts += [passage] * 12 + [
        passage[i : i + n] for i in (0, 90) for n in (49, 50, 51)
    ]
    texts += [
        "".join(rng.choices("ab", [30, 1], k=rng.randrange(150))) for _ in range(30)
    ]
    texts += [
        long_text,
        long_text[30_000:70_000],
        long_text[-60:],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, layout",
    [
        (50, ShuffleConfig()),
        (50, ShuffleConfig(bucket_bytes=9000, fan_out=4, probe_one_in=1)),
        (7, ShuffleConfig(probe_one_in=2)),
    ],
)
def test_deduplication_matches_brute_force(spark, width, layout):
    texts = generate_corpus(width)
    result = remove_duplicate_substrings(make_documents(spark, texts), width, layout)
    assert collect_rows(result) == brute_force(texts, width)


def test_respects_document_boundaries_and_handles_edge_case_ids(spark):
    rows = [
        (-3, "abc"),
        (-2, "def"),
        (1, "bcde"),
        (2, "xyxyxyxy"),
        (2, "xyxyxyxy"),
        (None, "bcde"),
    ]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, starts INT, kept INT", [*rows, (2**62, "bcdebcde!")]
    )
    assert collect_rows(remove_duplicate_substrings(docs.coalesce(1), 4)) == [
        (None, 4, [], b"bcde"),
        (-3, 3, [], b"abc"),
        (-2, 3, [], b"def"),
        (1, 4, [], b"bcde"),
        (2, 8, [], b"xyxyxyxy"),
        (2**62, 9, [(0, 8)], b"!"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_df(spark, DOCS_SCHEMA, [])).count() == 0


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=24, max_size=200),
    st.integers(1, 20),
)
def test_radix_sort_orders_and_groups_equal_windows(values, depth):
    text = bytes(values * 2)
    starts = np.arange(len(text) - depth + 1)
    data, _ = get_byte_buffers(pa.array([text]))
    suffixes, sizes = equal_prefix_groups(data, starts, np.array([len(starts)]), depth)
    starts_by_window = {}
    for start in starts.tolist():
        starts_by_window.setdefault(text[start : start + depth], []).append(start)
    groups = [group.tolist() for group in np.split(suffixes, np.cumsum(sizes))[:-1]]
    assert groups == [
        group for _, group in sorted(starts_by_window.items()) if len(group) > 1
    ]
