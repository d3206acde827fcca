"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from casetally.llm.components import connected_components
from casetally.llm.exchange import ShuffleConfig
from casetally.llm.jaccard import JaccardJoin
from casetally.llm.shingles import Similarity
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
)
from tests.support import make_df, collect_sorted_rows

# Use tiny blocks and buckets and probe every document to exercise the large-corpus code paths.
SMALL_BLOCK_OPTIONS = {
    "block_docs": 4,
    "layout": ShuffleConfig(bucket_bytes=2000, fan_out=10, probe_one_in=1),
}


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    texts: list, threshold_pct: int = 75, width: int = 5
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    }


def expected_components(
    texts: list, threshold_pct: int = 75, width: int = 5
) -> list[tuple]:
    labels = list(range(len(texts)))
    for pair in brute_force_similar_pairs(texts, threshold_pct, width):
        low, high = sorted(labels[node] for node in pair)
        labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_set(text, width)), labels[i]) for i, text in enumerate(texts)
    ]


def families(seed: int) -> list:
    """Generate near duplicates around the threshold, an edit chain, and texts sharing a passage."""
    rng = random.Random(seed)
    base, edited, passage = (
        random_words(rng, 70),
        random_words(rng, 60),
        random_words(rng, 50),
    )
    texts = [replace_random_words(rng, base, rng.randrange(4)) for _ in range(40)]
    texts += [edited := replace_random_words(rng, edited, 1) for _ in range(20)]
    texts += [passage + random_words(rng, rng.randrange(2, 20)) for _ in range(30)]
    texts += [rng.choices("ab", k=rng.randrange(1, 40)) for _ in range(40)]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One Two", "one\ttwo", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, options", [(1, {}), (2, SMALL_BLOCK_OPTIONS)])
def test_components_match_brute_force(spark, seed, options):
    texts = families(seed)
    components_df = JaccardJoin(make_documents(spark, texts), **options).components()
    assert collect_sorted_rows(components_df) == expected_components(texts)


def test_custom_threshold_and_shingle_width(spark):
    texts = families(3)
    components_df = JaccardJoin(
        make_documents(spark, texts), Similarity(0.9, 2), n_orders=5
    ).components()
    assert collect_sorted_rows(components_df) == expected_components(texts, 90, 2)


def test_pairs_and_link_counts_match_brute_force(spark):
    texts = families(4)
    edges = brute_force_similar_pairs(texts)
    join = JaccardJoin(make_documents(spark, texts), **SMALL_BLOCK_OPTIONS)
    link_counts = join.link_counts().collect()
    assert {row.doc_id: row.n_links for row in link_counts} == {
        i: sum(i in pair for pair in edges) for i in range(len(texts))
    }
    class_ids = {row.class_id for row in link_counts}
    assert collect_sorted_rows(join.pairs()) == [
        (*pair, edges[pair]) for pair in edges if class_ids >= {*pair}
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(60_000)]
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [" ".join(words), " ".join(words[10_000:]), " ".join(words[:30_000])]
    components_df = JaccardJoin(make_documents(spark, texts)).components()
    assert [row[2] for row in collect_sorted_rows(components_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_deduplication_handles_edge_case_ids_and_column_name_collisions(spark):
    schema = "digest STRING, doc_id BIGINT, text STRING, `row.count` INT"
    rows = [
        ("x", -(2**63), "same text", 1),
        ("x", 2**63 - 1, "Same  text", 2),
        (None, 5, "twice over", None),
        (None, 5, "twice over", None),
        ("x", 6, "a version", 3),
        ("x", 6, "the version", 4),
        ("x", None, "same text", 5),
        ("x", 7, None, 6),
        ("x", 8, None, 7),
    ]
    deduped_df = JaccardJoin(make_df(spark, schema, rows)).deduplicated()
    assert sorted(collect_sorted_rows(deduped_df), key=rows.index) == [
        rows[i] for i in (0, 2, 5, 6, 7, 8)
    ]


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin(make_df(spark, DOCS_SCHEMA, [])).components().count() == 0


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    components_df = connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 200]
    ]
    assert collect_sorted_rows(components_df) == expected
