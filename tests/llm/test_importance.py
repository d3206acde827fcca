"""Test importance weights against unhashed models, and the distribution of Gumbel top-k samples."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from casetally.llm.importance import gumbel_top_k, importance_weights
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents
from tests.support import make_df, collect_sorted_rows

WEIGHTED_SCHEMA = (
    "doc_id BIGINT, n_ngrams BIGINT, log_weight DOUBLE, selected STRING, level STRING"
)


def test_weights_match_ngram_log_likelihood_ratio(spark):
    good = "plain words in order"
    bad = "buy !! words !!"
    raw = [good] * 3_000 + [bad] * 1_000
    target = [good] * 2_000 + [bad] * 100

    def ngrams(text: str) -> list:
        return text.split() + list(pairwise(text.split()))

    def log_likelihood(text: str, corpus: list[str]) -> float:
        counts = Counter(ngram for doc in corpus for ngram in ngrams(doc))
        return sum(math.log(counts[ngram] / counts.total()) for ngram in ngrams(text))

    weighted_df = importance_weights(
        make_documents(spark, raw), make_documents(spark, target), 251, 1e-9
    )
    actual = dict(weighted_df.select("text", "log_weight").distinct().collect())
    expected = {
        text: log_likelihood(text, target) - log_likelihood(text, raw)
        for text in actual
    }
    assert actual == pytest.approx(expected, abs=0.05)


def test_empty_target_gives_zero_log_weights_for_edge_case_texts(spark):
    actual = collect_by_id(
        importance_weights(
            make_documents(spark, EDGE_CASE_TEXTS), make_documents(spark, [])
        )
    )
    assert [actual[doc_id].n_ngrams for doc_id in range(5)] == [0, 0, 0, 0, 1]
    assert [row.log_weight for row in actual.values()] == pytest.approx(
        [0] * len(actual), abs=1e-6
    )


def test_selects_exact_top_k_keys_in_proportion_to_weights(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "1 AS n_ngrams", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    result_df = gumbel_top_k(weighted_df, 2_000, seed=3)
    selected = {row.doc_id for row in result_df.filter("selected").collect()}
    assert selected == {
        row.doc_id for row in result_df.orderBy(-result_df.gumbel_key).take(2_000)
    }
    assert sum(doc_id % 2 for doc_id in selected) / 2_000 == pytest.approx(
        0.75, abs=0.03
    )


@pytest.mark.parametrize("k, n_selected", [(0, 0), (1, 1), (2, 3), (9, 4)])
def test_top_k_includes_ties_at_cutoff_and_excludes_empty_texts(spark, k, n_selected):
    rows = [(None, 1, 900.0), (1, 1, 0.0), (1, 1, 0.0), (2, 1, -900.0), (3, 0, 0.0)]
    actual = collect_sorted_rows(
        gumbel_top_k(make_df(spark, WEIGHTED_SCHEMA, rows), k), "doc_id", "selected"
    )
    assert actual == [(row[0], rank < n_selected) for rank, row in enumerate(rows)]
