"""Tests for line-level quality metrics and document filtering."""

import random
import re
from collections import Counter

import corpus_pipeline
from casetally.llm.corpus import TABLES
from casetally.llm.line_rules import LineRules, clean_lines, find_boilerplate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_prose,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_base_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "a\n",
        "é ",
        "\n",
        "\r\n",
        "#<",
        "\xa0",
        "\x1c",
        "sixteen-letters-x ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    unique_words = [f"w{n}" for n in range(85)]
    texts += [" ".join(unique_words[:n] + unique_words[:15]) for n in (84, 85)]
    texts += [" ".join(unique_words[:n]) for n in (19, 20)] + [
        "la " * 300_000,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_rows(
        clean_lines(make_documents(spark, texts)), "doc_id", *BASE_COLUMNS
    )
    assert actual == [
        (n, *expected_base_metrics(text or "")) for n, text in enumerate(texts)
    ]


def test_removes_failing_lines_and_preserves_the_rest(spark):
    first = random_prose(random.Random(2), 5)
    second = 'She asked: "Why (now)?" Nobody knew'
    lines = [
        "Home | News | Sport",
        first,
        "",
        "BUY!! NOW!! CHEAP!!",
        "A heading",
        second,
    ]
    lines += [second, "» Read more.", "© 2024 Example. All Rights Reserved."]
    row = clean_lines(make_documents(spark, ["\n".join(lines)])).first()
    assert row.clean_text == f"{first}\n\n{second}"
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (3, 2, 2)
    assert row.kept


def test_shared_footer_is_boilerplate_but_duplicated_document_is_not(spark):
    rng = random.Random(3)
    footer = "Printed on recycled paper, which is well worth knowing."
    bodies = [random_prose(rng, 3) for _ in range(10)] + [
        f"{random_prose(rng, 1)}\n{random_prose(rng, 1)}"
    ] * 30
    docs = make_documents(
        spark, [footer, *(f"{body}\n{footer}" for body in bodies), *EDGE_CASE_TEXTS]
    )
    assert find_boilerplate_lines(docs) == (footer,)
    rows_by_id = collect_by_id(
        clean_lines(docs, LineRules(stock_lines=(footer,), min_words=1))
    )
    assert [
        rows_by_id[n + 1].clean_text for n in range(40) if rows_by_id[n + 1].kept
    ] == bodies
    assert (rows_by_id[0].kept, rows_by_id[0].lost_share) == (False, 1.0)


def test_removes_boilerplate_regardless_of_position_length_and_corpus_fraction(spark):
    # The documents and their boilerplate lines are synthetic.
    rng = random.Random(4)
    disclaimer = random_prose(rng, 8)
    footer = random_prose(rng, 1)
    rare_line = random_prose(rng, 1)
    bodies = [
        [random_prose(rng, 1) for _ in range(6)] + [rare_line] * (n > 0)
        for n in range(10)
    ]
    texts = [
        "\n".join([*body[:3], "Ad.", disclaimer, *body[3:], footer]) for body in bodies
    ]
    docs = make_df(spark, TABLES["documents"], enumerate(texts * 2 + [None] * 11_000))
    actual = collect_sorted_rows(
        corpus_pipeline.apply_quality_rules(spark, docs, ""), "doc_id", "text"
    )
    assert actual == list(enumerate(map("\n".join, bodies * 2)))


def test_removed_fraction_threshold_is_inclusive(spark):
    rules = LineRules(min_words=1, boilerplate_phrases=(), navigation_labels=())
    rows_by_id = collect_by_id(
        clean_lines(make_documents(spark, ["abc.\nwxyz", "abc.\nvwxyz", None]), rules)
    )
    assert [(rows_by_id[n].kept, rows_by_id[n].lost_share) for n in range(3)] == [
        (True, 0.5),
        (False, 5 / 9),
        (False, 0.0),
    ]


def test_replaces_conflicting_columns_and_evaluates_udf_once_when_filtered(spark):
    docs = make_df(
        spark, "text STRING, KEPT STRING, `a.b` INT", [("Too short.", "mine", None)] * 2
    )
    assert (
        collect_sorted_rows(clean_lines(docs), "kept", "`a.b`") == [(False, None)] * 2
    )
    plan = get_physical_plan(clean_lines(docs).filter("kept"), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
