"""Tests for secret detection and redaction. All passwords, keys and tokens here are fake."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit

from casetally.llm.markov import generate_training_samples, train_randomness_model
from casetally.llm.secret_scan import find_secrets, redact_spans
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_prose
from tests.support import make_df, get_physical_plan, collect_sorted_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [random_prose(random.Random(0), 100), *EDGE_CASE_TEXTS]
    )
    return train_randomness_model(generate_training_samples(docs))


def spans_by_pattern(text: str) -> list[tuple]:
    spans = [
        (*m.span(), "assign")
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (*m.span(), kind)
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[0])


def generate_edge_case_texts() -> list:
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "😀",
        "é",
    ]
    parts += ["AKIA", "Q7" * 3, "0f" * 4, "a1" * 8, "short", "secret=", "token=token: "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    return [*texts, "é token=12345678 " * 5_000, *EDGE_CASE_TEXTS]


def test_pattern_spans_and_redaction_match_python_reference(spark, model):
    scanned_df = find_secrets(make_documents(spark, generate_edge_case_texts()), model)
    for row in scanned_df.withColumn(
        "safe", redact_spans(col("text"), col("secrets"), "\1")
    ).collect():
        spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert spans == spans_by_pattern(row.text or "")
        characters = list(row.text or "")
        for span in row.secrets:
            characters[span.start : span.end] = "\1" * (span.end - span.start)
        assert re.sub("\1+", "\1", row.safe or "") == re.sub(
            "\1+", "\1", "".join(characters)
        )
        assert (row.safe is None) == (row.text is None)


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets += ["0123456789abcdef", string.ascii_lowercase + string.digits]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 100
    ]
    identifiers = {
        *dir(F),
        *dir(spark),
        *dir(spark.sparkContext),
        *dir(pytest),
        *dir(random),
    }
    identifiers = [name for name in identifiers if len(name) >= 16] + [
        "4000123412341234",
        "-" * 40,
    ]

    def compute_flag_rate(tokens: list[str]) -> float:
        scanned_df = find_secrets(
            make_documents(spark, [f"use {token} here" for token in tokens]), model
        )
        return scanned_df.filter(
            array_contains("secrets.kind", "random")
        ).count() / len(tokens)

    assert len(identifiers) > 100
    assert compute_flag_rate(keys) >= 0.95 and compute_flag_rate(identifiers) <= 0.02


def test_randomness_scores_reflect_training_labels(spark):
    samples = [
        ("ab" * 50, True),
        ("cd" * 50, False),
        (None, True),
        ("", False),
        ("ab", None),
    ]
    custom_model = train_randomness_model(
        make_df(spark, "sample STRING, is_random BOOLEAN", samples)
    )
    scores = (
        spark.range(1)
        .select(*(custom_model.score(lit(t)) for t in ("abab", "xyxy", "cdcd")))
        .first()
    )
    assert scores[0] > 2 and scores[1] == 0 and scores[2] < -2


def test_scan_replaces_conflicting_column_and_uses_no_udf_or_shuffle(spark, model):
    docs = make_df(
        spark, "text STRING, secrets STRING", [("password = 'hunter2hunter2'", "x")] * 2
    )
    scanned_df = find_secrets(docs, model)
    assert (
        collect_sorted_rows(
            scanned_df.select(redact_spans(scanned_df.text, scanned_df.secrets))
        )
        == [("[SECRET]'",)] * 2
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(scanned_df, "simple")
    )
