"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Training and scoring use built-in column functions only.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    instr,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    rtrim,
    sha1,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)

from casetally.llm.corpus import bounded_sample
from casetally.llm.expressions import typed_literal, let

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Words commonly used in code identifiers, paths and config keys.
IDENTIFIER_WORDS = (
    "abstract access account action adapter address application array attribute authentication "
    "background base block body buffer build button by cache callback change check child class "
    "click client column component config connection content context control copy count create "
    "current data default delete directory document download element empty engine error event "
    "exception execute export factory field file filter find first format frame from function get "
    "global group handler header height helper home http id image index info input instance "
    "interface item java job json key label layout length library limit link list load local "
    "manager map max message method model module name network next node null number object of "
    "offset open option output package page parameter parse path point process project property "
    "provider public python query queue read record remove request resource response result row "
    "schema search server service session set size source start state stream string support "
    "system table task test text thread time to type update url user util value version view "
    "width window with worker write zone"
).split()

# State 0 represents any character outside the alphabet.
_N_STATES = len(ALPHABET) + 1
# Weight of the uniform distribution mixed into each model. Limits the impact of an unseen bigram.
_SMOOTHING_WEIGHT = 0.05
_BUILT_IN_SAMPLES = 2_000


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per transition.

        Positive scores indicate a random string and negative scores an identifier.
        """
        log_ratios = typed_literal(self.log_ratios, "array<double>")
        total = aggregate(
            _transition_indices(token), lit(0.0), lambda acc, i: acc + log_ratios[i]
        )
        return total / greatest(length(token) - 1, lit(1))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models to `sample` strings labelled by `is_random`.

    Rows with a null in either column are ignored, and a class without samples gets a uniform
    distribution. Only the transition counts are collected to the driver.
    """
    transitions = samples.select(
        "is_random", explode(_transition_indices(col("sample"))).alias("step")
    ).dropna()
    counts = {
        label: [[0] * _N_STATES for _ in range(_N_STATES)] for label in (True, False)
    }
    for label, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[label][transition // _N_STATES][transition % _N_STATES] = count

    def estimate_probs(label: bool) -> list[float]:
        return [
            (1 - _SMOOTHING_WEIGHT) * (count + 1) / (sum(row) + _N_STATES)
            + _SMOOTHING_WEIGHT / _N_STATES
            for row in counts[label]
            for count in row
        ]

    ratios = (
        p_random / p_identifier
        for p_random, p_identifier in zip(estimate_probs(True), estimate_probs(False))
    )
    return RandomnessModel(tuple(round(math.log(ratio), 2) for ratio in ratios))


def generate_training_samples(docs: DataFrame, max_docs: int = 100) -> DataFrame:
    """Generate synthetic (`sample`, `is_random`) rows for training without labelled data.

    Identifier samples combine words from at most `max_docs` documents with `IDENTIFIER_WORDS`
    using common naming conventions. Random samples are hash digests in common key encodings.
    """
    vocabulary = typed_literal(IDENTIFIER_WORDS, "array<string>")

    def pick_word(*salt: str | Column) -> Column:
        return vocabulary[pmod(F.hash(*salt), lit(len(IDENTIFIER_WORDS)))]

    texts = bounded_sample(docs.select("text"), "text", max_docs)
    corpus_words = texts.select(
        explode(regexp_extract_all("text", lit(r"\b[a-z]{3,30}\b"), 0))
    )
    seeds = (
        corpus_words.toDF("word")
        .distinct()
        .select("word", xxhash64("word").alias("id"))
    )
    seeds = seeds.union(
        docs.sparkSession.range(_BUILT_IN_SAMPLES).select(pick_word("id"), "id")
    )

    parts = [col("word"), pick_word("id", lit(1)), pick_word("id", lit(2))]
    number = pmod(F.hash("id"), lit(2100)).cast("string")
    identifier_samples = [
        concat(*parts),
        concat_ws("_", *parts),
        concat_ws("-", *parts, number),
        concat_ws("/", parts[0], number, *parts[1:]),
        concat(*(overlay(part, _upper_ascii(left(part, lit(1))), 1) for part in parts)),
        _upper_ascii(concat_ws("_", *parts)),
    ]
    digest = sha1(col("id").cast("string"))
    base64_digest = rtrim(base64(unhex(digest)), lit("="))
    random_samples = [
        digest,
        _upper_ascii(digest),
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        _upper_ascii(translate(base64_digest, "+/", "")),
    ]
    labelled_samples = [
        struct(sample.alias("sample"), lit(label).alias("is_random"))
        for label, samples in ((False, identifier_samples), (True, random_samples))
        for sample in samples
    ]
    return seeds.select(inline(array(*labelled_samples)))


def _upper_ascii(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _transition_indices(token: Column) -> Column:
    """Map each character bigram to its index in the flattened transition matrix."""

    def encode_transitions(states: Column) -> Column:
        next_states = F.slice(states, 2, size(states))
        return transform(
            next_states, lambda next_state, i: states[i] * _N_STATES + next_state
        )

    states = transform(split(token, ""), lambda char: instr(lit(ALPHABET), char))
    return let(states, encode_transitions)
