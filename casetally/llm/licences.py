"""Detect licence notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary word unigram and bigram features.
It is trained with Spark ML on a bounded set of examples. Inference uses only built-in column
functions.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    exists,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from casetally.llm.corpus import bounded_sample
from casetally.llm.expressions import typed_literal, let, expand_struct
from casetally.llm.licence_texts import STOP_WORDS, HARD_NEGATIVES, TEMPLATES
from casetally.sources.workspace import materialise

UNKNOWN = "unknown"

# A paragraph ends at a blank line or at a line that ends a sentence, so wrapped lines stay joined.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_WORD = r"[a-z0-9\x{df}-\x{1fff}]+"

_VARIANTS_PER_TEXT = 40
_MAX_DROPPED_PERCENT = 25
_HOLDOUT_MODULUS = 4
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)


@dataclass(frozen=True)
class LicenceModel:
    """Intercepts, n-gram weights and templates for each licence family, with `UNKNOWN` first.

    Templates are stored as bigrams. Model size scales with the templates, not the corpus.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[Sequence[Sequence[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, ngrams: Column) -> Column:
        """Return the uncalibrated logit of each family for an array of distinct n-grams."""
        weights = typed_literal(self.weights, "map<string, array<double>>")
        return aggregate(
            F.filter(ngrams, lambda ngram: ngram.isin(*self.weights)),
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(acc, weights[ngram], operator.add),
        )


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    max_docs: int = 300,
) -> LicenceModel:
    """Train the classifier on templates augmented with word dropout.

    The unknown class is trained on `hard_negatives` and on paragraphs from at most `max_docs`
    documents that have under 50% overlap with every template. A quarter of the examples is held
    out to calibrate the probabilities and the prior of the unknown class. All variants of a hard
    negative go to the same split.
    """
    families = [UNKNOWN, *templates]
    sources = _tokenise_labelled_texts(
        docs.sparkSession, [hard_negatives, *templates.values()]
    )
    notices = (
        sources.filter("label > 0")
        .select("label", _extract_ngrams(col("words")))
        .collect()
    )
    vocabulary = sorted(
        {ngram for _, ngrams in notices for ngram in ngrams if _is_informative(ngram)}
    )
    bigrams = [
        [
            [ngram for ngram in ngrams if " " in ngram]
            for row_label, ngrams in notices
            if row_label == label
        ]
        for label in range(len(families))
    ]
    examples = _augment_with_word_dropout(sources).unionByName(
        _sample_negative_examples(docs, sum(bigrams, []), max_docs)
    )
    examples = materialise(
        examples.select("label", "held_out", _extract_ngrams(col("words")))
    )

    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    )
    fitted = regression.fit(
        vectoriser.transform(examples.filter(~col("held_out")).coalesce(2))
    )
    weights = dict(
        zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(2).tolist())
    )
    model = LicenceModel(
        families, fitted.interceptVector.toArray().tolist(), weights, bigrams
    )
    return _calibrate_model(model, examples.filter("held_out"))


def find_licences(
    docs: DataFrame, model: LicenceModel, min_overlap: float = 0.5
) -> DataFrame:
    """Add a `notices` column listing the paragraphs classified as a licence rather than unknown.

    Each notice has a zero-based `paragraph` index, the predicted `family` and its calibrated
    `probability`. Ties go to the first family in the model. `overlap` is the highest fraction of
    a template's bigrams found in the paragraph, across that family's templates. A notice is
    `confirmed` when its overlap is at least `min_overlap`.

    Rows are processed independently with no shuffle, so ids and duplicate rows do not matter.
    Null or empty text has no notices. An existing `notices` column is overwritten.
    """
    informative_words = [ngram for ngram in model.weights if " " not in ngram]
    families = typed_literal(model.families, "array<string>")
    templates = typed_literal(model.templates, "array<array<array<string>>>")

    def classify(ngrams: Column, paragraph_index: Column) -> Column:
        def build_notice(probabilities: Column) -> Column:
            label = array_position(probabilities, array_max(probabilities)) - 1
            notice = let(
                _max_template_overlap(ngrams, templates[label]),
                lambda overlap: struct(
                    paragraph_index.alias("paragraph"),
                    families[label].alias("family"),
                    array_max(probabilities).alias("probability"),
                    overlap.alias("overlap"),
                    (overlap >= min_overlap).alias("confirmed"),
                ),
            )
            return when(label > 0, notice)

        calibration = lit(model.temperature), lit(model.unknown_shift)
        return let(
            _calibrated_softmax(model.logits(ngrams), *calibration), build_notice
        )

    def scan_paragraph(words: Column, index: Column) -> Column:
        # Every feature contains an informative word, so skip scoring paragraphs without one.
        has_features = exists(words, lambda word: word.isin(informative_words))
        return when(
            has_features,
            let(_extract_ngrams(words), lambda ngrams: classify(ngrams, index)),
        )

    notices = F.filter(transform(_tokenise_paragraphs(), scan_paragraph), isnotnull)
    return expand_struct(docs, struct(notices), ["notices"])


def _is_informative(ngram: str) -> bool:
    return any(word not in STOP_WORDS for word in ngram.split())


def _extract_words(lower_case: Column) -> Column:
    return regexp_extract_all(lower_case, lit(_WORD), 0)


def _normalise_licence_text(text: Column) -> Column:
    return F.replace(lower(text), lit("licenc"), lit("licens"))


def _tokenise_paragraphs() -> Column:
    paragraphs = split(
        _normalise_licence_text(coalesce("text", lit(""))), _PARAGRAPH_BREAK
    )
    return transform(paragraphs, _extract_words)


def _extract_ngrams(words: Column) -> Column:
    def build_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = transform(
            next_tokens, lambda token, i: concat_ws(" ", tokens[i], token)
        )
        return array_union(tokens, bigrams)

    return let(words, build_ngrams).alias("ngrams")


def _max_template_overlap(ngrams: Column, templates: Column) -> Column:
    def compute_overlap(template: Column) -> Column:
        return try_divide(size(array_intersect(template, ngrams)), size(template))

    return coalesce(array_max(transform(templates, compute_overlap)), lit(0.0))


def _calibrated_softmax(
    logits: Column, temperature: Column, unknown_shift: Column
) -> Column:
    """Shift the logit of the unknown class, then apply a temperature-scaled softmax."""

    def exponentiate(scores: Column) -> Column:
        return let(
            array_max(scores),
            lambda max_score: transform(
                scores, lambda x: exp((x - max_score) / temperature)
            ),
        )

    def normalise(scores: Column) -> Column:
        return aggregate(
            scores,
            lit(0.0),
            operator.add,
            lambda total: transform(scores, lambda x: x / total),
        )

    shifted = transform(
        logits,
        lambda logit, label: when(label == 0, logit + unknown_shift).otherwise(logit),
    )
    return let(let(shifted, exponentiate), normalise)


def _tokenise_labelled_texts(
    spark: SparkSession, texts_by_label: Sequence[Sequence[str]]
) -> DataFrame:
    groups = posexplode(typed_literal(texts_by_label, "array<array<string>>")).alias(
        "label", "texts"
    )
    texts = (
        spark.range(1, numPartitions=1)
        .select(groups)
        .withColumn("text", explode("texts"))
    )
    return texts.select(
        "label", _extract_words(_normalise_licence_text(col("text"))).alias("words")
    )


def _is_held_out(*keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(_HOLDOUT_MODULUS)) == 0


def _augment_with_word_dropout(sources: DataFrame) -> DataFrame:
    """Generate variants of each text with word dropout rates ranging from 0% to 25%."""
    dropout_percent = col("variant") * _MAX_DROPPED_PERCENT / _VARIANTS_PER_TEXT

    def should_keep(word: Column, index: Column) -> Column:
        return (
            pmod(xxhash64("label", "variant", word, index), lit(100)) >= dropout_percent
        )

    held_out = when(col("label") == 0, _is_held_out("words")).otherwise(
        _is_held_out("words", "variant")
    )
    variants = sources.withColumn(
        "variant", explode(sequence(lit(0), lit(_VARIANTS_PER_TEXT)))
    )
    return variants.select(
        "label",
        held_out.alias("held_out"),
        F.filter("words", should_keep).alias("words"),
    )


def _sample_negative_examples(
    docs: DataFrame, templates: Sequence[Sequence[str]], max_docs: int
) -> DataFrame:
    """Sample corpus paragraphs with low template overlap as examples of the unknown class."""
    sample = bounded_sample(docs.select("text"), "text", max_docs)
    template_bigrams = typed_literal(templates, "array<array<string>>")
    return (
        sample.select(explode(_tokenise_paragraphs()).alias("words"))
        .filter(
            let(
                _extract_ngrams(col("words")),
                lambda ngrams: _max_template_overlap(ngrams, template_bigrams),
            )
            < 0.5
        )
        .select(lit(0).alias("label"), _is_held_out("words").alias("held_out"), "words")
    )


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Return the model with the grid-searched temperature and shift that minimise holdout log loss."""
    grid = typed_literal(
        list(product(_TEMPERATURES, _UNKNOWN_SHIFTS)), "array<array<double>>"
    )
    setting = col("setting")
    label_probability = _calibrated_softmax(col("logits"), setting[0], setting[1])[
        col("label")
    ]
    losses = (
        held_out.select("label", model.logits(col("ngrams")).alias("logits"))
        .withColumn("setting", explode(grid))
        .groupBy("setting")
        .agg(avg(-log(greatest(label_probability, lit(1e-12)))).alias("loss"))
    )
    temperature, unknown_shift = losses.orderBy("loss", "setting").first().setting
    return replace(model, temperature=temperature, unknown_shift=unknown_shift)
