"""Quality rules that filter individual lines, then reject documents that lose too much text."""

import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    posexplode,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casetally.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    run_offsets,
    segment_sums,
)
from casetally.llm.expressions import expand_struct
from casetally.llm.tasks import ship_library, iter_text_slices, valid_text
from casetally.llm.words import Words, between_spaces, byte_set, window_hashes
from casetally.operators.joins import fits_broadcast, lookup_join, skew_join
from casetally.sources.workspace import materialise

# Phrases that mark a short line as boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "terms of use",
    "terms of service",
    "subscribe to our newsletter",
    "follow us on",
)
# Link and button labels, matched only when they make up a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "back to top",
    "skip to content",
    "next page",
    "previous page",
    "read more",
    "click here",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "share this",
)
# Separators between menu or breadcrumb entries.
_SEPARATORS = "| > / :: » › • ·"

_SYMBOLS = byte_set("#*$%&|<>")
_NOISE_MARKS = byte_set(string.punctuation) & ~byte_set(".,;:'\"()-")
_SENTENCE_END = r"[.!?…。！？؟।]|:\s*$"

_OUTPUT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, n_punctuation_lines BIGINT, "
    "n_navigation_lines BIGINT, n_boilerplate_lines BIGINT, lost_share DOUBLE, clean_text STRING"
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for removing lines and rejecting documents.

    A non-blank line is removed if it fails any of these rules:
    - punctuation: it has no sentence terminator, or it has at least three punctuation marks that
      are rare in prose and they exceed `max_mark_share` of its characters;
    - navigation: it matches one of `navigation_labels`, or it has at least two menu separators
      and they exceed `max_separator_share` of its words;
    - boilerplate: it is in `stock_lines` (known boilerplate), duplicates an earlier line, or has
      at most `max_boilerplate_words` words and contains one of `boilerplate_phrases`.

    A document is rejected outright if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them fall in repeated n-grams of `repeat_window` words. Otherwise it is
    rejected if the removed lines exceed `max_lost_share` of its characters. Known boilerplate says
    nothing about the quality of the surrounding text, so it is excluded from that ratio unless
    the document contains nothing else.
    """

    max_mark_share: float = 0.12
    max_separator_share: float = 0.15
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 20
    stock_lines: tuple[str, ...] = ()
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def find_boilerplate_lines(docs: DataFrame, min_texts: int = 10) -> tuple[str, ...]:
    """Collect the frequent lines `clean_corpus` would detect, for review or reuse on other texts."""
    lines = _explode_lines(docs)
    boilerplate = lookup_join(
        lines, _find_frequent_line_hashes(lines, min_texts), "hash", "inner"
    )
    return tuple(
        sorted(row.line for row in boilerplate.select("line").distinct().collect())
    )


def clean_corpus(
    docs: DataFrame, rules: LineRules = LineRules(), min_texts: int = 10
) -> DataFrame:
    """Like `clean_lines`, but also treat frequent lines in the corpus as known boilerplate.

    A line is frequent if it occurs in at least `min_texts` distinct texts. All non-blank lines are
    counted, regardless of position or length. Exact duplicate texts count once, while
    near-duplicates count separately. Only hashes are aggregated and nothing is collected to the
    driver; texts are shuffled only if the lookup table is too large to broadcast.
    """
    digest_col, boilerplate_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("digest", "stock")
    )
    lines = materialise(_explode_lines(docs).drop("line"))
    frequent_lines = lookup_join(
        lines,
        materialise(_find_frequent_line_hashes(lines, min_texts)),
        "hash",
        "inner",
    )
    lines_by_text = frequent_lines.groupBy(col("holder").alias(digest_col))
    lookup = materialise(
        lines_by_text.agg(collect_set("number").alias(boilerplate_col))
    )
    hot_keys = () if fits_broadcast(lookup) else None
    joined = skew_join(
        docs.withColumn(digest_col, _text_digest()), lookup, digest_col, hot_keys
    )
    return _apply_line_rules(joined, rules, col(boilerplate_col)).drop(
        digest_col, boilerplate_col
    )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the underlying quality metrics to each row.

    Words are split on ASCII whitespace and lines on line feeds. Metrics for the original text are
    `n_words`, `word_chars` (code points in words), `n_symbols` (`#*$%&|<>`), `n_dup_lines`,
    `n_repeat_words` and `base_failed`. Cleaning metrics are the number of lines that failed each
    rule and `lost_share`. A value exactly at a threshold passes.

    Rows are processed independently with no shuffle, so ids and duplicates do not matter. Null
    text is treated as empty and fails the minimum word count. Input columns with the same names
    as output columns are overwritten.
    """
    return _apply_line_rules(docs, rules, array().cast("array<int>"))


def _text_digest() -> Column:
    return unhex(sha2(valid_text(), 256))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `hash`, `number` and text digest (`holder`)."""
    return (
        docs.select(valid_text(), _text_digest().alias("holder"))
        .select("holder", posexplode(split("text", "\n")).alias("number", "line"))
        .where(col("line").rlike(r"\S"))
        .withColumn("hash", xxhash64("line"))
    )


def _find_frequent_line_hashes(lines: DataFrame, min_texts: int) -> DataFrame:
    counts = lines.groupBy("hash").agg(count_distinct("holder").alias("n_texts"))
    return counts.where(col("n_texts") >= min_texts).select("hash")


def _apply_line_rules(
    docs: DataFrame, rules: LineRules, boilerplate_indices: Column
) -> DataFrame:
    """Clean each text, treating the lines at `boilerplate_indices` as known boilerplate."""
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, line_indices = batch.flatten()
            for row_slice in iter_text_slices(texts):
                columns = _clean_batch(texts[row_slice], line_indices[row_slice], rules)
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return expand_struct(
        docs,
        clean(struct(valid_text(), boilerplate_indices.alias("stock"))),
        schema.names,
    )


def _clean_batch(
    texts: pa.Array, boilerplate_indices: pa.Array, rules: LineRules
) -> dict:
    words = Words.of(texts, between_spaces)
    hashes = words.hashes()
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    text_offsets = split_texts.offsets.to_numpy()
    line_offsets = counts_to_offsets(pc.binary_length(lines).to_numpy() + 1)
    word_offsets = np.searchsorted(words.starts, line_offsets)

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), line_offsets))

    def sum_per_text(line_values: np.ndarray) -> np.ndarray:
        return segment_sums(line_values, text_offsets)

    def match_lines(pattern: str, mask: np.ndarray) -> np.ndarray:
        is_match = mask.copy()
        is_match[mask] = pc.match_substring_regex(
            lines.filter(mask), pattern, ignore_case=True
        )
        return is_match

    n_words = np.diff(word_offsets)
    has_words = n_words > 0
    continuation_bytes = count_per_line(words.data & 0xC0 == 0x80)
    n_chars = segment_sums(words.ends - words.starts, word_offsets) - continuation_bytes

    n_marks = count_per_line(_NOISE_MARKS.take(words.data))
    fails_punctuation = has_words & ~match_lines(_SENTENCE_END, has_words)
    fails_punctuation |= (n_marks >= 3) & (n_marks > rules.max_mark_share * n_chars)

    separator_hashes = Words.of(pa.array([_SEPARATORS]), between_spaces).hashes()
    n_separators = segment_sums(np.isin(hashes, separator_hashes), word_offsets)
    is_navigation = (n_separators >= 2) & (
        n_separators > rules.max_separator_share * n_words
    )
    is_navigation |= match_lines(
        rf"^\PL*{_build_phrase_pattern(rules.navigation_labels)}\PL*$", has_words
    )

    is_duplicate = has_words & _flag_duplicate_lines(
        lines, counts_to_segment_ids(np.diff(text_offsets))
    )
    is_short = n_words <= rules.max_boilerplate_words
    is_known_boilerplate = np.asarray(
        pc.is_in(lines, pa.array(rules.stock_lines, lines.type))
    )
    n_indices = boilerplate_indices.value_lengths().fill_null(0).to_numpy()
    is_known_boilerplate[
        np.repeat(text_offsets[:-1], n_indices)
        + boilerplate_indices.flatten().to_numpy()
    ] = True
    is_boilerplate = (
        is_known_boilerplate
        | is_duplicate
        | match_lines(_build_phrase_pattern(rules.boilerplate_phrases), is_short)
    )

    keep_mask = ~(fails_punctuation | is_navigation | is_boilerplate)
    retained_lines = pa.ListArray.from_arrays(
        counts_to_offsets(sum_per_text(keep_mask)), lines.filter(keep_mask)
    )
    content_chars = sum_per_text(n_chars * ~is_known_boilerplate)
    lost_share = sum_per_text(
        n_chars * ~(keep_mask | is_known_boilerplate)
    ) / np.maximum(content_chars, 1)
    lost_share[(content_chars == 0) & (words.counts > 0)] = 1.0
    n_repeat_words = _count_repeat_words(words, hashes, rules.repeat_window)
    base_failed = words.counts < rules.min_words
    base_failed |= 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(n_chars),
        "n_symbols": sum_per_text(count_per_line(_SYMBOLS.take(words.data))),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "n_punctuation_lines": sum_per_text(fails_punctuation),
        "n_navigation_lines": sum_per_text(is_navigation),
        "n_boilerplate_lines": sum_per_text(is_boilerplate),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    }


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex matching any phrase. With no phrases, use a line feed so no line matches."""
    return "(?:" + ("|".join(map(re.escape, phrases)) or "\n") + ")"


def _flag_duplicate_lines(lines: pa.Array, text_ids: np.ndarray) -> np.ndarray:
    keys = text_ids * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeat_words(words: Words, hashes: np.ndarray, width: int) -> np.ndarray:
    """Count the words in each text covered by n-grams of `width` words repeated in that text."""
    starts, counts = words.window_starts(width)
    keys = window_hashes(hashes, width)[starts] + np.repeat(
        mix64(np.arange(len(counts))), counts
    )
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    repeated_starts = np.sort(starts[order[np.repeat(run_lengths > 1, run_lengths)]])
    newly_covered = np.minimum(np.diff(repeated_starts, prepend=-width), width)
    return segment_sums(newly_covered, np.searchsorted(repeated_starts, words.offsets))
