"""Detect and redact passwords, keys and tokens using only built-in column functions.

Rows are scanned independently with no shuffle, so ids and duplicate rows do not matter. A null
text has no secrets. Positions are zero-based code point offsets, and ends are exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_prepend,
    concat,
    element_at,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from casetally.llm.expressions import let, prefix_scan, expand_struct
from casetally.llm.markov import RandomnessModel

# One pattern per kind of secret. This order breaks ties between spans with the same start.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
# The only kind scored by the Markov models; the others are detected by pattern alone.
LEARNT_KIND = "random"

_MIN_ASSIGNED_LENGTH = 8


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 0.5
) -> DataFrame:
    """Add a `secrets` column of spans (`kind`, `start`, `end`), ordered by start and kind.

    - `assign`: a name such as `password` with a value of 8 or more characters; the span has both.
    - `access`: a cloud access key id.
    - `hex`: 32 or more lower-case hexadecimal digits.
    - `random`: 16 or more base64 or base64url characters, including a letter, whose
      log-likelihood ratio under `model` is at least `min_score` per transition.

    Spans of one kind are leftmost matches and never overlap; spans of different kinds may. An
    existing `secrets` column is replaced.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match, PATTERNS["assign"], 2)) >= _MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (model.score(match) >= min_score)

    predicates = {"assign": has_long_value, LEARNT_KIND: looks_random}
    spans = [
        _find_match_spans(kind, predicates.get(kind, isnotnull)) for kind in PATTERNS
    ]
    secrets = transform(
        sort_array(concat(*spans)), lambda span: span.dropFields("order")
    )
    return expand_struct(docs, struct(secrets), ["secrets"])


def redact_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping spans with `mask`. `spans` must be sorted by start."""

    def redact(characters: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_mask(span: Column, index: Column) -> Column:
            fragment = concat(substring(max_ends[index], span.start), lit(mask))
            return when(span.start >= max_ends[index], fragment)

        tail = substring(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, render_gap_and_mask), ""), tail)

    # Element i is the maximum end offset of the spans before span i.
    max_ends = prefix_scan(
        array_prepend(spans.getField("end"), 0), lambda a, b: greatest(a, b)
    )
    redacted = let(
        split(text, ""), lambda chars: let(max_ends, lambda ends: redact(chars, ends))
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _find_match_spans(kind: str, predicate: Callable[[Column], Column]) -> Column:
    """Return the spans of the matches of one kind that satisfy `predicate`.

    Spark does not return match positions, so they are derived from the lengths of the matches and
    the gaps between them. This second pass only runs on texts with at least one valid match.
    """

    def locate_matches(matches: Column, is_valid: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                (end - length(matches[index])).alias("start"),
                lit(list(PATTERNS).index(kind)).alias("order"),
                end.alias("end"),
                lit(kind).alias("kind"),
            )

        gaps = F.slice(split("text", PATTERNS[kind]), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = transform(prefix_scan(end_deltas, operator.add), build_span)
        valid_spans = F.filter(spans, lambda _, index: is_valid[index])
        return when(array_contains(is_valid, True), valid_spans).otherwise(array())

    return let(
        regexp_extract_all("text", lit(PATTERNS[kind]), 0),
        lambda matches: let(
            transform(matches, predicate),
            lambda is_valid: locate_matches(matches, is_valid),
        ),
    )
