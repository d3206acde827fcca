"""Score text toxicity using fuzzy lexicon matching and context rules."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, desc, exp, when

from casetally.functions.columns import sum_if
from casetally.llm.arrays import mix64, counts_to_segment_ids, take_spans
from casetally.llm.corpus import labelled_sample
from casetally.llm.fuzzy import (
    MASK_CHARS,
    WILDCARD_CHARS,
    LexiconAutomaton,
    max_edit_distance,
)
from casetally.llm.tasks import add_text_columns, map_slices, valid_text
from casetally.llm.words import Words, byte_set, letters_only, window_hashes
from casetally.sources.workspace import materialise

# Common English insults, used even without labelled data.
SEED_TERMS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash vermin worthless"
).split()
SEED_WEIGHT = 0.6

# Context cues, matched against the lower-cased window before or around a term.
_OPEN_QUOTE = re.compile(r"(?:(?<![^\s(:])\"|[“„«])[^\"“”«»]*$|(?<!\w)['‘]$")
_CLOSE_QUOTE = re.compile(r"[\"“”»]|^['’]")
_REPORTED = re.compile(
    r"\b(?:said|says|wrote|called|calling|words?|terms?|slurs?|insults?)\b"
)
_NEGATED = re.compile(r"(?:\bnot|\bnever|n['’]t)(?: \w+){0,2} $")
_ADDRESSED = re.compile(r"\b(?:you|your|yourself)\b")
_SENTENCE_END = re.compile(r"[.!?]\s")

_WINDOW_BYTES = 120
_CUE_CHARACTERS = 40

# Multipliers applied to a term's weight for each edit and for benign contexts.
_EDIT_DISCOUNT = 0.6
_CONTEXT_DISCOUNTS = {"quoted": 0.25, "reported": 0.3, "negated": 0.3, "plain": 1.0}
# Multiplier on the probability that a term is benign when it is aimed at the reader.
_SECOND_PERSON_BENIGN_FACTOR = 0.4
# Only the highest-weighted hits are scored, so weak matches do not accumulate in a long text.
_MAX_SCORED_HITS = 3
# Benign uses of a term tend to be isolated, but only this fraction of abusive uses are.
_LONE_SHARE = 0.1

# Priors: one word in a thousand is abusive, and nine in ten uses of an abusive word occur in
# toxic documents.
_ABUSIVE_ODDS = 1e-3
_ABUSIVE_PRECISION = 0.9
_MIN_TERM_WEIGHT = 0.25
_COUNTING_BYTES = 1 << 22

_MASK_BYTES = byte_set(MASK_CHARS)
_OUTPUT_SCHEMA = (
    "score DOUBLE, "
    "hits ARRAY<STRUCT<word: STRING, term: STRING, edits: INT, context: STRING, weight: DOUBLE>>"
)


class _Hit(NamedTuple):
    word: str
    term: str
    edits: int
    context: str
    weight: float


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms, each with the probability that a text using it in plain context is toxic.

    `innocent` is an allowlist of words that are never matched as misspellings of a term.
    """

    strengths: Mapping[str, float]
    innocent: frozenset[str] = frozenset()

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.strengths)

    def best_match(self, word: str) -> tuple[float, str, int] | None:
        """Return the strength, term and edit distance of a word's strongest match, or None."""
        matches = [
            (self.strengths[term] * _EDIT_DISCOUNT**edits, term, edits)
            for term, edits in self._automaton.matches(word)
            if not (edits and word in self.innocent)
        ]
        return max(matches) if matches else None

    def find(self, words: Words) -> Iterator[tuple[int, slice, tuple[float, str, int]]]:
        """Yield the index, byte span and best match of each matching word, in order."""
        word_indices, starts, ends = _find_candidate_spans(words)
        first_bytes = [term.encode()[0] for term in (*self.strengths, *WILDCARD_CHARS)]
        min_lengths = (len(term) - max_edit_distance(term) for term in self.strengths)
        is_long_enough = ends - starts >= min(min_lengths, default=0)
        candidates = np.flatnonzero(
            np.isin(words.data[starts], first_bytes) & is_long_enough
        )
        spellings = take_spans(words.data, starts[candidates], ends[candidates])
        encoded = spellings.cast(pa.large_string()).dictionary_encode()
        matches = [
            self.best_match(spelling) for spelling in encoded.dictionary.to_pylist()
        ]
        codes = encoded.indices.to_numpy()
        has_match = np.array([match is not None for match in matches], bool)[codes]
        best_by_word = {}
        for candidate, code in zip(candidates[has_match], codes[has_match]):
            word_index, match = word_indices[candidate], matches[code]
            if word_index not in best_by_word or match > best_by_word[word_index][1]:
                best_by_word[word_index] = (
                    slice(starts[candidate], ends[candidate]),
                    match,
                )
        for word_index in sorted(best_by_word):
            yield word_index, *best_by_word[word_index]


SEED_LEXICON = Lexicon(dict.fromkeys(SEED_TERMS, SEED_WEIGHT))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the lexicon `hits`, in text order, to each row.

    A hit's weight is discounted for each edit. It is then lowered if the term is quoted, reported
    or negated, and raised if the reader is addressed. The score is the probability that at least
    one of the three highest-weighted terms is abusive. It is reduced for an isolated hit that
    does not address the reader.

    Only `text` is read, row by row with no shuffle. A null or empty text scores 0. Existing
    `score` and `hits` columns are replaced.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(replace(lexicon))
    return add_text_columns(
        docs, lambda texts: _score_batch(texts, broadcast_lexicon.value), _OUTPUT_SCHEMA
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 200_000,
    max_terms: int = 5_000,
    max_allowlist_size: int = 100_000,
) -> Lexicon:
    """Reweight the seed terms and learn new ones from at most `max_docs` labelled texts.

    `labels` has `doc_id` and `label`, which is 1 for a toxic text. In toxic texts a word counts
    once per distinct pair of neighbouring words, so duplicate texts add no evidence. Returns the
    seed lexicon if there are no labels.
    """
    sample = labelled_sample(docs, labels, max_docs).select(valid_text(), "label")
    context_counts = map_slices(
        sample,
        _count_word_contexts,
        "term STRING, setting BIGINT, n BIGINT",
        _COUNTING_BYTES,
    )
    term_counts = materialise(
        context_counts.groupBy("term").agg(
            count_distinct("setting").alias("n_toxic"),
            sum_if(col("setting").isNull(), "n").alias("n_clean"),
        )
    )
    n_toxic, n_clean = (total or 0 for total in term_counts.groupBy().sum().first())
    is_seed = col("term").isin(SEED_TERMS)
    terms = (
        term_counts.select(
            "term",
            _estimate_term_weight((n_toxic + 1) / (n_toxic + n_clean + 2)).alias(
                "strength"
            ),
        )
        .filter(is_seed | (col("strength") >= _MIN_TERM_WEIGHT))
        .orderBy(~is_seed, desc("strength"), "term")
    )
    lexicon = Lexicon({**SEED_LEXICON.strengths, **dict(terms.take(max_terms))})

    def flag_fuzzy_matches(spellings: pa.Array) -> dict:
        matches = map(lexicon.best_match, spellings.to_pylist())
        return {"is_near": [match is not None and match[2] > 0 for match in matches]}

    benign_words = term_counts.filter(
        col("n_clean") > col("n_toxic")
    ).withColumnRenamed("term", "text")
    false_positives = add_text_columns(
        benign_words, flag_fuzzy_matches, "is_near BOOLEAN"
    ).filter("is_near")
    allowlist_rows = false_positives.orderBy(desc("n_clean"), "text").take(
        max_allowlist_size
    )
    return replace(lexicon, innocent=frozenset(row.text for row in allowlist_rows))


def _estimate_term_weight(toxic_base_rate: float) -> Column:
    """Return the posterior probability that a term is abusive, times its smoothed toxic rate."""
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    precision = max(_ABUSIVE_PRECISION, toxic_base_rate)
    log_odds = (
        n_toxic * math.log(precision / toxic_base_rate)
        + n_clean * math.log((1 - precision) / (1 - toxic_base_rate))
        + math.log(_ABUSIVE_ODDS)
    )
    posterior = when(col("term").isin(SEED_TERMS), 1.0).otherwise(
        1 / (1 + exp(-log_odds))
    )
    return posterior * (n_toxic + 2 * SEED_WEIGHT) / (n_toxic + n_clean + 2)


def _flag_word_bytes(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of words, including a mask character between two letters, as in `m*ron`."""
    in_word = letters_only(data)
    mask_positions = np.flatnonzero(_MASK_BYTES.take(data))
    in_word[mask_positions] = in_word[mask_positions - 1] & in_word[mask_positions + 1]
    return in_word


def _find_candidate_spans(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index, start and end, with and without adjacent masks, as in `$cum`.

    A trailing `!` and the asterisks of `*emphasis*` are treated as punctuation.
    """
    before = words.data[words.starts - 1]
    after = words.data[words.ends]
    no_emphasis = (before != ord("*")) | (after != ord("*"))
    masked_left = _MASK_BYTES.take(before) & no_emphasis
    masked_right = _MASK_BYTES.take(after) & no_emphasis & (after != ord("!"))
    candidates = [(np.arange(len(before)), words.starts, words.ends)]
    for is_masked, n_before, n_after in (
        (masked_left, 1, 0),
        (masked_right, 0, 1),
        (masked_left & masked_right, 1, 1),
    ):
        indices = np.flatnonzero(is_masked)
        candidates.append(
            (indices, words.starts[indices] - n_before, words.ends[indices] + n_after)
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _count_word_contexts(batch: pa.RecordBatch) -> pa.Table:
    """Count texts (`n`) per word and context, using the word's first occurrence in each text.

    The context column, `setting`, is a hash of the word and its neighbours, or null in clean texts.
    """
    words = Words.of(pc.utf8_lower(batch["text"]), _flag_word_bytes)
    hashes = words.hashes()
    text_indices = counts_to_segment_ids(words.counts)
    first_indices = np.unique(hashes + mix64(text_indices), return_index=True)[1]
    # Zero-pad between texts so that a context never crosses into an adjacent row.
    padded = np.zeros(len(hashes) + len(batch) + 1, np.uint64)
    padded[np.arange(len(hashes)) + text_indices + 1] = hashes
    context_hashes = window_hashes(padded, 3)[
        first_indices + text_indices[first_indices]
    ].view(np.int64)
    is_clean = (batch["label"].to_numpy() != 1)[text_indices[first_indices]]
    columns = [
        words.strings(first_indices).cast(pa.string()),
        pa.array(context_hashes, mask=is_clean),
    ]
    grouped = pa.table(columns, ["term", "setting"]).group_by(
        ["term", "setting"], use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})


def _score_batch(texts: pa.Array, lexicon: Lexicon) -> dict:
    words = Words.of(pc.utf8_lower(texts), _flag_word_bytes)
    content = words.data.tobytes()
    text_indices = counts_to_segment_ids(words.counts)
    hits = [[] for _ in range(len(texts))]
    for word_index, span, (strength, term, edits) in lexicon.find(words):
        spelling = content[span].decode()
        context = _classify_context(content, span.start, span.stop)
        if context == "addressed":
            weight = 1 - (1 - strength) * _SECOND_PERSON_BENIGN_FACTOR
        else:
            weight = strength * _CONTEXT_DISCOUNTS[context]
        hits[text_indices[word_index]].append(
            _Hit(spelling, term, edits, context, weight)
        )
    return {
        "score": [_combine_hit_weights(text_hits) for text_hits in hits],
        "hits": hits,
    }


def _classify_context(content: bytes, start: int, end: int) -> str:
    """Classify a word's context. The window stops at newlines, so it never crosses texts."""
    before = content[max(start - _WINDOW_BYTES, 0) : start].rpartition(b"\n")[2]
    after = content[end : end + _WINDOW_BYTES].partition(b"\n")[0]
    before = before.decode(errors="ignore")
    after = after.decode(errors="ignore")
    if before.startswith("> ") or (
        _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.search(after)
    ):
        return "quoted"
    before = _SENTENCE_END.split(before)[-1][-_CUE_CHARACTERS:]
    after = _SENTENCE_END.split(after)[0][:_CUE_CHARACTERS]
    if _NEGATED.search(before):
        return "negated"
    if _REPORTED.search(before):
        return "reported"
    return "addressed" if _ADDRESSED.search(f"{before} {after}") else "plain"


def _combine_hit_weights(hits: list[_Hit]) -> float:
    sorted_hits = sorted(hits, key=lambda hit: hit.weight)
    term_weights = sorted({hit.term: hit.weight for hit in sorted_hits}.values())
    p_benign = math.prod(1.0 - weight for weight in term_weights[-_MAX_SCORED_HITS:])
    supporting_weight = sum(hit.weight for hit in sorted_hits[-_MAX_SCORED_HITS:-1])
    is_isolated = supporting_weight < SEED_WEIGHT and all(
        hit.context != "addressed" for hit in hits
    )
    p_abusive = (1.0 - p_benign) * (_LONE_SHARE if is_isolated else 1.0)
    return p_abusive / (p_abusive + p_benign)
