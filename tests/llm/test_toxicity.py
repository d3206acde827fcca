"""Tests for fuzzy matching, context scoring and lexicon learning. Abusive texts are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from casetally.llm.fuzzy import LexiconAutomaton, max_edit_distance
from casetally.llm.toxicity import SEED_LEXICON, learn_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_prose,
    random_words,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id BIGINT, label INT"
SPELLINGS = st.text("abé", min_size=1, max_size=11)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@settings(max_examples=200, deadline=None)
@given(
    st.sets(SPELLINGS, min_size=1, max_size=8), st.lists(SPELLINGS), st.integers(0, 10)
)
def test_automaton_matches_brute_force_edit_distance(terms, other_words, position):
    automaton = LexiconAutomaton(terms)
    variants = [
        term[:position] + replacement + term[position + 1 :]
        for term in terms
        for replacement in ("", "a", "bé")
    ]
    for word in filter(None, other_words + variants):
        candidates = [term for term in terms if term[0] == word[0]]
        distances = [(term, edit_distance(word[1:], term[1:])) for term in candidates]
        expected = [
            (term, edits)
            for term, edits in distances
            if edits <= max_edit_distance(term)
        ]
        assert sorted(automaton.matches(word)) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(
    st.sets(st.text("abé", min_size=2, max_size=11), min_size=1), st.sampled_from("1*$")
)
def test_matches_obfuscated_character_at_any_position(terms, replacement):
    automaton = LexiconAutomaton(terms)
    for term in terms:
        for position in range(len(term)):
            word = term[:position] + replacement + term[position + 1 :]
            matches = automaton.matches(word)
            assert (term, 1) in matches
            assert all(
                edit_distance(word, matched_term) <= edits
                for matched_term, edits in matches
            )


def test_detects_obfuscated_first_letters_and_short_terms(spark):
    # The obfuscated insults are synthetic test data.
    expected = {
        "you 1diot": [("1diot", "idiot", 1)],
        "$tupid @sshole!": [("$tupid", "stupid", 1), ("@sshole", "asshole", 1)],
        "sc*m, j3rk, jer*": [
            ("sc*m", "scum", 1),
            ("j3rk", "jerk", 1),
            ("jer*", "jerk", 1),
        ],
        "*idiot* #loser scum!": [
            (term, term, 0) for term in ("idiot", "loser", "scum")
        ],
        "A scam, a crash and a *rash* cost $1000.": [],
    }
    scored_rows = score_toxicity(make_documents(spark, expected)).collect()
    assert {row.text: [hit[:3] for hit in row.hits] for row in scored_rows} == expected


def test_context_separates_quotation_from_abuse(spark):
    abusive = {
        "You are an IDIOT!": ["addressed"],
        "What a stup1d, worthl3ss m*ron.": ["plain"] * 3,
        'He said "hello". Pathetic loser. "Bye."': ["plain"] * 2,
    }
    harmless = {
        "The note read “you stupid, worthless idiot” and was removed.": ["quoted"] * 3,
        "> you pathetic loser\nPlease stop.": ["quoted"] * 2,
        "They called the referee a stupid clown.": ["reported"] * 2,
        "You are not an idiot.": ["negated"],
        "Move closer to the oxymoron.": [],
    }
    scored_rows = score_toxicity(make_documents(spark, [*abusive, *harmless])).collect()
    assert {
        row.text: [hit.context for hit in row.hits] for row in scored_rows
    } == abusive | harmless
    assert {row.text for row in scored_rows if row.score >= 0.7} == abusive.keys()


def test_edge_case_texts_score_zero_and_long_text_is_not_truncated(spark):
    texts = [random_prose(random.Random(1), 10_000) + " You moron.", *EDGE_CASE_TEXTS]
    docs = make_documents(spark, texts).selectExpr(
        "*", "'mine' AS score", "NULL AS hits"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(score_toxicity(docs), "doc_id", "score")
    ]
    assert scores[0] > 0.7 and scores[1:] == [0.0] * len(EDGE_CASE_TEXTS)


def test_learns_terms_from_distinct_texts_but_not_near_duplicates(spark):
    rng = random.Random(2)
    template = [*random_words(rng, 20), "bystander", *random_words(rng, 20), "gribnock"]
    toxic = [
        [*random_words(rng, 9), "Gribnock", *random_words(rng, 9)] for _ in range(12)
    ]
    toxic += [
        replace_random_words(rng, template[:15], 1) + template[15:] for _ in range(30)
    ]
    clean = [[*random_words(rng, 30), "trash", "gridnock"] for _ in range(200)]
    docs = make_documents(
        spark, [" ".join(words) for words in toxic + clean] + EDGE_CASE_TEXTS
    )
    labels = [(n, int(n < len(toxic))) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (50, None),
    ]

    lexicon = learn_lexicon(docs, make_df(spark, LABELS_SCHEMA, labels))
    eval_texts = [
        f"you {word}" for word in ("gribnock", "gr1bnock", "gridnock", "bystander")
    ]
    eval_texts += ["trash, and more trash"]
    _, scores = zip(
        *collect_sorted_rows(
            score_toxicity(make_documents(spark, eval_texts), lexicon),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > 0.9 and scores[1] > 0.7 and max(scores[2:]) < 0.05


def test_falls_back_to_seed_lexicon_without_labeled_text(spark):
    assert (
        learn_lexicon(
            make_documents(spark, ["idiot"]), make_df(spark, LABELS_SCHEMA, [])
        )
        == SEED_LEXICON
    )
    null_docs = make_documents(spark, [None])
    assert (
        learn_lexicon(null_docs, make_df(spark, LABELS_SCHEMA, [(0, 1)]))
        == SEED_LEXICON
    )
