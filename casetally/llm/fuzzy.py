"""Fuzzy matching of words against an entire lexicon in a single pass."""

import string
from collections.abc import Iterable
from dataclasses import dataclass, field

# Characters substituted for letters to obfuscate a word.
MASK_CHARS = "*@$!#"
WILDCARD_CHARS = string.digits + MASK_CHARS

_MAX_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term; lower for short terms to cut false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def _is_obfuscated_match(word: str, term: str) -> bool:
    return len(word) == len(term) > 1 and all(
        a == b or a in WILDCARD_CHARS for a, b in zip(word, term)
    )


@dataclass(eq=False)
class _Node:
    """A trie node, with the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False)
class _State:
    """A DFA state: the edit distance from the consumed input to each prefix still within budget."""

    distances: dict[_Node, int]
    moves: dict[str, "_State | None"] = field(default_factory=dict)


class LexiconAutomaton:
    """The Levenshtein automata of all terms, intersected with the trie that holds the terms.

    An edit inserts, deletes or substitutes one character. The first character can only be
    substituted, and only by one of `WILDCARD_CHARS`, so `closer` and `crash` do not match insults.
    A multi-character term that is too short for other edits still allows one wildcard substitution.

    The DFA is built lazily as words are matched. Once transitions are cached, each character costs
    one dictionary lookup, regardless of lexicon size.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            node = self._root
            for character in term:
                node = node.children.setdefault(character, _Node())
                node.budget = max(node.budget, max_edit_distance(term), 1)
            node.term = term
        self._forget_states()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return every term that matches the word, with its edit distance."""
        state = self._start
        for character in word:
            if character not in state.moves:
                state.moves[character] = self._step(state, character)
            state = state.moves[character]
            if state is None:
                return []
        candidates = (
            (node.term, edits) for node, edits in state.distances.items() if node.term
        )
        return [
            (term, edits)
            for term, edits in candidates
            if edits <= max_edit_distance(term)
            or (edits == 1 and _is_obfuscated_match(word, term))
        ]

    def _forget_states(self) -> None:
        self._start = _State({self._root: 0})
        self._states = {}

    def _step(self, state: _State, character: str) -> _State | None:
        distances = {}

        def update_distance(node: _Node, edits: int) -> None:
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                for skipped_child in node.children.values():
                    update_distance(skipped_child, edits + 1)

        for node, edits in state.distances.items():
            update_distance(node, edits + 1)
            for expected, child in node.children.items():
                if (
                    expected == character
                    or node is not self._root
                    or character in WILDCARD_CHARS
                ):
                    update_distance(child, edits + (expected != character))

        if not distances:
            return None
        if len(self._states) >= _MAX_STATES:
            self._forget_states()
        return self._states.setdefault(frozenset(distances.items()), _State(distances))
