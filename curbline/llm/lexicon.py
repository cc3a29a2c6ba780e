"""Fuzzy term lookup using a Levenshtein automaton intersected with a trie."""

from collections.abc import Iterable
from dataclasses import dataclass, field

# Minimum term lengths for allowing one and two edits, respectively.
_LENGTHS_FOR_EDITS = (4, 8)

# Above this size the state cache is cleared and rebuilt lazily. Affects memory, not results.
_MAX_DFA_STATES = 100_000


def allowed_edits(term: str) -> int:
    """Return how many insertions, deletions, substitutions and transpositions a term allows."""
    return sum(len(term) >= length for length in _LENGTHS_FOR_EDITS)


@dataclass(eq=False)
class _Node:
    """A trie node. ``edits`` is the largest edit budget of any term with this prefix."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    edits: int = 0


@dataclass(eq=False)
class _State:
    """A DFA state: the trie nodes reachable from the input so far, with their edit distances.

    ``swaps`` holds pending transpositions: a skipped character, and the node and distance reached
    if that character comes next.
    """

    reached: dict[_Node, int]
    swaps: frozenset[tuple[str, _Node, int]]
    match: tuple[int, str] | None
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches a word against all terms at once, with one transition per character.

    The product DFA of the trie and the Levenshtein automaton is built lazily. Transposing adjacent
    characters costs one edit, and leading symbols cost nothing. A digit or symbol may replace the
    first letter. With ``any_start``, the first letter may be edited like any other.
    """

    def __init__(self, terms: Iterable[str], *, any_start: bool = False):
        self._root = _Node()
        for term in terms:
            node = self._root
            for character in term:
                node = node.children.setdefault(character, _Node())
                node.edits = max(node.edits, allowed_edits(term))
            node.term = term
            if any_start:
                self._root.edits = max(self._root.edits, allowed_edits(term))
        self._forget()

    def closest(self, word: str) -> tuple[int, str] | None:
        """Return ``(distance, term)`` for the nearest term within its edit budget, or None.

        Ties are broken lexicographically.
        """
        if len(self._states) > _MAX_DFA_STATES:
            self._forget()
        state = self._start
        for character in word:
            state = state.following.get(character) or self._step(state, character)
            if not state.reached:
                return None
        return state.match

    def _forget(self) -> None:
        self._states: dict[tuple[frozenset, frozenset], _State] = {}
        self._start = self._state([(self._root, 0)], frozenset())

    def _step(self, state: _State, character: str) -> _State:
        targets = [
            (node, edits)
            for expected, node, edits in state.swaps
            if expected == character
        ]
        transpositions = []
        for node, edits in state.reached.items():
            if character in node.children:
                targets.append((node.children[character], edits))
            if edits < node.edits:
                targets += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
                transpositions += [
                    (expected, child.children[character], edits + 1)
                    for expected, child in node.children.items()
                    if character in child.children
                ]
        # If the root has no edit budget, the first letter must match except for these transitions.
        if state.reached.get(self._root) == 0 and not character.isalpha():
            targets += [(child, 1) for child in self._root.children.values()]
            if not character.isalnum():
                targets.append((self._root, 0))
        state.following[character] = self._state(targets, frozenset(transpositions))
        return state.following[character]

    def _state(
        self, targets: list[tuple[_Node, int]], transpositions: frozenset
    ) -> _State:
        """Get or create the DFA state for these nodes and all nodes reachable by deletions."""
        distances = {}
        while targets:
            node, edits = targets.pop()
            if edits < distances.get(node, node.edits + 1):
                distances[node] = edits
                if edits < node.edits:
                    targets += [(child, edits + 1) for child in node.children.values()]
        key = (frozenset(distances.items()), transpositions)
        if key not in self._states:
            terminals = [
                (edits, node.term) for node, edits in distances.items() if node.term
            ]
            matches = [
                (edits, term)
                for edits, term in terminals
                if edits <= allowed_edits(term)
            ]
            self._states[key] = _State(
                distances, transpositions, min(matches, default=None)
            )
        return self._states[key]
