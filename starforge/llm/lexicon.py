"""Fuzzy word matching using Levenshtein automata intersected with a lexicon trie."""

from collections.abc import Iterable

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"
# Minimum term lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
MAX_CACHED_STATES = 100_000


def allowed_edits(term: str) -> int:
    return sum(
        len(term.removesuffix(STEM_WILDCARD)) >= min_length
        for min_length in EDIT_LENGTH_THRESHOLDS
    )


class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.tail: _TrieNode | None = None
        self.term: str | None = None
        self.budget = 0


class _AutomatonState(dict):
    """An automaton state that maps input characters to cached next states."""

    def __init__(self, edits: dict[_TrieNode, int]):
        self.edits = edits
        candidates = ((cost, node.term) for node, cost in edits.items() if node.term)
        self.match = min(
            (m for m in candidates if m[0] <= allowed_edits(m[1])), default=None
        )


class FuzzyLexicon:
    """Finds the closest term to a word, in time independent of the lexicon size.

    Each state holds the trie nodes reachable from the input so far, with their minimum edit
    distances. This runs the Levenshtein automata of all terms at once and prunes a subtree as soon
    as its edit budget is exceeded. States are built lazily; once cached, each character costs one
    lookup.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            if term.endswith(STEM_WILDCARD):
                path.append(wildcard_node := _TrieNode())
                path[-2].tail = wildcard_node.tail = wildcard_node
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest term within its edit limit, or None.

        Ties are broken by lexicographic order.
        """
        if len(self._states) > MAX_CACHED_STATES:
            self._forget()
        state = self._start
        for char in word:
            if char not in state:
                state[char] = self._step(state, char)
            state = state[char]
            if not state.edits:
                break
        return state.match

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)])

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState:
        transitions = []
        for node, cost in state.edits.items():
            transitions.append((node, cost + 1))
            transitions.extend(
                (child, cost + (edge_char != char))
                for edge_char, child in node.children.items()
            )
            if node.tail:
                transitions.append((node.tail, cost))
        return self._state(transitions)

    def _state(self, transitions: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the transitions' epsilon closure (deletions of term characters)."""
        edits = {}
        while transitions:
            node, cost = transitions.pop()
            if cost < edits.get(node, node.budget + 1):
                edits[node] = cost
                transitions.extend(
                    (child, cost + 1) for child in node.children.values()
                )
        cache_key = frozenset(edits.items())
        if cache_key not in self._states:
            self._states[cache_key] = _AutomatonState(edits)
        return self._states[cache_key]
