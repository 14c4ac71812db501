"""Fuzzy matching of words against lexicon terms within a bounded edit distance.

The Levenshtein automaton is intersected with the trie of all terms: a state is the set of trie
nodes reachable from the input so far, each with its minimum edit count (Schulz and Mihov, 2002).
States are built lazily and cached in a transition table, so consuming a character is a single
lookup, vectorised across all words. Transposing two adjacent characters counts as one edit.
"""

import sys
from array import array
from collections.abc import Sequence
from itertools import batched

import numpy as np

MAX_EDITS = 2

_DEAD, _START = 0, 1
_UNCOMPUTED = -1
# Symbol for characters that do not appear in any term.
_OTHER = 0
# Reset the transition table once it exceeds this many entries, to bound memory usage.
_MAX_TABLE_ENTRIES = 1 << 23


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else MAX_EDITS


class LexiconAutomaton:
    """Case-insensitive fuzzy matcher for lower-case terms. Ties resolve to the first term."""

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted(set("".join(terms)))
        self._width = len(alphabet) + 1
        self._symbols = np.full(sys.maxunicode + 1, _OTHER, np.int32)
        for symbol, char in enumerate(alphabet, 1):
            code_points = [
                ord(variant) for variant in (char, char.upper()) if len(variant) == 1
            ]
            self._symbols[code_points] = symbol

        # Per trie node: its children by symbol, and the largest edit budget in its subtree.
        self._children = [{}]
        self._budget = [0]
        self._terms = {}
        for term_id, term in enumerate(terms):
            path = [0]
            for symbol in self._symbols[list(map(ord, term))].tolist():
                path.append(
                    self._children[path[-1]].setdefault(symbol, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
            for node in path:
                self._budget[node] = max(self._budget[node], allowed_edits(term))
            self._terms.setdefault(path[-1], (term_id, allowed_edits(term)))
        self._start_afresh()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest term's index (or -1) and the edit distance for each non-empty span."""
        if self._table.size > _MAX_TABLE_ENTRIES:
            self._start_afresh()
        final_states = np.full(len(starts), _DEAD)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            entries = states * self._width + self._symbols[code_points[positions]]
            for entry in np.unique(
                entries[self._table[entries] == _UNCOMPUTED]
            ).tolist():
                next_state = self._step(*divmod(entry, self._width))
                self._table[entry] = next_state
            final_states[word_ids] = states = self._table[entries]
            active = np.flatnonzero(
                (states != _DEAD) & (positions + 1 < ends[word_ids])
            )
            word_ids = word_ids[active]
            positions = positions[active] + 1
            states = states[active]
        outcomes = np.array(self._outcomes)
        return outcomes[2 * final_states + 1], outcomes[2 * final_states]

    def _start_afresh(self) -> None:
        self._numbers, self._states, self._outcomes = {}, [], array("i")
        self._table = np.empty(0, np.int32)
        self._state({})
        start_positions = {}
        self._reach(start_positions, 0, 0)
        self._state(start_positions)

    def _step(self, state: int, symbol: int) -> int:
        """Return the next state after consuming ``symbol``.

        A position is a ``(node, owed)`` pair, where ``owed`` is the symbol needed to complete a
        pending transposition, or 0 if there is none.
        """
        positions = {}
        for node, owed, edits in batched(array("i", self._states[state]), 3):
            if owed:
                if owed == symbol:
                    self._reach(positions, node, edits)
                continue
            children = self._children[node]
            if symbol in children:
                self._reach(positions, children[symbol], edits)
            if edits < self._budget[node]:
                self._reach(positions, node, edits + 1)
                for expected, child in children.items():
                    self._reach(positions, child, edits + 1)
                    if symbol in self._children[child]:
                        self._reach(
                            positions,
                            self._children[child][symbol],
                            edits + 1,
                            expected,
                        )
        return self._state(positions)

    def _reach(self, positions: dict, node: int, edits: int, owed: int = 0) -> None:
        """Add a position and its epsilon closure: those reachable by deleting term characters."""
        if edits < positions.get((node, owed), self._budget[node] + 1):
            positions[node, owed] = edits
            if not owed and edits < self._budget[node]:
                for child in self._children[node].values():
                    self._reach(positions, child, edits + 1)

    def _state(self, positions: dict) -> int:
        """Return the id of the state with these positions, creating the state if needed."""
        key = array(
            "i", [n for pos in sorted(positions) for n in (*pos, positions[pos])]
        ).tobytes()
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(key)
            accepted = [
                (edits, self._terms[node][0])
                for (node, owed), edits in positions.items()
                if not owed and node in self._terms and edits <= self._terms[node][1]
            ]
            self._outcomes.extend(min(accepted, default=(0, -1)))
            if (min_size := len(self._states) * self._width) > self._table.size:
                self._table = np.append(
                    self._table, np.full(min_size, _UNCOMPUTED, np.int32)
                )
        return self._numbers[key]
