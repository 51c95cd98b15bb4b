"""Build the suffix automaton of an exemplar text and greedily parse other texts against it."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Only the most frequent symbols get a column, which bounds the table size for large alphabets.
MAX_DEDICATED_COLUMNS = 64
PADDING, UNKNOWN, FIRST_LETTER = range(3)


class PhraseParser(NamedTuple):
    """An automaton that greedily splits a text into the longest phrases found in the exemplar.

    ``letters`` maps each code point to one of ``symbols`` ids: padding, unknown, and then the
    exemplar's characters by descending frequency. ``moves`` is the dense transition table, with a
    row per state and a column for each of the lower ids. Transitions on rarer symbols are stored
    sparsely: ``rare_keys`` holds the sorted ``state * symbols + symbol`` keys, and ``rare_moves``
    the target states.

    When a phrase cannot be extended, a new one starts in the state whose id equals the current
    symbol's. These restart states are numbered before all others, so they are easy to count.
    """

    letters: np.ndarray
    symbols: int
    moves: np.ndarray
    rare_keys: np.ndarray
    rare_moves: np.ndarray

    @classmethod
    def of(cls, exemplar: np.ndarray) -> PhraseParser:
        """Build a parser from a non-empty text given as code points."""
        alphabet, counts = np.unique(exemplar, return_counts=True)
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        symbol_ids = np.full(int(alphabet[-1]) + 2, UNKNOWN)
        symbol_ids[alphabet], symbol_ids[0] = FIRST_LETTER + rank, PADDING
        num_symbols = FIRST_LETTER + len(alphabet)
        width = min(num_symbols, FIRST_LETTER + MAX_DEDICATED_COLUMNS)

        transitions = build_suffix_automaton(symbol_ids[exemplar].tolist())
        restart_states = (
            transitions[transitions[0][symbol]]
            for symbol in range(FIRST_LETTER, num_symbols)
        )
        states = [{}, {}, *restart_states, *transitions[1:]]
        dense_table = np.tile(
            np.arange(width, dtype=np.min_scalar_type(len(states))), (len(states), 1)
        )
        # A sentinel key larger than all others keeps every binary search result in bounds.
        sparse_entries = [(len(states) * num_symbols, 0)]
        for state, outgoing in enumerate(states):
            for symbol, target in outgoing.items():
                if symbol < width:
                    dense_table[state, symbol] = num_symbols - 1 + target
                else:
                    sparse_entries.append(
                        (state * num_symbols + symbol, num_symbols - 1 + target)
                    )
        return cls(
            symbol_ids,
            num_symbols,
            dense_table,
            *np.array(sorted(sparse_entries), np.int64).T.copy(),
        )

    def count_phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded matrix of code points."""
        width = np.int64(self.moves.shape[1])
        state = np.full(blocks.shape[1], PADDING)
        phrase_counts = np.zeros(blocks.shape[1], np.int32)
        for code_points in blocks:
            symbol_ids = self.letters.take(code_points, mode="clip")
            prev_state = state
            state = self.moves.take(state * width + symbol_ids, mode="clip")
            if width < self.symbols:
                rare_idx = np.flatnonzero(symbol_ids >= width)
                state[rare_idx] = self._follow_rare(
                    prev_state[rare_idx], symbol_ids[rare_idx]
                )
            phrase_counts += (state < self.symbols) & (state != PADDING)
        return phrase_counts

    def _follow_rare(self, states: np.ndarray, symbol_ids: np.ndarray) -> np.ndarray:
        keys = states * np.int64(self.symbols) + symbol_ids
        idx = np.searchsorted(self.rare_keys, keys)
        return np.where(self.rare_keys[idx] == keys, self.rare_moves[idx], symbol_ids)


def build_suffix_automaton(symbol_ids: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions.

    The paths from state 0 spell exactly the substrings of the input (Blumer et al., 1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0
    for symbol in symbol_ids:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = transitions[state][symbol]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[last] = suffix_link[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol], state = clone, suffix_link[state]
    return transitions
