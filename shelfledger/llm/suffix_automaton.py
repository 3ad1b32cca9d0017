"""Greedy longest-match parsing of texts against a reference text.

The suffix automaton of the reference accepts exactly its substrings, and has fewer than two states per byte.
See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
"""

from dataclasses import dataclass

import numpy as np

# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build the byte-to-next-state mapping for each automaton state. State 0 represents the empty string."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for byte in reference:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class PhraseCounter:
    """A suffix automaton stored as a transition table in which a mismatch immediately starts the next phrase.

    The table has one column per distinct reference byte, one for unknown bytes and one for padding. The leading
    rows, one per column, are the phrase-start states for those bytes, so the phrase count is the number of
    visits to those rows. The remaining rows are the automaton's own states.
    """

    columns: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "PhraseCounter":
        alphabet = sorted(set(reference))
        transitions = _build_transitions(reference)
        unknown_col, padding_col, n_cols = range(len(alphabet), len(alphabet) + 3)
        byte_to_col = np.full(256, unknown_col, np.uint8)
        byte_to_col[alphabet], byte_to_col[PADDING] = range(len(alphabet)), padding_col

        n_rows = n_cols + len(transitions)
        table = np.tile(
            np.arange(n_cols, dtype=np.min_scalar_type(n_rows)), (n_rows, 1)
        )
        table[:, padding_col] = n_cols
        edges = [
            (state, byte, target)
            for state, targets in enumerate(transitions)
            for byte, target in targets.items()
        ]
        states, input_bytes, targets = np.array(edges, np.intp).reshape(-1, 3).T
        table[n_cols + states, byte_to_col[input_bytes]] = n_cols + targets
        table[:unknown_col] = table[table[n_cols, :unknown_col]]
        return cls(byte_to_col, table)

    def count(self, windows: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. Parsing is vectorized across columns.

        Each phrase is either the longest match at its position or a single byte missing from the reference.
        """
        n_cols = self.table.shape[1]
        flat_table = self.table.ravel()
        visited_states = np.empty(windows.shape, self.table.dtype)
        # Start in the unknown-byte state, from which any byte begins a new phrase.
        states = np.full(windows.shape[1], n_cols - 2)
        flat_indices = np.empty(windows.shape[1], np.intp)
        encoded_windows = np.frombuffer(
            windows.tobytes().translate(self.columns.tobytes()), np.uint8
        )
        for col_indices, next_states in zip(
            encoded_windows.reshape(windows.shape), visited_states
        ):
            np.multiply(states, n_cols, out=flat_indices, dtype=np.intp)
            flat_indices += col_indices
            states = flat_table.take(flat_indices, out=next_states, mode="clip")
        return (visited_states < n_cols).sum(axis=0, dtype=np.int32)
