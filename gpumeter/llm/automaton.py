"""Build a suffix automaton from a sample text and greedily parse batches of texts against it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pads the texts in a batch to equal length. This byte never occurs in valid UTF-8.
PADDING = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a sample text, with at most three transitions per byte.

    Transition ``n`` goes from state ``sources[n]`` to ``targets[n]`` on byte ``labels[n]``.
    """

    sample_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, depth, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], link: int, state_depth: int) -> int:
            transitions.append(outgoing)
            suffix_link.append(link)
            depth.append(state_depth)
            return len(transitions) - 1

        for byte in sample:
            state, last = last, add_state({}, 0, depth[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = transitions[state][byte]
            if depth[next_state] == depth[state] + 1:
                suffix_link[last] = next_state
                continue
            clone = add_state(
                dict(transitions[next_state]), suffix_link[next_state], depth[state] + 1
            )
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]

        sources = np.repeat(
            np.arange(len(transitions), dtype=np.int32), list(map(len, transitions))
        )
        labels = np.array(
            [byte for outgoing in transitions for byte in outgoing], np.uint8
        )
        targets = np.array(
            [state for outgoing in transitions for state in outgoing.values()], np.int32
        )
        return cls(len(sample), sources, labels, targets)

    def count_phrases(self, batch: np.ndarray) -> np.ndarray:
        """Greedily parse each text into longest matches with the sample and count the phrases.

        A byte that does not occur in the sample counts as its own phrase.

        Args:
            batch: Byte matrix with one text per column, padded with :data:`PADDING`. Parsing is
                vectorized across columns, with one table lookup per byte.
        """
        byte_to_symbol, transition_table, no_match_offset = self._moves()
        state_offsets = np.full(batch.shape[1], no_match_offset, np.int32)
        phrase_counts = np.zeros(batch.shape[1], np.int32)
        for row in batch:
            entries = transition_table.take(state_offsets + byte_to_symbol.take(row))
            phrase_counts += entries & 1
            state_offsets = entries >> 1
        return phrase_counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a flattened transition table indexed by state and symbol.

        Each entry is the next state's row offset shifted left by one, with the low bit set if the
        byte starts a new phrase. The last row is the no-match state, used before the first byte
        and after an unknown byte.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels, minlength=256))
        unknown_symbol = len(alphabet)
        padding_symbol = len(alphabet) + 1
        num_symbols = len(alphabet) + 2
        byte_to_symbol = np.full(256, unknown_symbol, np.int32)
        byte_to_symbol[alphabet] = np.arange(len(alphabet))
        byte_to_symbol[PADDING] = padding_symbol
        symbols = byte_to_symbol[self.labels]
        num_states = self.targets.max(initial=0) + 2

        restart_row = np.full(
            num_symbols, 2 * (num_states - 1) * num_symbols + 1, np.int32
        )
        from_root = self.sources == 0
        restart_row[symbols[from_root]] = 2 * num_symbols * self.targets[from_root] + 1
        transition_table = np.tile(restart_row, (num_states, 1))
        transition_table[self.sources, symbols] = 2 * num_symbols * self.targets
        transition_table[:, padding_symbol] = 2 * num_symbols * np.arange(num_states)
        return byte_to_symbol, transition_table.ravel(), (num_states - 1) * num_symbols
