"""Approximate dictionary lookup: Levenshtein automata intersected with the trie of a lexicon."""

from collections.abc import Sequence

import numpy as np

from routeshift.llm.ragged import Ragged, find_run_starts

MAX_EDITS = 2
# Minimum term lengths for one and two edits. Nearly all fuzzy matches of shorter terms are different words.
EDIT_LENGTHS = (4, 9)
# An automaton uses one bit of a 64-bit integer for each prefix of its word.
MAX_TERM_LENGTH = 63 - MAX_EDITS

# Lookups are batched so that the search frontier never exceeds this many (word, trie node) pairs.
_MAX_FRONTIER_SIZE = 2**20


def allowed_edits(term: str, edit_lengths: Sequence[int] = EDIT_LENGTHS) -> int:
    """Return the term's edit limit: one per length threshold met, or zero if it is too long for an automaton."""
    return sum(
        min_length <= len(term) <= MAX_TERM_LENGTH for min_length in edit_lengths
    )


class FuzzyLexicon:
    """Trie of distinct non-empty terms, with nodes numbered in breadth-first order.

    Terms longer than ``MAX_TERM_LENGTH`` require an exact match.
    """

    def __init__(
        self, terms: Sequence[str], edit_lengths: Sequence[int] = EDIT_LENGTHS
    ) -> None:
        if not all(terms) or len(edit_lengths) > MAX_EDITS:
            raise ValueError(
                f"A term must have some characters, and can allow {MAX_EDITS} edits at most"
            )
        self._edits = np.array(
            [allowed_edits(term, edit_lengths) for term in terms], int
        )
        self._overlong = {
            term: term_id
            for term_id, term in enumerate(terms)
            if len(term) > MAX_TERM_LENGTH
        }
        term_ids = [
            term_id for term_id, term in enumerate(terms) if term not in self._overlong
        ]
        terms, edit_limits = [terms[term_id] for term_id in term_ids], self._edits[
            term_ids
        ]
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        parents = [nodes[prefix[:-1]] for prefix in nodes if prefix]
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(nodes) + 1))
        self._alphabet, self._letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in nodes], return_inverse=True
        )
        self._term = np.full(len(nodes), -1)
        self._term[[nodes[term] for term in terms]] = term_ids
        # Maximum edit limit of any term in each node's subtree.
        self._slack = np.zeros(len(nodes), int)
        for term, edits in zip(terms, edit_limits):
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._slack[path] = np.maximum(self._slack[path], edits)
        self._lengths = sorted(
            {
                len(term) + delta
                for term, edits in zip(terms, edit_limits)
                for delta in range(-edits, edits + 1)
            }
        )

    def nearest(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index and edit distance for each word, given as code points.

        Terms only match within their edit limit; both values are -1 if none matches. Ties are broken by lexicon order.
        """
        nearest_ids = np.full(len(words), -1)
        distances = np.full(len(words), -1)
        lengths = words.lengths
        candidates = np.flatnonzero(np.isin(lengths, self._lengths))
        batch_size = _MAX_FRONTIER_SIZE // (len(self._edits) + len(self._alphabet)) + 1
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            word_ids, edits, term_ids = self._intersect(
                Ragged.of_ranges(words.bounds[batch], lengths[batch]).translate(
                    words.values
                )
            )
            order = np.lexsort((term_ids, edits, word_ids))
            best = order[find_run_starts(word_ids[order])]
            nearest_ids[batch[word_ids[best]]], distances[batch[word_ids[best]]] = (
                term_ids[best],
                edits[best],
            )
        for i in np.flatnonzero(np.isin(lengths, list(map(len, self._overlong)))):
            word = "".join(
                map(chr, words.values[words.bounds[i] : words.bounds[i + 1]])
            )
            if word in self._overlong:
                nearest_ids[i], distances[i] = self._overlong[word], 0
        return nearest_ids, distances

    def _letter_masks(self, words: Ragged) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with a bit set for each word prefix ending in that letter."""
        letter_ids = np.searchsorted(self._alphabet[:-1], words.values)
        prefix_lengths = Ragged.of_ranges(
            np.ones(len(words), int), words.lengths
        ).values.astype(np.uint64)
        bits = (self._alphabet[letter_ids] == words.values).astype(
            np.uint64
        ) << prefix_lengths
        masks = np.zeros(len(words) * len(self._alphabet), np.uint64)
        np.add.at(masks, words.owners * len(self._alphabet) + letter_ids, bits)
        return masks

    def _intersect(self, words: Ragged) -> np.ndarray:
        """Return all matches as a three-row array of word indices, edit distances and term indices.

        Each word has a Levenshtein automaton in the bit-parallel form of Wu and Manber (1992): bit ``i`` of
        ``states[e]`` is set if the current trie path is within ``e`` edits of the word's first ``i`` letters. All
        automata traverse the trie in lockstep and prune a branch as soon as none of its terms can match.
        """
        masks = self._letter_masks(words)
        accept_bit = np.uint64(1) << words.lengths.astype(np.uint64)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), int)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        matches = []
        while len(word_ids):
            children = Ragged.of_ranges(
                self._first_child[nodes], np.diff(self._first_child)[nodes]
            )
            parent_idx, nodes = children.owners, children.values
            word_ids, prev_states = word_ids[parent_idx], [
                state[parent_idx] for state in states
            ]
            mask = masks[word_ids * len(self._alphabet) + self._letter[nodes]]
            states = [prev_states[0] << 1 & mask]
            for lower_state, prev_state in zip(prev_states, prev_states[1:]):
                # Transition on a matching letter or on one more edit: an insertion, substitution or deletion.
                states.append(
                    prev_state << 1 & mask
                    | lower_state
                    | (lower_state | states[-1]) << 1
                )
            terminal = np.flatnonzero(self._term[nodes] >= 0)
            term_ids = self._term[nodes[terminal]]
            distances = sum(
                state[terminal] & accept_bit[word_ids[terminal]] == 0
                for state in states
            )
            matches.append(
                np.array([word_ids[terminal], distances, term_ids])[
                    :, distances <= self._edits[term_ids]
                ]
            )
            active = np.flatnonzero(
                np.choose(self._slack[nodes], states) & (accept_bit[word_ids] << 1) - 1
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
        return np.concatenate(matches, axis=1)
