"""Cache expensive per-word computations and split texts at boundaries that do not affect tokenization."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routeshift.llm.ragged import Ragged
from routeshift.llm.words import hash_strings

# Splitting these off gives a word the same cache key in the middle and at the end of a clause.
CLAUSE_DELIMITERS = ".,"


class WordIndex:
    """Word lookup by binary search over sorted hashes, so lookup cost is logarithmic in the vocabulary size."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words[:0]
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self.extend(words, hash_strings(words))

    def extend(self, words: pa.Array, hashes: np.ndarray) -> None:
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, slots, hashes[order])
        self._places = np.insert(self._places, slots, order + len(self.words))
        self.words = pa.concat_arrays([self.words, words])

    def truncate(self, size: int) -> None:
        mask = self._places < size
        self.words, self._hashes, self._places = (
            self.words[:size],
            self._hashes[mask],
            self._places[mask],
        )

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each word, or -1 if absent. Hash collisions are resolved by string comparison."""
        indices = np.full(len(words), -1)
        pending = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[pending])
        while len(pending) and len(self.words):
            hash_matches = (slots < len(self.words)) & (
                self._hashes.take(slots, mode="clip") == hashes[pending]
            )
            pending = pending[hash_matches]
            slots = slots[hash_matches]
            equal = pc.equal(
                self.words.take(self._places[slots]), words.take(pending)
            ).to_numpy(zero_copy_only=False)
            indices[pending[equal]] = self._places[slots[equal]]
            pending = pending[~equal]
            slots = slots[~equal] + 1
        return indices


class WordCache:
    """Size-bounded cache of per-word results, backed by Arrow arrays.

    When full, it evicts the most recently added words, because words seen early tend to be the most frequent.
    """

    def __init__(self, max_bytes: int = 2**25) -> None:
        self._max_bytes = max_bytes
        self._index: WordIndex | None = None
        self._results: pa.Array | None = None

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return ``compute(words)`` for distinct words, passing only the cache misses to ``compute``."""
        if self._index is None:
            self._index, self._results = WordIndex(words[:0]), compute(words[:0])
        hashes = hash_strings(words)
        indices = self._index.find(words, hashes)
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._results) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, compute(words.take(misses))])
        self._index.extend(words.take(misses), hashes[misses])
        results = self._results.take(indices)
        while self._index.words.nbytes + self._results.nbytes > self._max_bytes and len(
            self._results
        ):
            self._results = self._results[: len(self._results) * 7 // 8]
            self._index.truncate(len(self._results))
        return results


def split_rows_at(rows: Ragged, split_offsets: np.ndarray) -> tuple[pa.Array, Ragged]:
    """Split rows before the given offsets. Return the distinct parts as bytes, and each row as indices into them."""
    is_boundary = np.zeros(len(rows.values) + 1, bool)
    is_boundary[split_offsets] = is_boundary[rows.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(rows.values, boundaries).to_binary().dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, rows.bounds)
    )


def spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces whose preceding character is definitely not whitespace or U+2581.

    U+2581 and all non-ASCII whitespace characters have the lead byte C2, E1, E2 or E3.
    """
    spaces = np.flatnonzero(data == ord(" "))
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    has_safe_lead_byte = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    return spaces[(last > ord(" ")) & ((last < 0x80) | has_safe_lead_byte)]


def clause_ends(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of ``CLAUSE_DELIMITERS`` that follow a lowercase ASCII letter."""
    offsets = np.flatnonzero(
        np.logical_or.reduce(
            [data == ord(delimiter) for delimiter in CLAUSE_DELIMITERS]
        )
    )
    return offsets[(data[offsets - 1] >= ord("a")) & (data[offsets - 1] <= ord("z"))]


def concat_parts(results: pa.ListArray, parts: Ragged) -> Ragged:
    """Concatenate the result lists of each row's parts."""
    part_results = results.take(parts.values)
    return Ragged(
        part_results.values.to_numpy(),
        part_results.offsets.to_numpy()[parts.bounds].astype(np.int64),
    )
