"""Batched byte-level BPE using the merge ranks from a ``.tiktoken`` file."""

import base64
import heapq
import sys
from collections.abc import Mapping
from functools import cache, cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from routeshift.llm.batches import SMALL_SLICE_BYTES, slice_batch
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.llm.word_cache import WordCache, concat_parts

# The standard pre-tokenization pattern for 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vectorized merging takes one pass per merge, so it is only worthwhile for pieces of up to this many bytes.
_SHORT_PIECE_LENGTH = 96
_NO_MERGE = 2**31 - 1
_UNASSIGNED_CODE_POINT = 0xFFFF


@cache
def _find_newer_unicode_chars() -> str:
    """Return the letters, marks and digits known to ``regex`` but added to Unicode after ``tiktoken`` was built."""
    known_chars = "".join(
        regex.findall(
            r"[\p{L}\p{M}\p{N}]+", "".join(map(chr, range(sys.maxunicode + 1)))
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(unassigned_encoding.encode_ordinary(known_chars)).decode()


class PatternSplitter:
    """Splits texts into pre-tokens with a regex, using the same character classes as ``tiktoken``.

    The pattern must match every character and contain no capturing groups or look-behinds. Truncating a text may
    change at most its last two matches. The patterns of all common vocabularies meet these requirements.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._pattern = regex.compile(pattern)
        if self._pattern.groups or regex.search(r"\(\?<[=!]", pattern):
            raise ValueError(
                "A split pattern can have neither capturing groups nor look-behinds"
            )
        self._newer = _find_newer_unicode_chars() + chr(_UNASSIGNED_CODE_POINT)

    def split(self, texts: pa.Array) -> pa.ListArray:
        parts = []
        for (batch,) in slice_batch([texts], SMALL_SLICE_BYTES):
            masked = pc.replace_substring_regex(
                batch, f"[{self._newer}]", chr(_UNASSIGNED_CODE_POINT)
            )
            parts.append(
                pa.array(
                    map(self._matches, batch.to_pylist(), masked.to_pylist()),
                    pa.list_(pa.string()),
                )
            )
        pieces = pa.concat_arrays(parts)
        if len(Ragged.of_bytes(pieces.flatten()).values) != len(
            Ragged.of_bytes(texts).values
        ):
            raise ValueError(
                "The split pattern skips characters, which could never be decoded again"
            )
        return pieces

    def _matches(self, text: str, masked: str) -> list[str]:
        if masked == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a two-row array: the sorted, packed id pairs that merge into a token, and the ranks of those tokens."""
    pairs = [
        (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    return np.array(sorted([*pairs, (2**63 - 1, _NO_MERGE)])).T.copy()


class BytePairCodec:
    """Byte-level BPE encoder and decoder. Each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary needs every single byte, and a rank of its own for each token"
            )
        self.splitter = PatternSplitter(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # Unused ranks map to null, and a trailing null is the sentinel for all out-of-range ids.
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = _build_merge_table(ranks)
        self._cache = WordCache()

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a local file with one base64 token and its rank per line. Executors receive them by broadcast."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            token: rank for rank, token in enumerate(self._tokens.to_pylist()) if token
        }

    def encode(self, pieces: pa.ListArray) -> Ragged:
        """Encode each list of pre-tokens as token ids. Each distinct pre-token is merged once and cached."""
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        piece_indices = Ragged.of_lengths(
            dict_encoded.indices.to_numpy(), pieces.value_lengths().to_numpy()
        )
        return concat_parts(
            self._cache.get(dict_encoded.dictionary, self._encode_distinct),
            piece_indices,
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Return each row's concatenated token bytes, or null if the row has an out-of-vocabulary id."""
        unknown_index = len(self._tokens) - 1
        indices = np.where(
            (ids.values < 0) | (ids.values > unknown_index), unknown_index, ids.values
        )
        return pc.binary_join(
            split_into_lists(self._tokens.take(indices), ids.bounds), pa.scalar(b"")
        )

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        """Encode distinct pieces. A piece in the vocabulary becomes one token, even if merges would not produce it."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _SHORT_PIECE_LENGTH
        groups = [
            np.flatnonzero(mask)
            for mask in (
                vocab_ids >= 0,
                (vocab_ids < 0) & ~is_long,
                (vocab_ids < 0) & is_long,
            )
        ]
        results = (
            Ragged(vocab_ids[groups[0]], np.arange(len(groups[0]) + 1)),
            self._merge_together(Ragged.of_bytes(pieces.take(groups[1]))),
            Ragged.of_lists(
                [
                    self._merge_alone(piece)
                    for piece in pieces.take(groups[2]).to_pylist()
                ],
                np.int32,
            ),
        )
        return pa.concat_arrays([ids.to_lists() for ids in results]).take(
            np.argsort(np.concatenate(groups))
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._merges
        keys = left << 32 | right
        indices = np.searchsorted(pairs, keys)
        return np.where(pairs[indices] == keys, ranks[indices], _NO_MERGE)

    def _merge_together(self, pieces: Ragged) -> Ragged:
        """Apply vectorized BPE merges. Each pass merges the leftmost lowest-rank pair of every unfinished piece."""
        ids = self._byte_ids[pieces.values]
        lengths = pieces.lengths
        # ``active`` indexes the tokens of unfinished pieces; ``ranks`` holds the rank of merging each with the next.
        active = np.arange(len(ids))
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        while len(active):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), ends - lengths
            )
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 2**32 - 1
            ids[active[positions]], ids[active[positions + 1]] = (
                best[can_merge] >> 32,
                -1,
            )
            ranks[positions - 1] = self._pair_ranks(
                ids[active[positions - 1]], ids[active[positions]]
            )
            ranks[positions] = self._pair_ranks(
                ids[active[positions]], ids[active.take(positions + 2, mode="clip")]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1
        remaining = np.flatnonzero(ids >= 0)
        return Ragged(
            ids[remaining].astype(np.int32), np.searchsorted(remaining, pieces.bounds)
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Apply the same merges to one piece with a heap, in O(n log n). Tokens form a linked list of start offsets."""
        size = len(piece)
        next_start = [*range(1, size + 1), size + 1]
        prev_start = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := next_start[next_start[start]]) <= size
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if middle < size and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = (
                    end,
                    size + 1,
                    start,
                )
                push_candidate(start)
                push_candidate(prev_start[start])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(next_start)
            if end <= size
        ]
