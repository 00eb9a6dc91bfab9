"""Token counting under a unigram model, running Viterbi over a trie of pre-tokens to reuse work on shared prefixes."""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    TINY_SLICE_BYTES,
    Columns,
    batch_column,
    slice_batch,
    sanitize_text_column,
    select_with_results,
)
from routeshift.llm.piece_codec import PreTokenizer
from routeshift.llm.piece_model import METASPACE, Algorithm, PieceModel
from routeshift.llm.ragged import Ragged
from routeshift.llm.word_cache import WordCache

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Text without spaces produces long pre-tokens. Above this length they are split at positions no piece can span.
_LONG_PRE_TOKEN_LENGTH = 64
# Trie key that stores the index of the pre-token ending at a node.
_TERMINAL = ""


def unigram_scores(model: PieceModel) -> dict[str, float]:
    """Return the log probability of each piece.

    A BPE model has only ranks, so its probabilities are derived from those ranks using Zipf's law.
    """
    scores = model.scores()
    if model.algorithm == Algorithm.UNIGRAM:
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


class UnigramCounter:
    """Counts the pieces in the most likely segmentation of a text without materializing them."""

    def __init__(self, model: PieceModel) -> None:
        self._scores: Mapping[str, float] = unigram_scores(model)
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._pre_tokenizer = PreTokenizer(model)
        self._counts = WordCache()

    @cached_property
    def _endings(self) -> dict[str, list[tuple[int, float]]]:
        """Map each piece prefix to its suffixes that are pieces, as ``(-length, score)`` pairs, longest first."""
        prefixes = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        return {
            prefix: [
                (offset, self._scores[prefix[offset:]])
                for offset in range(-len(prefix), 0)
                if prefix[offset:] in self._scores
            ]
            for prefix in prefixes
        }

    @cached_property
    def _bigrams(self) -> set[str]:
        return {
            first + second
            for piece in self._scores
            for first, second in pairwise(piece)
        }

    def count(self, texts: pa.Array) -> Columns:
        distinct_pre_tokens, pre_token_indices = self._pre_tokenizer.split(texts)
        counts = self._counts.get(distinct_pre_tokens, self.count_pre_tokens).to_numpy()
        return {
            "n_tokens": pre_token_indices.translate(counts).sums(),
            "n_pre_tokens": pre_token_indices.lengths,
        }

    def count_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token count of each pre-token.

        Building one trie per sorted batch bounds the trie size while keeping most shared prefixes together.
        """
        escaped = pc.replace_substring(pre_tokens, " ", METASPACE).to_numpy(
            zero_copy_only=False
        )
        parts = pa.array(map(self._parts, escaped), pa.list_(pa.string()))
        encoded = parts.values.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        counts = np.zeros(len(encoded.dictionary), np.int32)
        counts[order] = [
            count
            for (batch,) in slice_batch(
                [encoded.dictionary.take(order)], TINY_SLICE_BYTES
            )
            for count in self._terminal_counts(
                _build_trie(batch.to_numpy(zero_copy_only=False)), len(batch)
            )
        ]
        return pa.array(
            Ragged(counts[encoded.indices.to_numpy()], parts.offsets.to_numpy()).sums(),
            pa.int32(),
        )

    def _parts(self, word: str) -> list[str]:
        if len(word) <= _LONG_PRE_TOKEN_LENGTH:
            return [word]
        vocabulary, bigrams = self._scores, self._bigrams
        split_points = [
            i
            for i in range(1, len(word))
            if word[i] in vocabulary and word[i - 1 : i + 1] not in bigrams
        ]
        return [
            word[start:end] for start, end in pairwise([0, *split_points, len(word)])
        ]

    def _terminal_counts(self, root: dict, n_words: int) -> list[int]:
        """Count each word's tokens by traversing the trie depth-first, with one Viterbi step per node.

        ``path`` holds one state per ancestor: the best score of its prefix, the token count of that segmentation,
        whether the last token is unknown, and the longest suffix that is also a prefix of some piece.
        """
        counts = [0] * n_words
        suffix_pieces = self._endings
        scores = self._scores
        path, stack = [(0.0, 0, False, "")], [(root, 1)]
        while stack:
            node, depth = stack.pop()
            del path[depth:]
            while node:
                character, child = node.popitem()
                score, count, last_is_unknown, suffix = path[-1]
                if character == _TERMINAL:
                    counts[child] = count
                    continue
                if node:
                    stack.append((node, len(path)))
                suffix += character
                while suffix not in suffix_pieces:
                    suffix = suffix[1:]
                best_score, predecessor = -math.inf, None
                for offset, piece_score in suffix_pieces[suffix]:
                    if (candidate_score := path[offset][0] + piece_score) > best_score:
                        best_score = candidate_score
                        predecessor = path[offset]
                if character in scores or score + self._unknown_score <= best_score:
                    path.append((best_score, predecessor[1] + 1, False, suffix))
                else:
                    increment = (
                        len(character.encode())
                        if self._byte_fallback
                        else not last_is_unknown
                    )
                    path.append(
                        (score + self._unknown_score, count + increment, True, suffix)
                    )
                node = child
        return counts


def _build_trie(words: Sequence[str]) -> dict:
    root: dict = {}
    for word_index, word in enumerate(words):
        node = root
        for character in word:
            node = node.get(character) or node.setdefault(character, {})
        node[_TERMINAL] = word_index
    return root


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``n_tokens`` and ``n_pre_tokens`` for each row without a shuffle; both are 0 for null and empty texts.

    For a unigram model, ``n_tokens`` is the encoded length excluding control pieces. For a BPE model it is the
    length under :func:`unigram_scores`, which only approximates the BPE-encoded length. An out-of-vocabulary
    character counts as one token per byte; without byte fallback, each run of such characters counts as one token.
    """
    counter = UnigramCounter(model)
    schema = "n_tokens long, n_pre_tokens long"
    return select_with_results(
        docs,
        keep,
        batch_column(
            docs.sparkSession,
            counter.count,
            schema,
            sanitize_text_column(text),
            slice_bytes=LARGE_SLICE_BYTES,
        ),
    )
