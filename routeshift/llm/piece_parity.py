"""Reference token ids from the ``sentencepiece`` library, for parity checks of the reimplemented encoder.

This module does not use the reimplemented normalizer, pre-tokenizer or merges, so it can detect bugs in any of them.
"""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from routeshift.llm.batches import TINY_SLICE_BYTES, slice_batch
from routeshift.llm.piece_model import METASPACE, Algorithm, PieceModel
from routeshift.llm.ragged import Ragged
from routeshift.llm.word_cache import WordCache, split_rows_at, concat_parts

_CROSS_WORD_PATTERN = re.compile(f"[^{METASPACE}]{METASPACE}")


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offset at which each run of metaspace markers starts."""
    first, second, third = METASPACE.encode()
    candidates = np.flatnonzero(data == first)
    markers = candidates[
        (data[candidates + 1] == second) & (data[candidates + 2] == third)
    ]
    return markers[np.diff(markers, prepend=-4) != 3]


def _encode_each(processor: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    batches = (
        batch.to_numpy(zero_copy_only=False).tolist()
        for (batch,) in slice_batch([texts], TINY_SLICE_BYTES)
    )
    encoded = (
        Ragged.of_lists(processor.encode(batch, num_threads=1), np.int32)
        for batch in batches
    )
    return pa.concat_arrays([ids.to_lists() for ids in encoded])


class ReferenceEncoder:
    """An encoder that matches ``SentencePieceProcessor.encode`` exactly and is much faster for BPE models.

    The library keeps all candidate merges for a text in one heap. Every merge produces a piece, so if no piece crosses
    a word boundary, words can be merged independently. In that case the library normalizes each full text and merges
    each distinct normalized word once. For any other model, texts are passed to the library unchanged.
    """

    def __init__(self, model: PieceModel) -> None:
        self._serialized = model.serialized
        self._unnormalized = model.without_normalization()
        self._merging = model.algorithm == Algorithm.BPE
        self._merged = WordCache(max_bytes=2**24)

    @cached_property
    def _whole(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._unnormalized)

    @cached_property
    def words_are_independent(self) -> bool:
        """Whether words can be encoded separately without changing the result.

        Unigram score rounding, splitting of unused pieces and fusing of unknown tokens all depend on the full text.
        """
        piece_ids = list(range(self._whole.get_piece_size()))
        pieces = self._whole.id_to_piece(piece_ids)
        crosses_words = any(self._whole.is_unused(piece_ids)) or any(
            map(_CROSS_WORD_PATTERN.search, pieces)
        )
        return self._merging and METASPACE in pieces and not crosses_words

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Texts must not be null."""
        if not self.words_are_independent:
            ids = _encode_each(self._whole, texts)
            return Ragged.of_lengths(
                ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
            )
        normalized = Ragged.of_bytes(
            pa.array(map(self._whole.normalize, texts.to_pylist()), pa.string())
        )
        words, parts = split_rows_at(normalized, _find_word_starts(normalized.values))
        return concat_parts(
            self._merged.get(words.view(pa.string()), self._merge), parts
        )

    def agrees(self, texts: pa.Array, ids: Ragged) -> np.ndarray:
        """Return a mask of the texts whose ``ids`` exactly match the reference encoding."""
        actual, expected = (
            np.split(rows.values, rows.bounds[1:])[:-1]
            for rows in (ids, self.encode(texts))
        )
        return np.fromiter(map(np.array_equal, actual, expected), bool)

    def _merge(self, words: pa.Array) -> pa.Array:
        return _encode_each(self._merger, words)
