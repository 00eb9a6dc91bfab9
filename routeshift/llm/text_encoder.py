"""Batch encoding of texts to token ids, using any tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from routeshift.llm.batches import TINY_SLICE_BYTES, slice_batch
from routeshift.llm.ragged import Ragged
from routeshift.llm.word_cache import (
    CLAUSE_DELIMITERS,
    WordCache,
    clause_ends,
    split_rows_at,
    concat_parts,
    spaces_after_words,
)

# The library has a high per-text overhead, so distinct words are concatenated into texts of this many words.
_WORDS_PER_TEXT = 32
# A space followed by Latin or Cyrillic letters, which the byte-level pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏА-я]+$"


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, in which no token crosses a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and all(
            _decode_token(left)[-1].isspace()
            for left, right in model["merges"]
            if _decode_token(right[0]) == " "
        )
        and not any(
            set(token["content"]) & {" ", *CLAUSE_DELIMITERS}
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


@cache
def _decode_token(token: str) -> str:
    return decoders.ByteLevel().decode([token])


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The tokenizer file is read locally and broadcast to executors. With byte-level BPE each distinct word is
    encoded once; other tokenizers encode whole texts.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._word_by_word = _encodes_word_by_word(json.loads(self._definition))
        self.largest_id = max(tokenizer.get_vocab().values())
        self._cache = WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread, since Spark already runs one worker per core.
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """The same model without the pre-tokenizer regex, which is expensive and has no effect on plain words."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        byte_lengths = np.zeros(self.largest_id + 1, np.int64)
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._word_by_word:
            return self._encode_whole(self._tokenizer, texts)
        data = Ragged.of_bytes(texts)
        distinct_words, word_indices = split_rows_at(
            data,
            np.concatenate([spaces_after_words(data.values), clause_ends(data.values)]),
        )
        return concat_parts(
            self._cache.get(distinct_words, self._encode_words), word_indices
        )

    def _encode_whole(self, tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
        values, lengths = [], []
        for (batch,) in slice_batch([texts], TINY_SLICE_BYTES):
            encodings = tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = Ragged.of_lists(
                [encoding.ids for encoding in encodings],
                np.min_scalar_type(self.largest_id),
            )
            values.append(ids.values)
            lengths.append(ids.lengths)
        return Ragged.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        non_plain_ids = self._encode_joined(self._tokenizer, words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [
                non_plain_ids,
                self._encode_joined(self._plain_tokenizer, words.filter(is_plain)),
            ]
        )
        return all_ids.take(
            np.where(
                is_plain, len(non_plain_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_joined(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Concatenate words at safe token boundaries, encode them, and map the ids back to words by byte offset."""
        data = Ragged.of_bytes(words)
        joinable = np.isin(data.bounds, spaces_after_words(data.values), kind="table")
        joinable[::_WORDS_PER_TEXT] = False
        joined = (
            Ragged(data.values, data.bounds[~joinable]).to_binary().view(pa.string())
        )
        ids = self._encode_whole(tokenizer, joined).values
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), data.bounds, side="right"
            ),
        ).to_lists()
