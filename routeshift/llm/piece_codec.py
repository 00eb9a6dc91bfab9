"""SentencePiece encoding and decoding using the ``tokenizers`` library, with parity checks against ``sentencepiece``."""

import os
import re
from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from routeshift.llm.batches import (
    LARGE_SLICE_BYTES,
    TINY_SLICE_BYTES,
    Columns,
    batch_column,
    column,
    slice_batch,
    sanitize_text_column,
    select_with_results,
)
from routeshift.llm.piece_model import METASPACE, Algorithm, PieceKind, PieceModel
from routeshift.llm.piece_parity import ReferenceEncoder
from routeshift.llm.ragged import Ragged, split_into_lists
from routeshift.llm.word_cache import (
    CLAUSE_DELIMITERS,
    WordCache,
    clause_ends,
    split_rows_at,
    concat_parts,
    spaces_after_words,
)
from routeshift.llm.words import dictionary_encode_runs


def _cleaner(model: PieceModel) -> list[normalizers.Normalizer]:
    """Return the model's normalization steps that run before spaces are replaced with the metaspace character."""
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {METASPACE}]+\z"), "")
        )
    return steps


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Return all BPE merges (pairs of pieces that concatenate to another piece), highest merged score first.

    SentencePiece breaks ties, such as in runs of spaces, by choosing the leftmost pair. That pair has the
    longest left part, since a run is merged from the left.
    """
    splits = ((piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece)))
    pairs = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    return sorted(pairs, key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))


def _build_tokenizer_model(model: PieceModel) -> models.Model:
    (unk_id,) = model.ids(PieceKind.UNKNOWN)
    scores = model.scores()
    if model.algorithm == Algorithm.BPE:
        vocabulary = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        options = {
            "unk_token": model.pieces[unk_id].text,
            "fuse_unk": True,
            "byte_fallback": model.byte_fallback,
        }
        return models.BPE(vocabulary, _merges(scores), **options)
    # The minimum score also sets the penalty for unknown characters, so special pieces must not lower it.
    min_score = min(scores.values())
    scored_pieces = [
        (piece.text, scores.get(piece.text, min_score)) for piece in model.pieces
    ]
    return models.Unigram(scored_pieces, unk_id, model.byte_fallback)


def _build_special_token_splitter(model: PieceModel) -> pre_tokenizers.PreTokenizer:
    """Split literals such as ``<s>`` after the first character, so a unigram model cannot match them as special tokens."""
    special_tokens = (
        piece.text for piece in model.pieces if piece.kind != PieceKind.NORMAL
    )
    return pre_tokenizers.Split(
        Regex(f"(?={'|'.join(map(re.escape, special_tokens))})."),
        "merged_with_previous",
    )


def build_tokenizer(model: PieceModel, *, whole_texts: bool = True) -> Tokenizer:
    """Build a ``tokenizers`` pipeline from the model.

    Args:
        whole_texts: If false, the pipeline encodes and decodes pre-tokens from a :class:`PreTokenizer`, which are
            already normalized and include their leading space.
    """
    tokenizer = Tokenizer(_build_tokenizer_model(model))
    if model.algorithm == Algorithm.UNIGRAM:
        tokenizer.pre_tokenizer = _build_special_token_splitter(model)
    normalizer_steps = [normalizers.Replace(" ", METASPACE)]
    (unk_id,) = model.ids(PieceKind.UNKNOWN)
    decoder_steps = [
        decoders.Replace(model.pieces[unk_id].text, model.unknown_surface),
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Metaspace(METASPACE, prepend_scheme="never"),
    ]
    if whole_texts and model.add_dummy_prefix:
        normalizer_steps.append(normalizers.Prepend(METASPACE))
        decoder_steps.append(decoders.Strip(" ", left=1))
    tokenizer.normalizer = normalizers.Sequence(
        [*_cleaner(model), *normalizer_steps] if whole_texts else normalizer_steps
    )
    tokenizer.decoder = decoders.Sequence(decoder_steps)
    return tokenizer


class PreTokenizer:
    """Applies a model's normalization and splits texts at word boundaries, unless a piece spans such a boundary."""

    def __init__(self, model: PieceModel) -> None:
        self._cleaner = _cleaner(model)
        self._prefix = " " if model.add_dummy_prefix else ""
        pieces = model.scores()
        # Each rule is (split function, pattern before the split point, delimiters after it).
        split_rules = (spaces_after_words, f"[^{METASPACE}]", METASPACE), (
            clause_ends,
            "[a-z]",
            CLAUSE_DELIMITERS,
        )
        self._cutters = [
            split_fn
            for split_fn, preceding, delimiters in split_rules
            if pieces.keys() >= set(delimiters)
            and not any(map(re.compile(f"{preceding}[{delimiters}]").search, pieces))
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens, including leading spaces, and each text as indices into them."""
        texts = texts.cast(pa.string())
        for step in self._cleaner:
            texts = pa.array(map(step.normalize_str, texts.to_pylist()), pa.string())
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._prefix)
        data = Ragged.of_bytes(pc.binary_join_element_wise(prefixes, texts, ""))
        words, word_indices = split_rows_at(
            data,
            np.concatenate(
                [data.bounds, *(split_fn(data.values) for split_fn in self._cutters)]
            ),
        )
        return words.view(pa.string()), word_indices


class PieceCodec:
    """Encodes and decodes batches, passing each distinct word or piece to the underlying libraries only once.

    Args:
        threads: Size of the ``tokenizers`` thread pool in each Python worker. It is fixed on first use in a
            process, and the ``RAYON_NUM_THREADS`` environment variable takes precedence.
        strict: Check parity on whole texts instead of words.
    """

    def __init__(
        self, model: PieceModel, threads: int = 2, strict: bool = False
    ) -> None:
        self._strict = strict
        self._serialized = model.serialized
        self._threads = threads
        self._pre_tokenizer = PreTokenizer(model)
        self._encoded = WordCache()
        self._whole_original = ReferenceEncoder(model)

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel.parse(self._serialized)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self._threads))
        return build_tokenizer(self._model, whole_texts=False)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.without_normalization())

    @cached_property
    def _piece_texts(self) -> pa.Array:
        return pa.array(
            self._tokenizer.decode_batch(
                [[piece_id] for piece_id in range(len(self._model.pieces))]
            )
        )

    @cached_property
    def _opens_word(self) -> np.ndarray:
        return np.array(
            [piece.text.startswith(METASPACE) for piece in self._model.pieces]
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        return np.array([piece.kind for piece in self._model.pieces], np.uint8)

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's ids and whether they match ``sentencepiece``, per text if strict and otherwise per word."""
        words, word_indices = self._pre_tokenizer.split(texts)
        ids_by_word, mismatches = self._encoded.get(words, self._encode_words).flatten()
        ids = concat_parts(ids_by_word, word_indices)
        if self._strict:
            return ids, self.agrees_on_whole(texts, ids)
        return (
            ids,
            word_indices.translate(mismatches.to_numpy(zero_copy_only=False)).sums()
            == 0,
        )

    def agrees_on_whole(self, texts: pa.Array, ids: Ragged) -> np.ndarray:
        """Check whether ``sentencepiece`` produces the same ids when it normalizes and encodes each whole text."""
        return self._whole_original.agrees(texts, ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        results = []
        for (chunk,) in slice_batch([words], TINY_SLICE_BYTES):
            strings = chunk.to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            reference_ids = (
                ids if self._strict else self._original.encode(strings, num_threads=1)
            )
            mismatches = np.fromiter(map(list.__ne__, ids, reference_ids), bool)
            results.append(
                pa.StructArray.from_arrays(
                    [Ragged.of_lists(ids, np.int32).to_lists(), mismatches],
                    ["ids", "differs"],
                )
            )
        return pa.concat_arrays(results)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text. Control pieces are dropped, and out-of-range ids map to the unknown piece."""
        unk_id = np.argmax(self._kinds == PieceKind.UNKNOWN)
        values = ids.values.astype(np.int32)
        values[(ids.values < 0) | (ids.values >= len(self._kinds))] = unk_id
        control_positions = np.flatnonzero(self._kinds[values] == PieceKind.CONTROL)
        content_ids = Ragged(
            np.delete(values, control_positions),
            ids.bounds - np.searchsorted(control_positions, ids.bounds),
        )
        texts = pc.binary_join(
            split_into_lists(self._surfaces(content_ids), content_ids.bounds), ""
        )
        has_prefix = self._opens_word[
            np.append(content_ids.values, unk_id)[content_ids.bounds[:-1]]
        ]
        return pc.if_else(
            has_prefix & self._model.add_dummy_prefix,
            pc.binary_replace_slice(texts, 0, 1, ""),
            texts,
        )

    def _surfaces(self, ids: Ragged) -> pa.Array:
        """Return the text of each id. A run of byte pieces is decoded together, with the text assigned to its first id."""
        is_byte = self._kinds[ids.values] == PieceKind.BYTE
        runs, run_indices, run_starts, _ = dictionary_encode_runs(ids, is_byte)
        decoded_runs = [
            "",
            *self._tokenizer.decode_batch(
                Ragged.of_bytes(runs, np.int32).to_lists().to_pylist()
            ),
        ]
        text_indices = np.where(is_byte, len(self._piece_texts), ids.values)
        text_indices[run_starts] += run_indices.values + 1
        return pa.concat_arrays([self._piece_texts, pa.array(decoded_runs)]).take(
            text_indices
        )


def _encode(codec: PieceCodec, round_trip: bool, texts: pa.Array) -> Columns:
    ids, parity = codec.encode(texts)
    columns = {"ids": ids.to_lists(), "n_tokens": ids.lengths, "parity": parity}
    return (
        columns | {"round_trip": pc.equal(codec.decode(ids), texts)}
        if round_trip
        else columns
    )


def _decode(codec: PieceCodec, ids: pa.Array) -> Columns:
    values = ids.flatten().fill_null(-1).to_numpy()
    return {
        "text": codec.decode(Ragged.of_lengths(values, ids.value_lengths().to_numpy()))
    }


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    strict_parity: bool = True,
    threads: int = 2,
) -> DataFrame:
    """Encode each row's text without a shuffle, returning ``ids``, ``n_tokens`` and a ``parity`` flag.

    Parity means that ``sentencepiece`` produces the same ids when it normalizes and encodes the whole text.

    No control pieces are added, and literals such as ``<s>`` are plain text. Null and empty texts produce no ids. With
    a unigram model, parity can fail when two segmentations have the same score, since the libraries round differently.

    Args:
        round_trip: Also decode the ids and add a ``round_trip`` column indicating whether the result equals the input.
            It is false if normalization changes the text, the model lacks a character, or the text contains U+2581,
            which decodes to a space.
        strict_parity: If false, only compare each distinct normalized word. This is cheaper, but checks neither
            normalization nor word splitting.
    """
    schema = (
        "ids array<int>, n_tokens long, parity boolean"
        + ", round_trip boolean" * round_trip
    )
    encode = partial(_encode, PieceCodec(model, threads, strict_parity), round_trip)
    return select_with_results(
        docs,
        keep,
        batch_column(
            docs.sparkSession,
            encode,
            schema,
            sanitize_text_column(text),
            slice_bytes=LARGE_SLICE_BYTES,
        ),
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    *,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
    threads: int = 2,
) -> DataFrame:
    """Decode each row's array of ids into ``text``, without a shuffle.

    Null and empty arrays decode to an empty string. Null and out-of-range ids are treated as the unknown piece,
    and a run of byte pieces that is not valid UTF-8 decodes to one U+FFFD per byte.
    """
    ids_col = coalesce(column(ids).cast("array<long>"), array())
    decode = partial(_decode, PieceCodec(model, threads))
    return select_with_results(
        df,
        keep,
        batch_column(
            df.sparkSession,
            decode,
            "text string",
            ids_col,
            slice_bytes=LARGE_SLICE_BYTES,
        ),
    )
