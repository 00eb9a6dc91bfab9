"""Parse a SentencePiece ``.model`` file directly from the protobuf wire format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple, Self

# Represents a space inside pieces.
METASPACE = "▁"


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


# Field numbers of the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_WHITESPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
# Protobuf wire types, and the byte sizes of the fixed-width ones.
_VARINT, _DELIMITED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("Not a SentencePiece model: a number is cut off")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_WIRE_TYPE_SIZES.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError(
                    "Not a SentencePiece model: a field is cut off or of an unknown type"
                )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceKind(fields.get(_KIND, PieceKind.NORMAL))
    )


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, and its text normalization settings."""

    serialized: bytes
    algorithm: Algorithm
    pieces: tuple[Piece, ...]
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model from a local file. Executors receive it by broadcast."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a serialized model. Raise ``ValueError`` unless it is unigram or BPE with word-start markers."""
        fields = list(_iter_protobuf_fields(serialized))
        # Protobuf merges multiple occurrences of the same embedded message.
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        pieces = tuple(
            _piece(value) for field_number, value in fields if field_number == _PIECES
        )
        algorithm = Algorithm(trainer.get(_MODEL_TYPE, Algorithm.UNIGRAM))
        if not pieces or algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if trainer.get(_WHITESPACE_AS_SUFFIX) or not normalizer.get(
            _ESCAPE_WHITESPACES, True
        ):
            raise ValueError(
                "Only models that mark the beginnings of words are supported"
            )
        if any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        return cls(
            serialized,
            algorithm,
            pieces,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            add_dummy_prefix=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            remove_extra_whitespaces=bool(
                normalizer.get(_REMOVE_EXTRA_WHITESPACES, True)
            ),
        )

    def ids(self, kind: PieceKind) -> list[int]:
        return [
            piece_id for piece_id, piece in enumerate(self.pieces) if piece.kind == kind
        ]

    def scores(self) -> dict[str, float]:
        """Return the score of each normal piece, i.e. each piece that can match text."""
        return {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceKind.NORMAL
        }

    def without_normalization(self) -> bytes:
        """Return a serialized copy of the model for input that is already normalized and has its dummy prefix."""
        cleared = (
            (_CHARACTER_MAP, _DELIMITED),
            (_ADD_DUMMY_PREFIX, _VARINT),
            (_REMOVE_EXTRA_WHITESPACES, _VARINT),
        )
        override = b"".join(
            bytes([field_number * 8 + wire_type, 0])
            for field_number, wire_type in cleared
        )
        return (
            self.serialized
            + bytes([_NORMALIZER_SPEC * 8 + _DELIMITED, len(override)])
            + override
        )
