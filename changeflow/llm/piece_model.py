"""Parse a SentencePiece model file: a protobuf message containing the pieces, trainer spec and normaliser spec."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

# Piece types, model types and the field numbers read here, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_VARINT = 0
_FIXED_64 = 1
_DELIMITED = 2
_FIXED_32 = 5


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the model is its token id."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """Model data needed for encoding. If `merges` is set, scores rank BPE merges; otherwise they are log-probabilities."""

    pieces: list[Piece]
    merges: bool
    adds_prefix: bool
    squeezes_spaces: bool


def parse_model(content: bytes) -> PieceModel:
    """A BPE or unigram model with byte fallback. Models with character maps or user-defined pieces are refused."""
    pieces = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _iter_protobuf_fields(content):
        if field_number == _PIECE:
            piece = dict(_iter_protobuf_fields(value))
            (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            pieces.append(Piece(piece[_TEXT].decode(), score, piece.get(_KIND, NORMAL)))
        elif field_number in specs:
            specs[field_number].update(_iter_protobuf_fields(value))

    trainer = specs[_TRAINER]
    normalizer = specs[_NORMALIZER]
    requirements = {
        "be BPE or unigram": trainer.get(_MODEL_TYPE, _UNIGRAM) in (_UNIGRAM, _BPE),
        "have byte fallback": trainer.get(_BYTE_FALLBACK),
        "mark spaces before words": normalizer.get(_ESCAPE_SPACES, True)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "have no character map": not normalizer.get(_CHARACTER_MAP),
        "have no user-defined or unused pieces": {piece.kind for piece in pieces}
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    return PieceModel(
        pieces,
        merges=trainer.get(_MODEL_TYPE) == _BPE,
        adds_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
        squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, position = _read_varint(message, position)
            yield field_number, value
            continue
        if wire_type == _DELIMITED:
            size, position = _read_varint(message, position)
        elif wire_type in (_FIXED_32, _FIXED_64):
            size = 4 if wire_type == _FIXED_32 else 8
        else:
            raise ValueError("this is no SentencePiece model")
        yield field_number, message[position : position + size]
        position += size


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = 0
    for byte_index, byte in enumerate(message[position : position + 10]):
        value |= (byte & 0x7F) << 7 * byte_index
        if byte < 0x80:
            return value, position + byte_index + 1
    raise ValueError("this is no SentencePiece model")
