"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import struct
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

SPACE_MARKER = "▁"

# Field numbers and enum values of the model's protobuf messages.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_DUMMY_PREFIX, _TRIMS_SPACES = 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}

_UNKNOWN_SURFACE = " ⁇ ".encode()


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces`` maps each normal piece to its id and score. ``surfaces`` holds the decoded bytes of
    each id.
    """

    definition: bytes
    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    merges_pairs: bool
    dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a unigram or BPE model. Raise ``ValueError`` on user-defined or unused pieces."""
        definition = Path(path).read_bytes()
        model_fields = _parse_protobuf_fields(definition)
        model_type = _get_last_field_value(
            _parse_protobuf_fields(b"".join(model_fields[_TRAINER])),
            _MODEL_TYPE,
            _UNIGRAM,
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model.")
        pieces = {}
        surfaces = []
        byte_ids = {}
        unknown_id = 0
        for piece_id, piece_fields in enumerate(
            map(_parse_protobuf_fields, model_fields[_PIECES])
        ):
            text = piece_fields[_TEXT][0].decode()
            piece_type = _get_last_field_value(piece_fields, _KIND, _NORMAL)
            if piece_type == _NORMAL:
                pieces[text] = (
                    piece_id,
                    struct.unpack(
                        "<f", _get_last_field_value(piece_fields, _SCORE, bytes(4))
                    )[0],
                )
                surfaces.append(text.replace(SPACE_MARKER, " ").encode())
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_type == _UNKNOWN:
                unknown_id = piece_id
                surfaces.append(_UNKNOWN_SURFACE)
            elif piece_type == _CONTROL:
                surfaces.append(b"")
            else:
                raise ValueError(
                    f"The piece {text!r} of {path} is user-defined or unused."
                )
        normalizer_fields = _parse_protobuf_fields(b"".join(model_fields[_NORMALIZER]))
        flags = [
            bool(_get_last_field_value(normalizer_fields, field_number, True))
            for field_number in (_DUMMY_PREFIX, _TRIMS_SPACES)
        ]
        return cls(
            definition,
            pieces,
            surfaces,
            byte_ids,
            unknown_id,
            model_type == _BPE,
            *flags,
        )

    def added_spaces(self, ids: Iterable[int]) -> int:
        """Count the leading spaces to strip when decoding ``ids``, such as the dummy prefix."""
        num_spaces = 0
        for piece_id in ids if self.dummy_prefix or self.trims_spaces else ():
            surface = self.surfaces[piece_id]
            is_regular_piece = piece_id not in (
                self.unknown_id,
                self.byte_ids.get(ord(" ")),
            )
            has_space_marker = is_regular_piece and surface.startswith(b" ")
            num_spaces += has_space_marker
            if surface and not (
                has_space_marker and surface == b" " and self.trims_spaces
            ):
                break
        return num_spaces


def _get_last_field_value(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values (ints or bytes) keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            is_length_delimited = tag & 7 == _DELIMITED
            size, offset = (
                _read_varint(message, offset)
                if is_length_delimited
                else (_FIXED_BYTES[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1
