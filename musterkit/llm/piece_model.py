"""SentencePiece model wrapper that encodes text with source offsets and decodes token ids.

Normalisation, alignment and decoding are implemented here. The sentencepiece package is only used
to segment normalised text; for BPE models, results are cached per distinct word.
"""

import codecs
import re
from collections.abc import Iterator
from enum import IntEnum
from itertools import groupby

import numpy as np
from sentencepiece import SentencePieceProcessor

from musterkit.llm.piece_normaliser import SPACE_MARK, CharacterMap, Normaliser

# Protobuf field numbers in the model file.
PIECES, TRAINER, NORMALISER, DENORMALISER = 1, 2, 3, 5
PIECE_TEXT, PIECE_KIND = 1, 3
MODEL_TYPE, SPACE_AS_SUFFIX, UNKNOWN_SURFACE = 3, 24, 44
CHARACTER_MAP, ADDS_PREFIX, REMOVES_EXTRA_SPACES, ESCAPES_SPACES = 2, 3, 4, 5
BPE = 2

SPACE_MARK_TEXT = SPACE_MARK.decode()
WORD_PATTERN = re.compile(f"{SPACE_MARK_TEXT}*[^{SPACE_MARK_TEXT}]+|{SPACE_MARK_TEXT}+")

# The segment cache is cleared once the total length of its keys exceeds this many characters.
REMEMBERED_CHARS = 2**22


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def read_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message in order."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += length
            yield field_number, message[pos - length : pos]


def write_proto_fields(fields: dict[int, int | bytes]) -> bytes:
    """Serialise fields as protobuf. Appending the result to a message overrides those fields."""

    def to_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 0x80
            else bytes([value & 0x7F | 0x80]) + to_varint(value >> 7)
        )

    return b"".join(
        (
            to_varint(8 * field_number) + to_varint(value)
            if isinstance(value, int)
            else to_varint(8 * field_number + 2) + to_varint(len(value)) + value
        )
        for field_number, value in fields.items()
    )


class _SegmentCache(dict):
    """Lazily populated cache from normalised text to packed (piece id, byte length) pairs."""

    def __init__(self, model_proto: bytes, piece_lengths: list[int]):
        noop_spec = write_proto_fields(
            {CHARACTER_MAP: b"", ADDS_PREFIX: 0, REMOVES_EXTRA_SPACES: 0}
        )
        self._cutter = SentencePieceProcessor(
            model_proto=model_proto + write_proto_fields({NORMALISER: noop_spec})
        )
        self._unknown = self._cutter.unk_id()
        pairs = np.column_stack([np.arange(len(piece_lengths)), piece_lengths]).astype(
            np.int32
        )
        self._packed = pairs.view("V8").ravel().tolist()
        self._n_chars = 0

    def __missing__(self, text: str) -> bytes:
        ids = self._cutter.encode(text)
        packed = [self._packed[piece_id] for piece_id in ids]
        if self._unknown in ids:
            for i, surface in enumerate(self._cutter.encode_as_pieces(text)):
                if ids[i] == self._unknown:
                    packed[i] = np.int32(
                        [self._unknown, len(surface.encode())]
                    ).tobytes()
        if self._n_chars > REMEMBERED_CHARS:
            self.clear()
            self._n_chars = 0
        self._n_chars += len(text)
        return self.setdefault(text, b"".join(packed))


class PieceModel:
    """Tokeniser built from the contents of a SentencePiece ``.model`` file."""

    def __init__(self, model_proto: bytes):
        pieces = []
        specs = {TRAINER: {}, NORMALISER: {}, DENORMALISER: {}}
        for field_number, value in read_proto_fields(model_proto):
            if field_number == PIECES:
                fields = dict(read_proto_fields(value))
                pieces.append(
                    (fields[PIECE_TEXT], fields.get(PIECE_KIND, PieceType.NORMAL))
                )
            elif field_number in specs:
                specs[field_number].update(read_proto_fields(value))
        trainer_spec = specs[TRAINER]
        normaliser_spec = specs[NORMALISER]
        if trainer_spec.get(SPACE_AS_SUFFIX) or not normaliser_spec.get(
            ESCAPES_SPACES, 1
        ):
            raise ValueError(
                "only models that mark spaces at the start of a piece are supported"
            )
        if specs[DENORMALISER].get(CHARACTER_MAP):
            raise ValueError("models with denormalisation rules are not supported")

        self.normaliser = Normaliser(
            CharacterMap(normaliser_spec.get(CHARACTER_MAP, b"")),
            tuple(text for text, kind in pieces if kind == PieceType.USER_DEFINED),
            bool(normaliser_spec.get(ADDS_PREFIX, 1)),
            bool(normaliser_spec.get(REMOVES_EXTRA_SPACES, 1)),
        )
        piece_lengths = [
            1 if kind == PieceType.BYTE else len(text) for text, kind in pieces
        ]
        self._segments = _SegmentCache(model_proto, piece_lengths)
        # If no piece crosses a word boundary, no BPE merge does, so words can be encoded separately.
        self._cuts_by_word = trainer_spec.get(MODEL_TYPE) == BPE and all(
            WORD_PATTERN.fullmatch(text.decode())
            and not (kind == PieceType.USER_DEFINED and SPACE_MARK in text)
            for text, kind in pieces
        )
        unk_surface = trainer_spec.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        self._pieces = pieces
        self._surfaces = np.array(
            [_get_surface_form(*piece, unk_surface) for piece in pieces], object
        )
        codecs.register_error("replace_byte", lambda error: ("\ufffd", error.start + 1))

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text into n piece ids and the n + 1 source offsets of their boundaries."""
        normalised, source_offsets = self.normaliser.normalise(source)
        text = normalised.decode()
        segments = WORD_PATTERN.findall(text) if self._cuts_by_word else [text]
        pairs = np.frombuffer(
            b"".join(map(self._segments.__getitem__, segments)), np.int32
        )
        return pairs[::2], source_offsets[np.append(0, np.cumsum(pairs[1::2]))]

    def decode(self, ids: np.ndarray) -> str:
        """Decode piece ids to text, replacing each invalid UTF-8 byte piece with U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._pieces):
            raise ValueError(f"piece ids must be from 0 to {len(self._pieces) - 1}")
        surfaces = self._surfaces[ids].tolist()
        self._drop_leading_space(ids, surfaces)
        if b"" not in surfaces:
            return b"".join(surfaces).decode(errors="replace_byte")
        # A control piece has no text, but still ends a run of byte pieces.
        runs = (b"".join(run) for _, run in groupby(surfaces, bool))
        return "".join(run.decode(errors="replace_byte") for run in runs)

    def _drop_leading_space(self, ids: np.ndarray, surfaces: list[bytes]) -> None:
        normaliser = self.normaliser
        if not (normaliser.adds_prefix or normaliser.removes_extra_spaces):
            return
        for i, piece_id in enumerate(ids):
            has_space = self._pieces[piece_id][0].startswith(SPACE_MARK)
            surfaces[i] = surfaces[i][has_space:]
            if surfaces[i] or (has_space and not normaliser.removes_extra_spaces):
                return


def _get_surface_form(text: bytes, kind: int, unk_surface: bytes) -> bytes:
    if kind == PieceType.BYTE:
        return bytes([int(text[1:-1], 16)])
    return {PieceType.CONTROL: b"", PieceType.UNKNOWN: unk_surface}.get(
        kind, text.replace(SPACE_MARK, b" ")
    )
