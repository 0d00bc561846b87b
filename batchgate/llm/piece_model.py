"""Parse a SentencePiece BPE model file into lookup tables."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from batchgate.llm.arrays import KeyIndex

SPACE_MARK = "▁"
NO_PIECE = -1

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        shift, offset = shift + 7, offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


class PieceModel:
    """A BPE vocabulary with byte fallback and no normalization other than a dummy prefix space.

    Other model types are rejected. A *symbol* is a piece ID or, for an out-of-vocabulary character,
    the vocabulary size plus its code point. ``SPACE_MARK`` is stored as a plain space throughout.
    """

    def __init__(self, content: bytes) -> None:
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if types[piece_id] == _NORMAL
        }
        is_supported = (
            trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
            and trainer.get(_BYTE_FALLBACK)
            and not trainer.get(_SPACE_AS_SUFFIX)
            and not (normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP))
            and normalizer.get(_DUMMY_PREFIX, True)
            and normalizer.get(_ESCAPE_SPACES, True)
            and not normalizer.get(_SQUEEZE_SPACES, True)
            and set(types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
            and " " in vocab
            and not any(" " in text.lstrip(" ") for text in vocab)
        )
        if not is_supported:
            raise ValueError(
                "Only BPE models with byte fallback and without normalization are supported"
            )

        self.size = len(pieces)
        self.byte_ids = np.array(
            [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.is_control = np.array(types) == _CONTROL
        self.opens_word = np.array([text in vocab and text[0] == " " for text in texts])
        special_surfaces = {
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            _CONTROL: b"",
        }
        surfaces = [
            special_surfaces.get(piece_type, text.encode())
            for piece_type, text in zip(types, texts)
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())

        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        # Dense rank by descending score, with NO_PIECE ranked last.
        self.ranks = np.append(np.unique(-scores, return_inverse=True)[1], self.size)
        self._index_characters(vocab)
        self._index_pairs(vocab)

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a ``.model`` file from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        ids = self._character_ids.take(code_points, mode="clip")
        return np.where(ids == NO_PIECE, code_points + self.size, ids)

    def stands_alone(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that never occur in a multi-character piece."""
        return ~self._is_joinable.take(code_points, mode="clip")

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece ID for each symbol pair, or ``NO_PIECE`` if there is none."""
        return self._pair_ids[
            self._pair_index.find(left.astype(np.int64) << 32 | right)
        ]

    def _index_characters(self, vocab: dict[str, int]) -> None:
        sentinel_index = max(ord(max(text)) for text in vocab) + 1
        self._character_ids = np.full(sentinel_index + 1, NO_PIECE, np.int32)
        self._is_joinable = np.zeros(sentinel_index + 1, bool)
        for text, piece_id in vocab.items():
            if len(text) == 1:
                self._character_ids[ord(text)] = piece_id
        self._is_joinable[
            list({ord(char) for text in vocab if len(text) > 1 for char in text})
        ] = True

    def _index_pairs(self, vocab: dict[str, int]) -> None:
        """Index every symbol pair that concatenates to a piece, regardless of the merges used in training."""
        symbols = {
            char: self.size + ord(char) for text in vocab for char in text
        } | vocab
        self.pairs = {
            symbols[text[:split]] << 32 | symbols[text[split:]]: piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        }
        self._pair_index = KeyIndex(np.fromiter(self.pairs, np.int64))
        self._pair_ids = np.array([*self.pairs.values(), NO_PIECE], np.int32)
