"""Byte-level BPE tokenisation from a rank file, backed by SentencePiece.

SentencePiece merges the adjacent pair with the highest score; byte-level BPE merges the pair with the
lowest rank. A model that maps each byte to one character, scores each piece by its negated rank and disables
normalisation therefore produces the same tokens. The model is built directly from the ranks, without training.
"""

import base64
import struct
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from ridgebeam.llm.batches import (
    SLICE_BYTES,
    make_balanced_slices,
    split_at_word_ends,
    to_list_array,
    map_texts,
)
from ridgebeam.llm.pre_tokens import splitter

# Map bytes to the characters U+0100 to U+01FF, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# Field numbers and enum values of sentencepiece_model.proto.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

_CHUNK_LENGTH = 1 << 16
_MAX_CACHE_BYTES = 1 << 22


class ByteBpe:
    """A byte-level BPE vocabulary. A token's index in ``tokens`` is both its rank and its id."""

    def __init__(self, tokens: Sequence[bytes]):
        if (
            len(set(tokens)) < len(tokens)
            or sum(len(token) == 1 for token in tokens) < 256
            or not all(tokens)
        ):
            raise ValueError(
                "A byte-level vocabulary needs all 256 bytes, no empty token and no token twice"
            )
        self.model_proto = _serialise_model(tokens)

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranked_tokens = sorted(
            (int(rank), token)
            for encoded, rank in lines
            if (token := base64.b64decode(encoded))
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError(f"The ranks in {path} do not count up from 0")
        return cls([token for _, token in ranked_tokens])

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Special tokens are treated as text; null or empty text yields no ids."""
        return map_texts(text, _BpeEncoder(self.model_proto).encode, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        codec = _BpeEncoder(self.model_proto)

        @arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes = batch.value_lengths().fill_null(0).to_numpy()
                yield from (
                    codec.decode(batch[row_slice])
                    for row_slice in make_balanced_slices(sizes, SLICE_BYTES)
                )

        return decode_ids(ids)


def with_token_ids(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Tokenise ``text`` and add ``token_ids`` and ``n_tokens``, replacing existing columns with those names.

    Each text is encoded independently, without truncation; tied merges are applied leftmost first. Null
    or empty text yields no tokens, duplicate rows are preserved, and empty input yields empty output.
    """
    encoded = docs.withColumn("token_ids", vocabulary.encode("text"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


class _BpeEncoder(dict):
    """A per-task SentencePiece encoder that caches the packed ids of recently seen pre-tokens."""

    def __init__(self, model_proto: bytes):
        super().__init__()
        self._model_proto = model_proto
        self._splitter = splitter()
        self._remembered_bytes = 0

    def encode(self, texts: list[str]) -> pa.Array:
        split = self._splitter.split
        packed_ids = (
            b"".join(
                b"".join(map(self.__getitem__, split(chunk)))
                for chunk in split_at_word_ends(text, _CHUNK_LENGTH)
            )
            for text in texts
        )
        return to_list_array([np.frombuffer(ids, np.int32) for ids in packed_ids])

    def decode(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = pc.subtract(rows.offsets, rows.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=rows.is_null()), b""
        )

    def __missing__(self, pre_token: str) -> bytes:
        if self._remembered_bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._remembered_bytes = 0
        chars = _bytes_to_chars(pre_token.encode())
        # A pre-token in the vocabulary maps directly to its id, even if no merge sequence produces it.
        ids = [self._ids[chars]] if chars in self._ids else self._model.encode(chars)
        self[pre_token] = packed_ids = struct.pack(f"{len(ids)}i", *ids)
        self._remembered_bytes += len(chars)
        return packed_ids

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_proto)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece: i
            for i, piece in enumerate(
                self._model.id_to_piece(list(range(self._model.unk_id())))
            )
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in self._ids],
            pa.binary(),
        )


def _bytes_to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def _serialise_model(tokens: Sequence[bytes]) -> bytes:
    pieces = [
        _encode_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    # SentencePiece requires an unknown piece. It is never emitted, and goes last so that ids equal ranks.
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer = _encode_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    settings = _encode_field(
        _MODEL_TRAINER, _encode_field(_TRAINER_MODEL_TYPE, _BPE)
    ) + _encode_field(_MODEL_NORMALIZER, normalizer)
    return b"".join(_encode_field(_MODEL_PIECE, piece) for piece in pieces) + settings


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
