"""Byte-level byte-pair encoding (BPE) backed by SentencePiece, using the vocabulary from a rank file.

Rank-based BPE and SentencePiece both merge the highest-priority adjacent pair, breaking ties leftmost first. The
vocabulary can therefore be converted directly to a SentencePiece BPE model without training: each byte maps to one
character, each token maps to a piece scored by its negated rank, and normalisation is disabled.
"""

import base64
import struct
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.llm.arrays import (
    binary_array,
    flat_bytes,
    flat_values,
    list_array,
    lengths_to_offsets,
)
from spendloom.llm.frames import ChunkFunction, map_chunks, utf8, with_fields
from spendloom.llm.pre_tokens import character_classes, split_pre_tokens

# Byte b maps to code point U+0100 + b, which takes two bytes in UTF-8 and has no special meaning in SentencePiece.
_FIRST_CHARACTER = 0x100
_UTF8_OF_BYTE = np.frombuffer(
    "".join(chr(_FIRST_CHARACTER + byte) for byte in range(256)).encode(), np.uint16
)

# Enum values from the SentencePiece model protobuf.
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2

# Size limit for each task's cache of encoded pre-tokens, at about 150 bytes per entry.
_MOST_REMEMBERED = 150_000


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model with ranks as token ids, plus the character classes for pre-tokenisation."""

    model: bytes
    classes: np.ndarray

    @classmethod
    def from_tokens(cls, tokens: list[bytes]) -> Self:
        """Build a tokenizer from distinct tokens in rank order. All 256 single-byte tokens must be present."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(_serialise_model_proto(_as_pieces(tokens)), character_classes())

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Self:
        """Load a tokenizer from a file with one base64 token and its rank per line. Only the driver reads the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} do not run from 0 without a gap")
        return cls.from_tokens(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Encode the full text into a ``token_ids`` column, without special tokens. Does not shuffle.

    Null or empty text produces an empty array, and invalid UTF-8 is read as U+FFFD. Duplicate rows are preserved,
    empty input produces empty output, and an existing ``token_ids`` column is overwritten.
    """

    def init_task() -> ChunkFunction:
        codec = Codec(tokenizer)
        return lambda texts: [codec.encode(texts)]

    return with_fields(
        docs, map_chunks(utf8(text_col), "token_ids array<int>", init_task)
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, which is binary because a truncated sequence can end mid-character.

    A null or empty array decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """

    def init_task() -> ChunkFunction:
        codec = Codec(tokenizer)
        return lambda ids: [codec.decode(ids)]

    return with_fields(
        encoded_df, map_chunks(F.col(ids_col), "decoded binary", init_task)
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, for writing token files and verifying that they are lossless.

    Adds ``packed_ids`` (the ids as little-endian uint32) and ``decoded`` (the bytes decoded from those ids).
    """

    def init_task() -> ChunkFunction:
        codec = Codec(tokenizer)

        def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
            id_lists = codec.encode(texts)
            ids, offsets = flat_values(id_lists)
            return [
                binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets),
                codec.decode(id_lists),
            ]

        return encode_and_decode

    return with_fields(
        docs, map_chunks(utf8(text_col), "packed_ids binary, decoded binary", init_task)
    )


class Codec:
    """A per-task encoder and decoder loaded from a ``Tokenizer``."""

    def __init__(self, tokenizer: Tokenizer):
        self._classes = tokenizer.classes
        self._model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        tokens = _as_tokens(self._model.id_to_piece(list(range(self._model.unk_id()))))
        self._tokens = pa.concat_arrays(
            [tokens, pa.array(["\N{REPLACEMENT CHARACTER}".encode()])]
        )
        # A pre-token that is in the vocabulary encodes to a single token, even if no merge sequence produces it.
        self._whole = {
            token: _pack_ids([rank]) for rank, token in enumerate(_as_list(tokens))
        }
        self._remembered = self._whole.copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text, encoding each distinct pre-token only once."""
        pre_tokens, text_offsets = split_pre_tokens(texts, self._classes)
        pre_tokens = pre_tokens.dictionary_encode()
        packed_ids, offsets = flat_bytes(
            self._encode_each(_as_list(pre_tokens.dictionary)).take(pre_tokens.indices)
        )
        return list_array(packed_ids.view("<i4"), offsets[text_offsets] // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = flat_values(id_lists)
        unk_id = self._model.unk_id()
        lookup_ids = np.where((ids >= 0) & (ids < unk_id), ids, unk_id).astype(
            np.int32, copy=False
        )
        data, token_offsets = flat_bytes(self._tokens.take(lookup_ids))
        return binary_array(data, token_offsets[offsets])

    def _encode_each(self, pre_tokens: list[bytes]) -> pa.Array:
        if len(self._remembered) > len(self._whole) + _MOST_REMEMBERED:
            self._remembered = self._whole.copy()
        cache_misses = [
            pre_token for pre_token in pre_tokens if pre_token not in self._remembered
        ]
        self._remembered.update(
            zip(
                cache_misses,
                map(
                    _pack_ids,
                    self._model.encode(_as_pieces(cache_misses), num_threads=1),
                ),
            )
        )
        return pa.array(
            [self._remembered[pre_token] for pre_token in pre_tokens], pa.binary()
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _as_pieces(tokens: list[bytes]) -> list[str]:
    data, offsets = flat_bytes(pa.array(tokens, pa.binary()))
    return _as_list(
        binary_array(_UTF8_OF_BYTE[data].view(np.uint8), 2 * offsets).cast(pa.string())
    )


def _as_tokens(pieces: list[str]) -> pa.Array:
    code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
    lengths = np.fromiter(map(len, pieces), np.int64)
    return binary_array(
        (code_points - _FIRST_CHARACTER).astype(np.uint8), lengths_to_offsets(lengths)
    )


def _serialise_model_proto(pieces: list[str]) -> bytes:
    """Serialise a ``ModelProto`` message. The required unknown piece goes last so that token ids equal ranks."""
    scored_pieces = [
        _encode_bytes_field(1, piece.encode()) + _encode_float_field(2, -rank)
        for rank, piece in enumerate(pieces)
    ]
    unk_piece = _encode_bytes_field(1, b"<unk>") + _encode_int_field(3, _UNKNOWN_PIECE)
    trainer_spec = _encode_int_field(3, _BPE_MODEL) + _encode_int_field(
        4, len(pieces) + 1
    )
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_bytes_field(1, b"identity")
        + _encode_int_field(3, False)
        + _encode_int_field(4, False)
        + _encode_int_field(5, False)
    )
    return (
        b"".join(_encode_bytes_field(1, piece) for piece in [*scored_pieces, unk_piece])
        + _encode_bytes_field(2, trainer_spec)
        + _encode_bytes_field(3, normaliser_spec)
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_int_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )
