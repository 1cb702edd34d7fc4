"""Byte-level BPE backed by a sentencepiece model serialised directly from a rank file.

sentencepiece merges the highest-scoring adjacent pair, choosing the leftmost on ties. With one
character per byte, negated ranks as scores and no normalisation, this is equivalent to byte-level
BPE. No training is needed: the model is written field by field in the protobuf wire format.
"""

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterloom.llm.batches import (
    binary_array,
    select_id_and_text,
    raw_bytes,
    iter_text_blocks,
)
from meterloom.llm.sharing import SharedModel
from meterloom.llm.tokenizing import ID_TYPE, WordEncoder

# Pre-tokenisation pattern used by common byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b so that no piece contains a character reserved by sentencepiece.
_BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# Field numbers and enum values from sentencepiece's model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_TRAINER_VOCABULARY_SIZE = 4
_TRAINER_UNKNOWN_ID = 40
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACE = 4
_ESCAPE_WHITESPACE = 5
_TYPE_UNKNOWN, _TYPE_CONTROL = 2, 3
_MODEL_TYPE_BPE = 2


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _to_token(piece: str) -> bytes:
    return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    low, rest = value & 0x7F, value >> 7
    return bytes([low | 0x80]) + _encode_varint(rest) if rest else bytes([low])


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_message(field_number: int, fields: dict[int, int | float | bytes]) -> bytes:
    return _encode_field(
        field_number, b"".join(_encode_field(*field) for field in fields.items())
    )


def serialize_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a sentencepiece model that uses each byte-mapped token's rank as its id.

    Unused ranks are filled with control pieces, which encoding never emits. The required unknown
    piece comes last and is never used, because every byte must have a rank.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must rank all 256 bytes.")
    tokens = {rank: token for token, rank in ranks.items() if token}
    unknown_id = max(tokens) + 1
    pieces = [
        (
            {_PIECE_TEXT: _to_piece(tokens[rank]).encode(), _PIECE_SCORE: float(-rank)}
            if rank in tokens
            else {_PIECE_TEXT: b"<unused %d>" % rank, _PIECE_TYPE: _TYPE_CONTROL}
        )
        for rank in range(unknown_id)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
    trainer = {
        _TRAINER_MODEL_TYPE: _MODEL_TYPE_BPE,
        _TRAINER_VOCABULARY_SIZE: len(pieces),
        _TRAINER_UNKNOWN_ID: unknown_id,
    }
    normalizer = {
        _NORMALIZER_NAME: b"identity",
        _ADD_DUMMY_PREFIX: False,
        _REMOVE_EXTRA_WHITESPACE: False,
        _ESCAPE_WHITESPACE: False,
    }
    specs = _encode_message(_MODEL_TRAINER, trainer) + _encode_message(
        _MODEL_NORMALIZER, normalizer
    )
    return b"".join(_encode_message(_MODEL_PIECE, piece) for piece in pieces) + specs


class ByteBpe(WordEncoder):
    """Byte-level BPE codec. Encodes each ``pattern`` match separately, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.cuts_words = pattern == SPLIT_PATTERN
        self._pattern = regex.compile(pattern)
        self._model = model = SentencePieceProcessor(model_proto=serialize_model(ranks))
        tokens = [
            None if model.is_control(rank) else _to_token(model.id_to_piece(rank))
            for rank in range(model.unk_id())
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def encode_each(self, words: list[str]) -> list[list[int]]:
        matches = [self._pattern.findall(word) for word in words]
        pre_tokens = list(set(chain.from_iterable(matches)))
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        ids = dict(zip(pre_tokens, self._model.encode(pieces, num_threads=1)))
        # An in-vocabulary pre-token maps to a single id, even if no merge sequence produces it.
        for pre_token, rank in zip(pre_tokens, self._model.piece_to_id(pieces)):
            if rank < len(self._tokens):
                ids[pre_token] = [rank]
        return [
            [rank for match in word_matches for rank in ids[match]]
            for word_matches in matches
        ]

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
        """Decode each id sequence to bytes. Out-of-vocabulary ids raise ``IndexError``."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is an unused rank of this vocabulary.")
        byte_offsets, data = raw_bytes(tokens)
        return binary_array(byte_offsets[offsets], data)


def encode_documents(
    docs: DataFrame, codec: ByteBpe, decode: bool = False
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    If ``decode`` is set, also decode the ids back to bytes in a ``decoded`` column. Null or empty
    text produces no ids. Every row is encoded in full without a shuffle, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored, and empty input returns no rows.
    """
    shared_codec = SharedModel(docs.sparkSession, codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, limit=shared_codec.value.block_bytes):
            offsets, ids = shared_codec.value.encode(block["text"])
            columns = {"n_tokens": np.diff(offsets), "ids": binary_array(offsets, ids)}
            if decode:
                columns["decoded"] = shared_codec.value.decode(offsets, ids)
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if decode else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, codec: ByteBpe) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes, treating null ``ids`` as empty."""
    shared_codec = SharedModel(encoded.sparkSession, codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, "ids"):
            offsets, data = raw_bytes(block["ids"])
            decoded = shared_codec.value.decode(
                offsets // ID_TYPE.itemsize, data.view(ID_TYPE)
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "decoded": decoded})

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, decoded binary"
    )
