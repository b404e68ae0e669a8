"""Byte-level BPE on SentencePiece: any rank file becomes a SentencePiece model."""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of pre-tokens whose ids an encoder remembers.
KNOWN_CHARS = 2_000_000
#: Bytes as characters that no normalizer or splitter treats specially.
FIRST_CHAR = 0x100
TO_CHARS = {byte: FIRST_CHAR + byte for byte in range(256)}

# Numbers of the fields used, and of their values, in SentencePiece's model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE, SCORE, TYPE = 1, 2, 3
UNKNOWN, MODEL_TYPE, BPE, VOCAB_SIZE, UNKNOWN_ID = 2, 3, 2, 4, 40
NAME, DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES = 1, 3, 4, 5


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a ``.tiktoken`` file by rank; ranks run from 0 without gaps."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} have gaps or repeats")
    return [token for _, token in ranked]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def mapped(token: bytes) -> str:
    """A byte string as one character a byte."""
    return token.decode("latin-1").translate(TO_CHARS)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose ids are the ranks.

    Each token is a piece scored by its negative rank, so the earliest merge
    wins; text passes through without normalization. The unknown piece comes
    last, as the model must have one.
    """
    pieces = [_field(PIECE, mapped(t).encode()) + _field(SCORE, -float(rank)) for rank, t in enumerate(tokens)]
    pieces.append(_field(PIECE, b"<unk>") + _field(SCORE, 0.0) + _field(TYPE, UNKNOWN))
    trainer = _field(MODEL_TYPE, BPE) + _field(VOCAB_SIZE, len(pieces)) + _field(UNKNOWN_ID, len(tokens))
    plain = b"".join(_field(option, 0) for option in (DUMMY_PREFIX, EXTRA_SPACES, ESCAPE_SPACES))
    return b"".join(
        [*(_field(PIECES, p) for p in pieces), _field(TRAINER, trainer), _field(NORMALIZER, _field(NAME, b"identity") + plain)]
    )


class ByteBpe:
    """Encoder and decoder over a rank list and a pattern that splits texts into pre-tokens."""

    def __init__(self, tokens: list[bytes], pattern: str):
        from sentencepiece import SentencePieceProcessor

        self.split = regex.compile(pattern).findall
        self.model = SentencePieceProcessor(model_proto=serialize_model(tokens))
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _ids(self, pieces: list[str]) -> Iterable[list[int]]:
        encoded = [piece.encode("utf-8", "replace") for piece in pieces]
        found = self.model.encode([mapped(piece) for piece in encoded], num_threads=1)
        for piece, ids in zip(encoded, found):
            rank = self.ranks.get(piece)  # a pre-token that is a token stays whole, whatever the merges give
            yield ids if rank is None else [rank]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, each different pre-token encoded once."""
        pieces = self.split(text)
        fresh = [p for p in dict.fromkeys(pieces) if p not in self.known]
        self.known_chars += sum(map(len, fresh))
        if self.known_chars > KNOWN_CHARS:
            self.known.clear()
            fresh = list(dict.fromkeys(pieces))
            self.known_chars = sum(map(len, fresh))
        self.known.update((p, array("i", ids).tobytes()) for p, ids in zip(fresh, self._ids(fresh)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype="i4")


def encode(text: Column, tokens: list[bytes], pattern: str) -> Column:
    """Token ids of a text column, as an array of integers; null counts as empty."""
    shared = _shared(tokens)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteBpe(shared.value, pattern)
        for texts in batches:
            yield pd.Series([coder.encode(t or "") for t in texts], dtype=object)

    return ids(text)


def round_trip(text: Column, tokens: list[bytes], pattern: str) -> Column:
    """``ids`` of a text column and the bytes ``decoded`` from them, in one Python pass; null counts as empty."""
    shared = _shared(tokens)

    @F.pandas_udf("ids array<int>, decoded binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = ByteBpe(shared.value, pattern)
        for texts in batches:
            ids = [coder.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": [_joined(i, shared.value) for i in ids]})

    return coded(text)


def _joined(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes of a column of token ids; null counts as empty, an id out of range is an error."""
    shared = _shared(tokens)

    @F.pandas_udf("binary")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([b"" if a is None else _joined(a, shared.value) for a in arrays], dtype=object)

    return joined(ids)


def _shared(tokens: list[bytes]):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(tokens)
