"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte sequences by merge rank. Each byte is mapped to a printable character, each
sequence becomes a piece scored by its negative rank, and the pieces are serialised as a
sentencepiece model without normalisation. That model then merges exactly by rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripledger.llm.storage import small_batches

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Distinct parts whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_PARTS = 100_000
REMEMBERED_LENGTH = 40

# Bytes stand in the pieces as the characters from U+0100 on, none of which is white space.
_CHARACTERS = [chr(0x100 + byte) for byte in range(256)]

# Field numbers and values of the sentencepiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN = 1, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES = 1, 3, 4, 5


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def _scored(piece: str, score: float, kind: int) -> bytes:
    return _block(_PIECES, _block(_PIECE, piece.encode()) + _varint(_SCORE << 3 | 5)
                  + struct.pack("<f", score) + _number(_TYPE, kind))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequence -> rank, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def mapped(token: bytes) -> str:
    return "".join(map(_CHARACTERS.__getitem__, token))


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model of the vocabulary; piece 0 stands for unknown characters."""
    pieces = [_scored("<unk>", 0.0, _UNKNOWN)]
    pieces += [_scored(mapped(token), -float(rank), _NORMAL)
               for token, rank in sorted(ranks.items(), key=lambda item: item[1])]
    normalizer = (_block(_NAME, b"identity") + _number(_ADD_DUMMY_PREFIX, 0)
                  + _number(_REMOVE_EXTRA_WHITESPACES, 0) + _number(_ESCAPE_WHITESPACES, 0))
    return b"".join(pieces) + _block(_TRAINER, _number(_MODEL_TYPE, _BPE)) + _block(_NORMALIZER, normalizer)


class ByteBpe:
    """Encodes texts into token ids (ranks) and back."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(path)
        self.split = regex.compile(pattern).findall
        self.model = SentencePieceProcessor(model_proto=serialised_model(self.ranks))
        # Piece i + 1 of the model is the i-th lowest rank.
        self.rank_of_piece = [-1, *sorted(self.ranks.values())]
        self.bytes_of_rank = {rank: token for token, rank in self.ranks.items()}
        self.known: dict[str, bytes] = {}

    def encode_part(self, part: str) -> bytes:
        """The ids of one match of the split pattern, as little-endian 32-bit integers."""
        token = part.encode()
        whole = self.ranks.get(token)
        ids = [whole] if whole is not None else [
            self.rank_of_piece[piece] for piece in self.model.encode(mapped(token))]
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        known, parts = self.known, self.split(text)
        for part in set(parts).difference(known):
            if len(known) >= REMEMBERED_PARTS:
                known.clear()
                return self._encode_afresh(parts)
            known[part] = self.encode_part(part)
        return np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype="<i4")

    def _encode_afresh(self, parts: list[str]) -> np.ndarray:
        own = {part: self.encode_part(part) for part in set(parts)}
        return np.frombuffer(b"".join(map(own.__getitem__, parts)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of_rank.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    return ByteBpe(path, pattern)


def encoded_and_decoded(text: F.Column, ranks_path: str) -> F.Column:
    """(token_ids, decoded): the ids of a text column and the bytes that they stand for.

    One function does both, so that a task needs one worker with one copy of the vocabulary. Missing
    texts are encoded as empty ones.
    """
    @F.pandas_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = byte_bpe(ranks_path)
        try:
            for texts in batches:
                ids = [coder.encode(text or "") for text in texts]
                yield pd.DataFrame({"token_ids": pd.Series(ids, dtype="object"),
                                    "decoded": pd.Series(map(coder.decode, ids), dtype="object")})
        finally:
            # Workers go on to other tasks; what they remember would stay in memory.
            coder.known.clear()

    return both(text)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, token_ids, decoded) of each document: its ids and the text read back from them.

    ``ranks_path`` must be readable on every executor. Missing texts are encoded as empty ones.
    Repeated rows are each encoded; other columns play no part.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", encoded_and_decoded(F.col("text"), ranks_path).alias("both")).select(
        "doc_id", "both.*")
