"""Token ids of a corpus in files of one wavelet matrix each, written and read on the executors.

Documents are stored in ascending id order. Each file holds a run of documents: their ids, where
each of them ends, and the matrix over all their tokens. A file is written under a name of its
own, and only files listed by a finished task are part of the result, so a task that is lost or
repeated leaves nothing wrong behind.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripledger.llm.storage import shared_folder, small_batches, written
from tripledger.llm.wavelet import BLOCK_BYTES, WaveletMatrix

END_ID = 0
FILE_TOKENS = 4_000_000
# Distinct parts of texts whose ids a worker remembers before it starts anew, keeping those up to then aside.
REMEMBERED_PARTS = 200_000
REMEMBERED_LENGTH = 40

_MAGIC = b"TOKWM001"
_HEADER = struct.Struct("<8sQQQQQ")
_SPACE_AFTER_SPACE = re.compile(r"\s ")
# Texts of these characters are split here as a byte-level tokenizer splits them: Latin letters, digits, signs
# and white space. Further ones may be letters in one version of Unicode and unknown in another.
_LETTERS, _DIGITS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN = "\t\n\r -~\u00a0-\u024f\u2010-\u2027\u2030-\u205e\u20ac"
_latin = re.compile(f"[{LATIN}]*").fullmatch
_word = re.compile(f" ?[{_LETTERS}]+").fullmatch
latin_parts = re.compile(rf" ?[{_LETTERS}]+| ?[{_DIGITS}]+|'(?:[stmd]|re|ve|ll)| ?[^\s{_LETTERS}{_DIGITS}]+"
                         r"|\s+(?!\S)|\s+").findall
# Byte-level vocabularies write printable Latin-1 bytes as they are and the rest from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
_MAPPED = "".join(chr(byte if byte in _PRINTABLE else 0x100 + _OTHERS.index(byte)) for byte in range(256))


class PartIds(dict):
    """Ids of parts of texts, worked out when first asked for.

    A part is what the tokenizer merges at a time, or a word with the space before it.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.older: dict[str, bytes] = {}

    def merged(self, part: str) -> bytes:
        """The ids of text that the tokenizer would not split before merging."""
        letters = part.encode().decode("latin-1").translate(_MAPPED)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _ids(self, part: str) -> bytes:
        if _word(part):
            return self.merged(part)
        if not _latin(part):
            return whole_ids(self.tokenizer, part)
        parts = latin_parts(part)
        return self.merged(part) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self._ids(part)
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PARTS:
                # Frequent parts are soon asked for again, and come back from here.
                self.older = self.copy()
                self.clear()
            self[part] = ids
        return ids


def whole_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class TextEncoder:
    """Token ids as the tokenizers library gives them, remembered by part of a text where that is exact."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        before = parts.get("pre_tokenizer") or {}
        self.by_part = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not parts.get("normalizer")
                        and not parts.get("truncation") and not parts.get("padding"))
        self.known = PartIds(self.tokenizer)

    def _parts(self, text: str) -> list[str]:
        """The text in parts that are encoded one by one; none if it must be encoded whole."""
        if not self.by_part or any(token in text for token in self.special):
            return []
        if _latin(text):
            return latin_parts(text)
        if _SPACE_AFTER_SPACE.search(text):
            return []
        # A byte-level split always begins anew at a space that follows something else.
        first, *words = text.split(" ")
        return [first, *[" " + word for word in words]]

    def encode(self, text: str) -> np.ndarray:
        parts = self._parts(text)
        ids = b"".join(map(self.known.__getitem__, parts)) if parts else whole_ids(self.tokenizer, text)
        return np.frombuffer(ids, dtype="<u4")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    # Spark keeps every core busy already; threads of the library's own only get in each other's way.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def file_bytes(doc_ids: list[int | None], ends: np.ndarray, tokens: np.ndarray) -> bytes:
    """One file: header, document ids, document ends, running counts and bit planes.

    Rows without an id come first in the order of ids; the header says how many there are.
    """
    matrix = WaveletMatrix.of(tokens)
    unnamed = sum(doc_id is None for doc_id in doc_ids)
    header = _HEADER.pack(_MAGIC, len(doc_ids), unnamed, matrix.length, *matrix.planes.shape)
    return b"".join([header, np.array(doc_ids[unnamed:], dtype="<i8").tobytes(), ends.astype("<i8").tobytes(),
                     matrix.ones_before.astype("<u4").tobytes(), matrix.planes.tobytes()])


class TokenFile:
    """A file read back: its documents, and the matrix for access, counts and occurrences."""

    def __init__(self, content: bytes):
        magic, n_docs, unnamed, length, depth, width = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        place = _HEADER.size

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal place
            values = np.frombuffer(content, kind, count, place)
            place += values.nbytes
            return values

        self.doc_ids = [None] * unnamed + take("<i8", n_docs - unnamed).tolist()
        self.ends = take("<i8", n_docs)
        counts = take("<u4", depth * (width // BLOCK_BYTES + 1)).reshape(depth, -1)
        self.matrix = WaveletMatrix(length, take("u1", depth * width).reshape(depth, width), counts)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every document, append the end id, and write the files into ``folder``.

    Returns the list of files in order: (path, part, number, n_docs, n_tokens, start), where
    ``start`` counts the tokens of all files before. A file is closed once it holds
    ``file_tokens`` tokens; a document is never divided. Missing texts are taken as empty ones.
    ``tokenizer_path`` must be readable, and ``folder`` writable, on every executor.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.array([END_ID], dtype="<u4")
        doc_ids, runs, length, number, part = [], [], 0, 0, None

        def close() -> pa.RecordBatch:
            nonlocal doc_ids, runs, length, number
            path = f"{folder}/{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            ends = np.cumsum([len(run) for run in runs])
            system, name = fs.FileSystem.from_uri(path)
            system.create_dir(name.rpartition("/")[0])
            with system.open_output_stream(name) as out:
                out.write(file_bytes(doc_ids, ends, np.concatenate(runs)))
            row = pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number,
                                               "n_docs": len(doc_ids), "n_tokens": length}])
            doc_ids, runs, length, number = [], [], 0, number + 1
            return row

        for batch in batches:
            for doc_id, of, text in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["text"]):
                part = of
                doc_ids.append(doc_id)
                runs.append(np.concatenate([encoder.encode(text.as_py() or ""), end]))
                length += len(runs[-1])
                if length >= file_tokens:
                    yield close()
        if doc_ids:
            yield close()

    small_batches(docs.sparkSession)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id().cast("long")))
    files = written(ordered.mapInArrow(
        write, "path string, part long, number long, n_docs long, n_tokens long"), "token-file-list")
    # One row per file: the running total over this list is a small, single task.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document stored in ``files``.

    ``start`` counts the tokens before the document in the whole corpus; the checksum is over
    its ids, the end id included, as little-endian 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_stream(name) as content:
                    file = TokenFile(content.read())
                tokens = file.matrix.tokens()
                starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(starts.tolist(), file.ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(starts + start),
                     pa.array(file.ends - starts), pa.array(sums, pa.int64())], schema=schema)

    # A fixed number of partitions: the list is tiny, the files behind it are not.
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_corpus(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return what they hold."""
    return read_token_files(write_token_files(docs, tokenizer_path, shared_folder(spark, "tokens")))
