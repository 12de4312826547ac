"""Raw trip files: the scan with row identity, and the file fingerprints."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger import config
from tripledger.sources import tables

# Above this many files the fingerprint table is joined without a broadcast.
MAX_BROADCAST_FILES = 100_000
# Larger files are hashed in chunks.
MAX_WHOLE_BYTES = 256 << 20
CHUNK_BYTES = 8 << 20


class MissingColumnsError(ValueError):
    """A source file lacks required columns."""


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def check_columns(spark: SparkSession, files: Sequence[str],
                  required: Sequence[str] = config.REQUIRED_TRIP_COLUMNS) -> None:
    """Fail if any of the files lacks a required column, naming the files.

    A scan takes the schema of one file and reads columns that others lack as nulls. Only the
    files' footers are read here.
    """
    faults = [f"{file}: {', '.join(missing)}" for file in files
              if (missing := sorted(set(required) - set(spark.read.parquet(file).columns)))]
    if faults:
        raise MissingColumnsError("missing columns: " + "; ".join(faults))


def scan_trip_source(spark: SparkSession, paths: str | Sequence[str],
                     required: Sequence[str] = config.REQUIRED_TRIP_COLUMNS) -> DataFrame:
    """The required columns of raw trip files, with each row's file and 0-based position.

    ``paths`` is one group of files that share a physical schema (read another schema as
    another group). The position is Parquet's row index inside the file, counted across row
    groups, so it does not depend on splits, filters or parallelism. Fails once, before any
    row is read, with the sorted list of missing columns.
    """
    raw = spark.read.parquet(*_paths(paths))
    if missing := sorted(set(required) - set(raw.columns)):
        raise MissingColumnsError("missing columns: " + ", ".join(missing))
    if len(files := raw.inputFiles()) > 1:
        check_columns(spark, files, required)
    return raw.select(
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.row_index").cast("bigint").alias("source_row_number"),
        *[F.col(name) for name in required],
    )


def fingerprint_sources(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file: path as the scan reports it, file name, byte size and SHA-256.

    Hashing runs in parallel over files. A row can't hold the bytes of a very large file, so those
    are read by one task each in chunks; ``pyarrow`` must know their file system.
    """
    files = spark.read.format("binaryFile").load(_paths(paths))
    identity = (F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("filename"),
                F.col("length").cast("bigint").alias("size_bytes"))
    large = files.filter(F.col("length") > MAX_WHOLE_BYTES).select(*identity)
    # The filter reaches the source, so the content of large files is never loaded.
    hashed = files.filter(F.col("length") <= MAX_WHOLE_BYTES).select(
        *identity, F.sha2(F.col("content"), 256).alias("source_sha256"))
    if large.isEmpty():
        return hashed
    return hashed.unionByName(large.repartition("path").mapInPandas(
        _hash_in_chunks, "path string, filename string, size_bytes bigint, source_sha256 string"))


def _hash_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def digest(path: str) -> str:
        system, name = fs.FileSystem.from_uri(path)
        found = hashlib.sha256()
        with system.open_input_stream(name) as content:
            while chunk := content.read(CHUNK_BYTES):
                found.update(chunk)
        return found.hexdigest()

    for batch in batches:
        yield batch.assign(source_sha256=batch["path"].map(digest).astype("object"))


def with_source_hash(spark: SparkSession, rows: DataFrame, paths: str | Sequence[str]) -> DataFrame:
    """Attach each row's file hash, joining on the file path reported by both scans.

    The rows are spread over the cluster first when the scan yields few splits, since
    normalization is the CPU-heavy step that follows.
    """
    hashes = fingerprint_sources(spark, paths).select(
        F.col("path").alias("source_path"), "source_sha256")
    n_files = len(spark.read.parquet(*_paths(paths)).inputFiles())
    if n_files <= MAX_BROADCAST_FILES:
        hashes = F.broadcast(hashes)
    return tables.spread(rows, "source_row_number", "source_path").join(hashes, "source_path", "inner")


def scan_schema(spark: SparkSession, path: str) -> T.StructType:
    """The physical schema of a trip file, for reading files like it as a stream."""
    return spark.read.parquet(path).schema
