"""Stored tables written batch by batch, idempotently, without a transactional table format.

Every table is Parquet partitioned by ``batch``, the key of the batch that wrote the rows. A
batch overwrites its own partition's folder and no other, also when it has no rows, so re-running
a batch after a crash replaces its rows instead of adding to them. A batch compares itself
only with the other partitions, which hold the earlier batches.

A batch that is opened with ``begin`` stays invisible until ``publish``, which makes all its tables
appear at once by creating one file. Published batches are numbered, so that ``at`` gives the tables
as they were after any of them. There is one writer per table set at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
BUCKET = "bucket"
# Tables that later batches look keys up in are split into so many folders by the hash of the key.
BUCKETS = 32
# Most of a stored row is hexadecimal hashes, which only a codec with entropy coding makes smaller.
COMPRESSION = "zstd"
_OPENED, _PUBLISHED = "_opened", "_published"


def bucket_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


class TableStore:
    """A folder of batch-partitioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, hidden: frozenset[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the tables written through this store: a batch without rows leaves no
        # data file to infer a schema from.
        self._schemas: dict[str, T.StructType] = {}
        self._fixed_hidden = hidden
        self._made: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _folder(self, table: str, batch: str) -> str:
        return f"{self.path(table)}/{BATCH}={quote(batch, safe='')}"

    def exists(self, table: str) -> bool:
        return self._has(self.path(table))

    def _file_system(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _has(self, path: str) -> bool:
        fs, hadoop_path = self._file_system(path)
        return fs.exists(hadoop_path)

    def _marks(self, kind: str) -> list[str]:
        fs, folder = self._file_system(self.path(kind))
        return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []

    def _mark(self, kind: str, name: str) -> None:
        fs, file = self._file_system(f"{self.path(kind)}/{name}")
        fs.create(file, True).close()

    def published(self) -> list[str]:
        """The published batches, earliest first."""
        return [unquote(name.partition("-")[2]) for name in self._marks(_PUBLISHED)]

    def begin(self, batch: str) -> bool:
        """Hide what ``batch`` writes until it is published; False if it has been already."""
        if batch in self.published():
            return False
        self._mark(_OPENED, quote(batch, safe=""))
        return True

    def publish(self, batch: str) -> None:
        """Let all tables of ``batch`` appear together."""
        self._mark(_PUBLISHED, f"{len(self.published()):09d}-{quote(batch, safe='')}")

    def at(self, batch: str | None = None) -> TableStore:
        """The tables as they are now, or as they were once ``batch`` was published, whatever is written later."""
        published = self.published()
        shown = published if batch is None else published[:published.index(batch) + 1]
        opened = {unquote(name) for name in self._marks(_OPENED)}
        store = TableStore(self.spark, self.root, frozenset(opened - set(shown)))
        store._schemas = self._schemas
        return store

    def _visible(self, rows: DataFrame) -> DataFrame:
        hidden = self._fixed_hidden if self._fixed_hidden is not None else self.at()._fixed_hidden
        return rows.filter(~F.col(BATCH).isin(*hidden)) if hidden else rows

    def write(self, table: str, rows: DataFrame, batch: str, bucket_by: Sequence[str] = ()) -> None:
        """Replace this batch's partition of ``table`` with ``rows``.

        With ``bucket_by``, rows are stored in folders by the hash of these columns.
        """
        rows = rows.drop(BATCH)
        if bucket_by:
            rows = rows.withColumn(BUCKET, bucket_of(*bucket_by)).repartition(BUCKET)
        self._schemas[table] = rows.schema
        writer = rows.write.mode("overwrite").option("compression", COMPRESSION)
        (writer.partitionBy(BUCKET) if bucket_by else writer).parquet(self._folder(table, batch))
        self._made.add(self._folder(table, batch))

    def write_together(self, tables: Mapping[str, DataFrame], batch: str) -> None:
        """Write tables that do not build on each other at the same time.

        A small table takes longer to plan and to commit than its tasks run.
        """
        with ThreadPoolExecutor(len(tables)) as pool:
            writes = [pool.submit(inheritable_thread_target(self.write), table, rows, batch)
                      for table, rows in tables.items()]
        for write in writes:
            write.result()

    def discard(self, steps: Sequence[str], batch: str) -> None:
        """Delete intermediate tables of a finished batch, as far as this object has written them."""
        for folder in self._made.intersection(self._folder(step, batch) for step in steps):
            fs, hadoop_path = self._file_system(folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)

    def kept(self, table: str, load: Callable[[], DataFrame], batch: str) -> DataFrame:
        """What ``load`` gave when this batch first ran, so that a retry decides by the same rows."""
        if not self._has(f"{self._folder(table, batch)}/_SUCCESS"):
            self.write(table, load(), batch)
        return self.spark.read.parquet(self._folder(table, batch))

    def _scan(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        schema = schema or self._schemas.get(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())]))
        return reader.parquet(self.path(table))

    def read(self, table: str, schema: T.StructType, exclude_batch: str | None = None,
             with_batch: bool = False) -> DataFrame:
        """All visible rows of ``table``, or of every batch but one; the batch column only on request."""
        wanted = T.StructType([*schema.fields, *([T.StructField(BATCH, T.StringType())] if with_batch else [])])
        if not self.exists(table):
            return self.spark.createDataFrame([], wanted)
        rows = self._visible(self._scan(table, schema))
        if exclude_batch is not None:
            rows = rows.filter(F.col(BATCH) != exclude_batch)
        return rows.select(*[F.col(f.name).cast(f.dataType) for f in wanted.fields])

    def schema_of(self, table: str) -> T.StructType:
        """The columns of a stored table, without those it is partitioned by."""
        fields = self._schemas.get(table) or self.spark.read.parquet(self.path(table)).schema
        return T.StructType([field for field in fields if field.name not in (BATCH, BUCKET)])

    def read_all(self, table: str) -> DataFrame:
        """Every column of ``table`` over all batches, without the batch column."""
        return self._visible(self._scan(table)).drop(BATCH)

    def read_batch(self, table: str, batch: str) -> DataFrame:
        return self._scan(table).filter(F.col(BATCH) == batch).drop(BATCH)
