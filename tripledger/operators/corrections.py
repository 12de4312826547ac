"""Stored rows that later batches take back, and lookups in what earlier batches stored.

Stored files are never changed. A batch that must correct earlier rows lists them as withdrawn, by
subject (usually the event id) and by the batch that wrote them, and writes the rows that hold instead.
Readers leave withdrawn rows out. Corrections are rare, so the list stays small beside the tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.operators.joins import relevant_history, small_dimension
from tripledger.sources.store import BATCH, BUCKET, TableStore, bucket_of

WITHDRAWN = "withdrawn"
_WITHDRAWN_SCHEMA = T.StructType([T.StructField("subject", T.StringType()),
                                  T.StructField("written_by", T.StringType())])


def live(store: TableStore, table: str, schema: T.StructType, subject: str = "event_id",
         exclude_batch: str | None = None, with_batch: bool = False) -> DataFrame:
    """The rows of ``table`` that no later batch has withdrawn; ``subject`` names the column to go by."""
    rows = store.read(table, schema, exclude_batch, with_batch=True)
    if store.exists(WITHDRAWN):
        withdrawn = store.read(WITHDRAWN, _WITHDRAWN_SCHEMA, exclude_batch).select(
            F.col("subject").alias(subject), F.col("written_by").alias(BATCH))
        rows = rows.join(small_dimension(withdrawn), [subject, BATCH], "left_anti").select(*rows.columns)
    return rows if with_batch else rows.drop(BATCH)


def matching(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Those of the stored ``rows`` whose ``columns`` occur in ``keys``, an already stored batch.

    The table must be bucketed by ``columns``: only the folders that the keys fall into are read.
    """
    buckets = [row[0] for row in keys.select(bucket_of(*columns)).distinct().collect()]
    return relevant_history(rows.filter(F.col(BUCKET).isin(buckets)), keys, list(columns))


def copy_tables(source: TableStore, target: TableStore, tables: Mapping[str, tuple[str, Sequence[str]]],
                batch: str) -> None:
    """Write what ``source`` now holds into ``target`` as one batch whose tables appear together.

    ``tables`` gives the column that withdrawn rows are found by and the columns of the buckets, if any.
    This is a backup, its restoration, and also a way to merge many small batches.
    """
    source = source.at()
    if not target.begin(batch):
        return
    for table, (subject, buckets) in tables.items():
        if source.exists(table):
            schema = source.schema_of(table)
            rows = live(source, table, schema, subject) if subject else source.read(table, schema)
            target.write(table, rows, batch, bucket_by=buckets)
    target.publish(batch)
