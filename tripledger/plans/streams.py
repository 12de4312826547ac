"""Streaming jobs over a data folder: the log consumers and the replay of landing trip files.

Each job streams its source from the beginning with a checkpoint of its own, processes what
is there (trigger ``availableNow``) and returns the table it keeps current. Run again with
the same store and checkpoint, a job resumes instead of starting over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.operators import consumers, envelopes, stats
from tripledger.plans import alerts, log
from tripledger.sources import event_log, tables, trip_files
from tripledger.sources.store import TableStore
from tripledger.streaming import consumers as streaming
from tripledger.plans.jobs import new_store


def _analytics(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> TableStore:
    store = store or new_store(spark, "stream-analytics")
    streaming.run_analytics(spark, tables.table_path(data_dir, tables.EVENT_LOG), store, store.path("_checkpoint"),
                            lambda: log.runs(spark, data_dir), lambda: log.datasets(spark, data_dir))
    return store


def stream_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone stats kept current by the streaming analytics consumer of the log."""
    return consumers.analytics_table(_analytics(spark, data_dir), "hourly_stats")


def stream_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run counters from the ledger the streaming analytics consumer writes."""
    store = _analytics(spark, data_dir)
    return stats.run_counters(log.runs(spark, data_dir), consumers.analytics_table(store, "outcomes"))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts table kept by the streaming alerts consumer of the log."""
    store = new_store(spark, "stream-alerts")
    streaming.run_alerts(spark, tables.table_path(data_dir, tables.EVENT_LOG), store, store.path("_checkpoint"),
                         lambda: alerts.alert_rules(spark, data_dir))
    return consumers.alerts_table(store, "alerts").select(
        "alert_id", "event_id", "rule_id", "rule_version", "dataset_id", "payload")


def _files_alike(spark: SparkSession, data_dir: str, names: Sequence[str]) -> Iterator[tuple[str, T.StructType, str]]:
    """(name, schema, path) of a stream for each physical schema among the trip tables."""
    alike: dict[str, tuple[T.StructType, list[str]]] = {}
    for table in names:
        schema = trip_files.scan_schema(spark, tables.table_path(data_dir, table))
        alike.setdefault(schema.json(), (schema, []))[1].append(table)
    for text, (schema, members) in alike.items():
        # Named by its schema, a stream finds its checkpoint and batches again after a restart.
        name = f"schema-{hashlib.sha256(text.encode()).hexdigest()[:12]}-"
        yield name, schema, tables.tables_path(data_dir, members)


def stream_publish_trip_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Trip files published to a log as they land: the log's records, redeliveries counted once."""
    store = store or new_store(spark, "stream-publish")
    for name, schema, path in _files_alike(spark, data_dir, (tables.TRIP_RECORDS, *tables.MONTHLY_TRIP_RECORDS)):
        streaming.run_file_publication(spark, path, schema, tables.table_path(data_dir, tables.ZONE_LOOKUP),
                                       store.path("log"), store.path(f"_checkpoint-{name}files"))
    decoded = envelopes.decode_envelopes(event_log.spread(event_log.read_log(spark, store.path("log"))))
    # Equal records decode to equal fields, so a digest tells them apart once they are decoded, and the
    # envelopes themselves are not shuffled. The key is the event id, which is also in the value.
    return decoded.withColumn("_value", F.unhex(F.sha2("value", 256))).select(
        "_value", "event_id", "kind", "source_sha256", "source_row_number", "pickup_at", "dropoff_at", "pickup_zone_id",
        "dropoff_zone_id", "distance_milli_miles", "fare_cents", "reason_code", "detail").distinct().drop("_value")


def stream_source_files(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per trip file landing in the data folder: its replay counters, replayed as a stream.

    A file stream has one schema, so the files of each physical schema are a stream of their own,
    one after the other into the same store.
    """
    store = store or new_store(spark, "stream-files")
    for name, schema, path in _files_alike(spark, data_dir, tables.LANDING_TRIP_RECORDS):
        streaming.run_file_replay(spark, path, schema, tables.table_path(data_dir, tables.ZONE_LOOKUP), store,
                                  store.path(f"_checkpoint-{name}files"), name=name)
    return streaming.replayed_files(store)


def archive_event_log(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per topic, day and partition: what the archive of the log holds once all records are in it."""
    store = store or new_store(spark, "log-archive")
    streaming.run_archive(spark, tables.table_path(data_dir, tables.EVENT_LOG), store.path("archive"),
                          store.path("_checkpoint"))
    return streaming.archived_log(spark, store.path("archive")).groupBy("topic", "log_date", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"))
