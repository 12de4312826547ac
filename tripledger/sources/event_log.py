"""The keyed trip log and the consumer positions, as batch or stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import config, schemas
from tripledger.sources import tables
from tripledger.sources.store import COMPRESSION


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Log records (topic, partition, offset, key, value, timestamp, timestampType) as a batch."""
    return spark.read.schema(schemas.LOG_RECORD).parquet(path)


def spread(records: DataFrame) -> DataFrame:
    """Log records spread over the cluster for decoding."""
    return tables.spread(records, "partition", "offset")


def instant(time: dt.datetime) -> Column:
    """A point in time as a literal, whatever the session's time zone; a time without a zone is UTC."""
    if time.tzinfo is None:
        time = time.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(round((time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
                                          / dt.timedelta(microseconds=1))))


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               since: dt.datetime | None = None) -> DataFrame:
    """The same records as a stream over a folder of log files, or only those from ``since`` on."""
    reader = spark.readStream.schema(schemas.LOG_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(path)
    return records if since is None else records.filter(F.col("timestamp") >= instant(since))


def unconsumed(records: DataFrame, offsets: DataFrame, group: str = config.ANALYTICS_GROUP,
               topic: str = config.TRIP_TOPIC) -> DataFrame:
    """Records of ``topic`` at or after the group's committed offset of their partition.

    A partition without a committed position is read from its earliest record.
    """
    committed = F.broadcast(offsets.filter((F.col("consumer_group") == group) & (F.col("topic") == topic))
                            .groupBy("partition").agg(F.max("committed_offset").alias("_committed")))
    return (records.filter(F.col("topic") == topic).join(committed, "partition", "left")
            .filter(F.col("_committed").isNull() | (F.col("offset") >= F.col("_committed")))
            .select(*[f.name for f in schemas.LOG_RECORD.fields]))


# Partitions of the trip topic when a job publishes to it.
DEFAULT_LOG_PARTITIONS = 6
LOG_APPEND_TIME = 1


def end_offset(spark: SparkSession, path: str) -> int:
    """One past the highest offset already in the log folder, or 0 for a new log."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return 0
    top = read_log(spark, path).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def append_records(spark: SparkSession, keyed: DataFrame, path: str, topic: str = config.TRIP_TOPIC,
                   partitions: int = DEFAULT_LOG_PARTITIONS) -> None:
    """Append (key, value) rows to the log folder at ``path``, as a producer would.

    The partition is a hash of the key, so one key always lands in one partition. Offsets
    start after the log's current end and rise in write order; they are unique in the topic
    and may have gaps, as a log's offsets may. A repeated append is a redelivery, which the
    consumers absorb.
    """
    base = end_offset(spark, path)
    records = keyed.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        "key", "value", F.current_timestamp().alias("timestamp"),
        F.lit(LOG_APPEND_TIME).cast("int").alias("timestampType"))
    records.write.mode("append").option("compression", COMPRESSION).parquet(path)
