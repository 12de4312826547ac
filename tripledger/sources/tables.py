"""Tables of a data folder: one Parquet file or folder per table, named after the table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_RECORDS_TEXT = "trip_records_text"
LANDING_TRIP_RECORDS = ("trip_records", "trip_records_jan", "trip_records_feb")
MONTHLY_TRIP_RECORDS = ("trip_records_jan", "trip_records_feb", "trip_records_mar")
ZONE_LOOKUP = "zone_lookup"
EVENT_LOG = "event_log"
DATASETS = "datasets"
REPLAY_RUNS = "replay_runs"
RUN_REQUESTS = "run_requests"
ALERT_RULES = "alert_rules"
RULE_CHANGES = "rule_changes"
CONSUMER_OFFSETS = "consumer_offsets"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def tables_path(data_dir: str, names: Iterable[str]) -> str:
    """One path, with a glob, that names several tables."""
    return f"{data_dir.rstrip('/')}/{{{','.join(f'{name}.parquet' for name in names)}}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream accepts: a folder as is, a single file as a glob in its folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


# Bytes of a generated method above which the JVM interprets it instead of compiling it.
_LARGEST_COMPILED_METHOD = 8000


def keep_compiled(rows: DataFrame) -> DataFrame:
    """``rows``, in whose session steps of many expressions run as several small methods.

    Spark would otherwise fuse such a step into one method that is too long for the JVM to compile.
    """
    name, conf = "spark.sql.codegen.hugeMethodLimit", rows.sparkSession.conf
    if int(conf.get(name)) > _LARGEST_COMPILED_METHOD:
        conf.set(name, _LARGEST_COMPILED_METHOD)
    return rows


def spread(rows: DataFrame, *identity: str) -> DataFrame:
    """Rows spread over at least the cluster's default parallelism before CPU-heavy steps.

    A small input packed into few splits would otherwise be decoded or normalized by a few
    tasks. A large input already has more partitions and is left as it is, without a shuffle.
    Rows are dealt by the hash of their ``identity`` columns: dealing them in turn would first sort all
    rows of a split in memory.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism, *identity)
