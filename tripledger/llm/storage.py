"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the session's checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a stored table: computed once, safe from lost executors, of known size.

    Because the size is known, a join with the result is broadcast only below the session's
    ``spark.sql.autoBroadcastJoinThreshold`` and is a shuffle join beyond it.
    """
    path = shared_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of a few megabytes, whatever their lengths.

    The default batch of 64 MB is held several times over as Python objects by every worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
