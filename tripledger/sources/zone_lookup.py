"""The approved zone lookup, validated before use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_HEADERS = ("LocationID", "Borough", "Zone", "service_zone")


class ZoneLookupError(ValueError):
    """The lookup file is missing, changed, or malformed."""


def _read(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        table = spark.read.option("header", True).option("inferSchema", False).csv(path)
        # A byte-order mark stays glued to the first header.
        return table.toDF(*[name.lstrip("﻿") for name in table.columns])
    return spark.read.parquet(path)


def file_sha256(spark: SparkSession, path: str) -> list[str]:
    """SHA-256 of each file under ``path`` (one value for a single file)."""
    rows = spark.read.format("binaryFile").load(path).select(F.sha2("content", 256).alias("h")).collect()
    return [row.h for row in rows]


def load_zone_lookup(spark: SparkSession, path: str, allowed_sha256: Iterable[str] | None = None) -> DataFrame:
    """zone_id, borough, zone, service_zone of the approved zones.

    Fails when pins are given and the file matches none of them, when a header is missing,
    when there is no row, or when a LocationID is not an integer of at least 1 or repeats.
    Text values are kept as given.
    """
    if allowed_sha256 is not None:
        pins = {pin.lower() for pin in allowed_sha256}
        hashes = file_sha256(spark, path)
        if not hashes or any(h not in pins for h in hashes):
            raise ZoneLookupError("zone lookup checksum does not match any pinned value")
    table = _read(spark, path)
    missing = sorted(set(REQUIRED_HEADERS) - set(table.columns))
    if missing:
        raise ZoneLookupError("zone lookup is missing headers: " + ", ".join(missing))
    zones = table.select(
        F.col("LocationID").alias("raw_id"),
        F.col("LocationID").cast("string").try_cast("int").alias("zone_id"),
        F.col("Borough").cast("string").alias("borough"),
        F.col("Zone").cast("string").alias("zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )
    whole = F.col("raw_id").cast("string").rlike(r"^\s*[+-]?[0-9]+\s*$")
    stats = zones.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("zone_id").isNull() | ~whole | (F.col("zone_id") < 1)).alias("bad"),
        F.count_distinct("zone_id").alias("distinct"),
    ).first()
    if stats.rows == 0:
        raise ZoneLookupError("zone lookup has no rows")
    if stats.bad:
        raise ZoneLookupError(f"zone lookup has {stats.bad} ids that are not integers of at least 1")
    if stats.distinct != stats.rows:
        raise ZoneLookupError("zone lookup has repeated ids")
    return zones.drop("raw_id")
