"""Hourly zone statistics, their incremental merge, run counters and range reports.

Sums stay in 64-bit integers; with ANSI mode on, a sum beyond signed 64 bits fails the job
instead of wrapping. Hours are floored on epoch microseconds, so they are UTC hours whatever
the session time zone. Grouped aggregations combine map-side, so a hot zone or dataset is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import config

MICROS_PER_HOUR = 3_600_000_000


def utc_hour(instant: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hourly_zone_stats(trips: DataFrame, group: str = "dataset_id") -> DataFrame:
    """Trips, distance, fare and observed fares per ``group``, pickup zone and UTC hour."""
    return (trips.groupBy(F.col(group), F.col("pickup_zone_id"), utc_hour(F.col("pickup_at")).alias("pickup_hour_utc"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("distance_milli_miles").alias("total_distance_milli_miles"),
                 F.coalesce(F.sum("fare_cents"), F.lit(0).cast("bigint")).alias("total_fare_cents"),
                 F.count("fare_cents").alias("fare_observed_count")))


def merge_hourly_stats(stored: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Stored totals plus newly accepted trips, per bucket; new buckets are created.

    Equals ``hourly_zone_stats`` over all trips for any split of them.
    """
    keys = ["dataset_id", "pickup_zone_id", "pickup_hour_utc"]
    delta = hourly_zone_stats(new_trips)
    return sum_stats(stored.select(*keys, *_MEASURES).unionByName(delta.select(*keys, *_MEASURES)), keys)


_MEASURES = ("trip_count", "total_distance_milli_miles", "total_fare_cents", "fare_observed_count")


def sum_stats(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Re-sum partial statistics (for example per-batch deltas) per bucket."""
    return deltas.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in _MEASURES])


def negated(deltas: DataFrame) -> DataFrame:
    """Partial statistics that take back what ``deltas`` added."""
    return deltas.select(*[c for c in deltas.columns if c not in _MEASURES], *[(-F.col(m)).alias(m) for m in _MEASURES])


def outcome_counts(ledger: DataFrame) -> DataFrame:
    """Outcomes per run of the ledger: input, accepted, duplicate and rejected counts."""
    return ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("outcome") == config.ACCEPTED).alias("accepted_count"),
        F.count_if(F.col("outcome") == config.DUPLICATE).alias("duplicate_count"),
        F.count_if(F.col("outcome") == config.REJECTED).alias("rejected_count"))


def run_counters(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Live outcome counts of every run in ``runs``; zeros for a run without outcomes."""
    counts = outcome_counts(ledger)
    measures = ["input_count", "accepted_count", "duplicate_count", "rejected_count"]
    joined = runs.select(F.col("id").alias("run_id"), "dataset_id", "state").join(counts, "run_id", "left")
    return joined.select("run_id", "dataset_id", "state",
                         *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures])


def hourly_trend(stats: DataFrame) -> DataFrame:
    """Trips per dataset and UTC hour over all zones, in ascending hour order."""
    return (stats.groupBy("dataset_id", "pickup_hour_utc").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
            .orderBy("dataset_id", "pickup_hour_utc"))


def range_totals(stats: DataFrame, datasets: DataFrame, start: Column, end: Column) -> DataFrame:
    """Totals per dataset over buckets with start <= hour < end; zeros without buckets."""
    in_range = stats.filter((F.col("pickup_hour_utc") >= start) & (F.col("pickup_hour_utc") < end))
    totals = in_range.groupBy("dataset_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in _MEASURES],
        F.count_distinct("pickup_zone_id").alias("zone_count"))
    measures = list(_MEASURES) + ["zone_count"]
    joined = datasets.select(F.col("id").alias("dataset_id")).join(totals, "dataset_id", "left")
    zeroed = joined.select("dataset_id", *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures])
    return zeroed.withColumn("miles", F.col("total_distance_milli_miles") / F.lit(1000.0)).withColumn(
        "dollars", F.col("total_fare_cents") / F.lit(100.0))
