"""Reports over the stored tables: pages, trends, range totals and reconciliation.

Each job takes a Spark session and a data folder holding the tables by name, and rebuilds the
stored tables it needs from the whole log in one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import catalog, consumers, ledger, stats
from tripledger.plans import log

UTC = dt.timezone.utc


class RangeError(ValueError):
    """A time range parameter is invalid."""


def _instant(value: dt.datetime) -> Column:
    return F.lit(value.astimezone(UTC).isoformat()).try_cast("timestamp")


def _stored(spark: SparkSession, data_dir: str):
    decided = log.decisions(spark, data_dir)
    return decided, ledger.stored_trips(decided)


def zone_hourly(spark: SparkSession, data_dir: str,
                start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC),
                end: dt.datetime = dt.datetime(2024, 12, 31, tzinfo=UTC),
                zone: int | None = None, limit: int = 500) -> DataFrame:
    """Per dataset, its hourly zone stats in [start, end), by hour then zone, first ``limit``."""
    if not start < end or (end - start) > dt.timedelta(days=366):
        raise RangeError("start must precede end by at most 366 days")
    if zone is not None and (not isinstance(zone, int) or zone < 1):
        raise RangeError("zone must be a positive integer")
    catalog.check_limit(limit, 1, 1000)
    _, trips = _stored(spark, data_dir)
    hourly = stats.hourly_zone_stats(trips)
    hourly = hourly.filter((F.col("pickup_hour_utc") >= _instant(start)) & (F.col("pickup_hour_utc") < _instant(end)))
    if zone is not None:
        hourly = hourly.filter(F.col("pickup_zone_id") == zone)
    known = log.datasets(spark, data_dir).select(F.col("id").alias("dataset_id"))
    status = catalog.dataset_status(log.datasets(spark, data_dir), log.runs(spark, data_dir))
    page = catalog.first_rows(hourly.join(known, "dataset_id", "left_semi"),
                              [F.col("pickup_hour_utc").asc(), F.col("pickup_zone_id").asc()], limit, ["dataset_id"])
    return page.join(status.select("dataset_id", F.col("has_completed_run").alias("dataset_complete")),
                     "dataset_id").select(
        "dataset_id", "position", "pickup_zone_id", "pickup_hour_utc", "trip_count", "total_distance_milli_miles",
        "total_fare_cents", "fare_observed_count", "dataset_complete")


def list_rejections(spark: SparkSession, data_dir: str, after: tuple | None = None, limit: int = 50) -> DataFrame:
    """Per dataset, its newest rejections as a keyset page, with a further-page flag."""
    catalog.check_limit(limit, 1, 200)
    stored = ledger.stored_rejections(log.decisions(spark, data_dir))
    known = log.datasets(spark, data_dir).select(F.col("id").alias("dataset_id"))
    page = catalog.keyset_page(stored.join(known, "dataset_id", "left_semi"),
                               ["rejected_at", "event_id", "validation_policy_version"], limit, after, ["dataset_id"])
    return page.select("dataset_id", "position", "event_id", "validation_policy_version", "rejected_at",
                       "source_row_number", "reason_code", "detail", "has_more")


def list_runs(spark: SparkSession, data_dir: str, dataset_id: str | None = None, state: str | None = None,
              after: tuple | None = None, limit: int = 50) -> DataFrame:
    """Keyset page of runs, newest first, with their live counters."""
    catalog.check_limit(limit, 1, 100)
    runs = log.runs(spark, data_dir)
    if dataset_id is not None:
        runs = runs.filter(F.col("dataset_id") == dataset_id)
    if state is not None:
        runs = runs.filter(F.col("state") == state)
    page = catalog.keyset_page(runs.select("id", "dataset_id", "state", "created_at"), ["created_at", "id"], limit, after)
    counters = stats.run_counters(page.select("id", "dataset_id", "state"), log.event_ledger(spark, data_dir))
    return page.withColumnRenamed("id", "run_id").join(counters.drop("dataset_id", "state"), "run_id").select(
        "position", "run_id", "dataset_id", "state", "created_at", "input_count", "accepted_count",
        "duplicate_count", "rejected_count", "has_more").orderBy("position")


def dataset_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: any completed run, and the latest run's state."""
    return catalog.dataset_status(log.datasets(spark, data_dir), log.runs(spark, data_dir))


def list_datasets(spark: SparkSession, data_dir: str, after: tuple | None = None, limit: int = 50) -> DataFrame:
    """Keyset page of datasets, newest first, with their status."""
    catalog.check_limit(limit, 1, 100)
    datasets = log.datasets(spark, data_dir)
    page = catalog.keyset_page(datasets, ["created_at", "id"], limit, after)
    status = catalog.dataset_status(page.select("id"), log.runs(spark, data_dir))
    return page.join(status.withColumnRenamed("dataset_id", "id"), "id").select(
        "position", "id", "source_type", "source_sha256", "source_schema_version", "filename", "source_size_bytes",
        "status", "created_at", "has_completed_run", "latest_run_state", "has_more").orderBy("position")


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dataset and UTC hour over all zones, ascending."""
    _, trips = _stored(spark, data_dir)
    return stats.hourly_trend(stats.hourly_zone_stats(trips))


def range_totals(spark: SparkSession, data_dir: str,
                 start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC),
                 end: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Totals of every dataset over [start, end), also in miles and dollars."""
    _, trips = _stored(spark, data_dir)
    return stats.range_totals(stats.hourly_zone_stats(trips), log.datasets(spark, data_dir),
                              _instant(start), _instant(end))


def reconcile_tables(outcomes: DataFrame, trips: DataFrame, rejections: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per dataset and check: the two figures that must agree, and whether they do."""
    per_outcome = outcomes.groupBy("dataset_id").agg(
        F.count_if(F.col("outcome") == config.ACCEPTED).alias("accepted"),
        F.count_distinct(F.when(F.col("outcome") == config.REJECTED, F.col("event_id"))).alias("rejected_events"))
    per_trip = trips.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("distance_milli_miles"), F.lit(0)).alias("distance"),
        F.coalesce(F.sum("fare_cents"), F.lit(0)).alias("fare"), F.count("fare_cents").alias("fares"))
    per_stat = hourly.groupBy("dataset_id").agg(
        F.sum("trip_count").alias("s_trips"), F.sum("total_distance_milli_miles").alias("s_distance"),
        F.sum("total_fare_cents").alias("s_fare"), F.sum("fare_observed_count").alias("s_fares"))
    per_rejection = rejections.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("stored_rejections"))
    joined = (per_outcome.join(per_trip, "dataset_id", "left").join(per_stat, "dataset_id", "left")
              .join(per_rejection, "dataset_id", "left"))
    checks = [
        ("trips", "accepted", "trips"), ("stats_trips", "trips", "s_trips"), ("distance", "distance", "s_distance"),
        ("fare", "fare", "s_fare"), ("fares_observed", "fares", "s_fares"),
        ("rejections", "rejected_events", "stored_rejections"),
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("check"),
                                 F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias("expected"),
                                 F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias("actual"))
                        for name, a, b in checks])
    rows = joined.select("dataset_id", F.explode(entries).alias("c")).select("dataset_id", "c.*")
    return rows.withColumn("ok", F.col("expected") == F.col("actual"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes, trips, rejections and hourly stats as the consumer stored them, checked against each other."""
    store = log.stored_analytics(spark, data_dir)
    return reconcile_tables(*[consumers.analytics_table(store, name)
                              for name in ("outcomes", "trips", "rejections", "hourly_stats")])


# Reference SQL of dataset_status over the datasets and replay_runs tables, for tests.
DATASET_STATUS_SQL = """
select d.id as dataset_id,
       coalesce((select bool_or(r.state = 'COMPLETED') from replay_runs r where r.dataset_id = d.id), false)
           as has_completed_run,
       (select r.state from replay_runs r where r.dataset_id = d.id order by r.created_at desc, r.id desc limit 1)
           as latest_run_state
from datasets d
"""

# Reference SQL of list_datasets (first page, 50 rows) over the same tables, for tests.
DATASET_PAGE_SQL = """
with status as (""" + DATASET_STATUS_SQL + """),
ranked as (
    select row_number() over (order by d.created_at desc, d.id desc) as position, d.*, s.has_completed_run,
           s.latest_run_state, count(*) over () as n
    from datasets d join status s on s.dataset_id = d.id
)
select cast(position as integer) as position, id, source_type, source_sha256, source_schema_version, filename,
       source_size_bytes, status, created_at, has_completed_run, latest_run_state, n > 50 as has_more
from ranked where position <= 50
"""
