"""Normalization of raw trip rows into canonical trips or rejections.

Input rows carry ``source_sha256``, ``source_row_number`` and the six raw columns, each with
the physical type of its file. Every check is a built-in expression; the zone lookup is the
only join, and it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import config
from tripledger.functions import checks
from tripledger.operators.joins import small_dimension
from tripledger.sources.tables import keep_compiled

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
PU_ZONE, DO_ZONE = "PULocationID", "DOLocationID"
DISTANCE, FARE = "trip_distance", "fare_amount"

CANONICAL_COLUMNS = (
    "event_id", "source_sha256", "source_row_number", "reason_code", "detail", "pickup_at",
    "dropoff_at", "pickup_zone_id", "dropoff_zone_id", "distance_milli_miles", "fare_cents",
    "validation_policy_version",
)


def assign_event_ids(rows: DataFrame, prefix: str = config.EVENT_ID_PREFIX) -> DataFrame:
    """Add ``event_id``: SHA-256 of prefix, lower-case file hash and row number."""
    return rows.withColumn("event_id", checks.event_id(F.col("source_sha256"), F.col("source_row_number"), prefix))


def with_time_checks(rows: DataFrame, time_zone: str) -> DataFrame:
    """Add ``pickup`` and ``dropoff`` checks of the two wall-clock columns."""
    staged = checks.with_localized(rows, PICKUP, "pickup", config.MISSING_PICKUP_TIMESTAMP, time_zone)
    return checks.with_localized(staged, DROPOFF, "dropoff", config.MISSING_DROPOFF_TIMESTAMP, time_zone)


def with_amount_checks(rows: DataFrame) -> DataFrame:
    """Add ``distance`` (milli-miles, required, not negative) and ``fare`` (cents, nullable)."""
    staged = checks.with_fixed_point(rows, DISTANCE, "distance", 3, config.INVALID_DISTANCE,
                                     required=True, non_negative=True)
    return checks.with_fixed_point(staged, FARE, "fare", 2, config.INVALID_FARE, required=False, non_negative=False)


def _approved(zones: DataFrame, alias: str) -> DataFrame:
    return small_dimension(zones.select(F.col("zone_id").cast("bigint").alias(alias)).distinct())


def _with_zone_checks(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pu`` and ``do`` structs (value, reason_code, detail) after the lookup check."""
    staged = checks.with_zone_candidate(rows, PU_ZONE, "_pu", config.INVALID_PICKUP_ZONE, required=True)
    staged = checks.with_zone_candidate(staged, DO_ZONE, "_do", config.INVALID_DROPOFF_ZONE, required=False)
    staged = staged.join(_approved(zones, "_pu_known"), F.col("_pu.value") == F.col("_pu_known"), "left")
    staged = staged.join(_approved(zones, "_do_known"), F.col("_do.value") == F.col("_do_known"), "left")

    def resolved(name: str, known: str, code: str) -> Column:
        candidate = F.col(name)
        absent = candidate["reason_code"].isNull() & candidate["text"].isNotNull() & F.col(known).isNull()
        reason = F.coalesce(candidate["reason_code"], F.when(absent, F.lit(code)))
        detail = F.coalesce(candidate["detail"], F.when(absent, F.concat(
            F.lit("zone "), candidate["text"], F.lit(" is not in the approved lookup"))))
        return checks.checked(F.when(reason.isNull(), candidate["value"].cast("int")), reason, detail)

    return (staged.withColumn("pu", resolved("_pu", "_pu_known", config.INVALID_PICKUP_ZONE))
            .withColumn("do", resolved("_do", "_do_known", config.INVALID_DROPOFF_ZONE))
            .drop("_pu", "_do", "_pu_known", "_do_known"))


def _long_form(rows: DataFrame, pairs: list[tuple[str, Column]], value_name: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(name).alias("column"), check.alias("check")) for name, check in pairs])
    return rows.select("source_sha256", "source_row_number", F.explode(entries).alias("entry")).select(
        "source_sha256", "source_row_number", F.col("entry.column").alias("column"),
        F.col("entry.check.value").alias(value_name), F.col("entry.check.reason_code").alias("reason_code"),
        F.col("entry.check.detail").alias("detail"))


def localize_timestamps(rows: DataFrame, time_zone: str = config.SOURCE_TIME_ZONE) -> DataFrame:
    """One row per source row and time column ('pickup', 'dropoff'): UTC instant or reason."""
    staged = with_time_checks(rows, time_zone)
    return _long_form(staged, [("pickup", F.col("pickup")), ("dropoff", F.col("dropoff"))], "utc")


def to_fixed_point(rows: DataFrame) -> DataFrame:
    """One row per source row and amount ('distance' in milli-miles, 'fare' in cents)."""
    staged = with_amount_checks(rows)
    return _long_form(staged, [("distance", F.col("distance")), ("fare", F.col("fare"))], "value")


def validate_zones(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per source row and zone column ('pickup', 'dropoff'): zone id or reason."""
    checked = _with_zone_checks(rows, zones)
    return _long_form(checked, [("pickup", F.col("pu")), ("dropoff", F.col("do"))], "zone_id")


def normalize_trips(rows: DataFrame, zones: DataFrame, time_zone: str = config.SOURCE_TIME_ZONE,
                    policy_version: str = config.VALIDATION_POLICY_VERSION,
                    prefix: str = config.EVENT_ID_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row as a canonical trip or as a rejection with the first failing check.

    Order: pickup time, dropoff time, dropoff before pickup (in UTC), pickup zone, dropoff
    zone, distance, fare. Accepted rows have null reason and detail; rejected rows have the
    six trip fields null. Columns named in ``keep`` (such as the source path) pass through.
    """
    staged = with_amount_checks(with_time_checks(assign_event_ids(keep_compiled(rows), prefix), time_zone))
    staged = _with_zone_checks(staged, zones)
    reversed_times = (F.col("pickup.reason_code").isNull() & F.col("dropoff.reason_code").isNull()
                      & (F.col("dropoff.value") < F.col("pickup.value")))
    order = [
        (F.col("pickup.reason_code"), F.col("pickup.detail")),
        (F.col("dropoff.reason_code"), F.col("dropoff.detail")),
        (F.when(reversed_times, F.lit(config.DROPOFF_BEFORE_PICKUP)),
         F.when(reversed_times, F.lit("dropoff precedes pickup"))),
        (F.col("pu.reason_code"), F.col("pu.detail")),
        (F.col("do.reason_code"), F.col("do.detail")),
        (F.col("distance.reason_code"), F.col("distance.detail")),
        (F.col("fare.reason_code"), F.col("fare.detail")),
    ]
    staged = staged.withColumn("_reason", F.coalesce(*[code for code, _ in order]))
    ok = F.col("_reason").isNull()
    return staged.select(
        "event_id", "source_sha256", "source_row_number", F.col("_reason").alias("reason_code"),
        F.when(~ok, F.coalesce(*[message for _, message in order])).alias("detail"),
        F.when(ok, F.col("pickup.value")).alias("pickup_at"),
        F.when(ok, F.col("dropoff.value")).alias("dropoff_at"),
        F.when(ok, F.col("pu.value")).alias("pickup_zone_id"),
        F.when(ok, F.col("do.value")).alias("dropoff_zone_id"),
        F.when(ok, F.col("distance.value")).alias("distance_milli_miles"),
        F.when(ok, F.col("fare.value")).alias("fare_cents"),
        F.lit(policy_version).alias("validation_policy_version"),
        *keep,
    )


def accepted(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("reason_code").isNull())


def rejected(normalized: DataFrame) -> DataFrame:
    return normalized.filter(F.col("reason_code").isNotNull())
