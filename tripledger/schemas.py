"""Explicit schemas of the log records, envelopes and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

LOG_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Envelope body fields: canonical key, column name, JSON type. Times travel as RFC 3339 text.
TRIP_FIELDS = (
    ("DatasetID", "dataset_id", T.StringType()),
    ("RunID", "run_id", T.StringType()),
    ("EventID", "event_id", T.StringType()),
    ("SourceSHA256", "source_sha256", T.StringType()),
    ("SourceRowNumber", "source_row_number", T.LongType()),
    ("PickupAt", "pickup_at", T.StringType()),
    ("DropoffAt", "dropoff_at", T.StringType()),
    ("PickupZoneID", "pickup_zone_id", T.IntegerType()),
    ("DropoffZoneID", "dropoff_zone_id", T.IntegerType()),
    ("DistanceMilliMiles", "distance_milli_miles", T.LongType()),
    ("FareCents", "fare_cents", T.LongType()),
)
REJECTION_FIELDS = (
    ("DatasetID", "dataset_id", T.StringType()),
    ("RunID", "run_id", T.StringType()),
    ("EventID", "event_id", T.StringType()),
    ("SourceRowNumber", "source_row_number", T.LongType()),
    ("ReasonCode", "reason_code", T.StringType()),
    ("Detail", "detail", T.StringType()),
    ("ValidationPolicyVersion", "validation_policy_version", T.StringType()),
)
ENVELOPE_KEYS = ("schema_version", "kind", "trip", "rejection")

ENVELOPE = T.StructType([
    T.StructField("schema_version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("trip", T.StructType([T.StructField(k, t) for k, _, t in TRIP_FIELDS])),
    T.StructField("rejection", T.StructType([T.StructField(k, t) for k, _, t in REJECTION_FIELDS])),
    T.StructField("_corrupt_record", T.StringType()),
])

DECODED_COLUMNS = (
    "topic", "partition", "offset", "kind", "dataset_id", "run_id", "event_id", "source_sha256",
    "source_row_number", "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id",
    "distance_milli_miles", "fare_cents", "reason_code", "detail", "validation_policy_version", "error",
)

TRIP_COLUMNS = (
    "dataset_id", "event_id", "run_id", "source_row_number", "pickup_at", "dropoff_at",
    "pickup_zone_id", "dropoff_zone_id", "distance_milli_miles", "fare_cents",
)

STATS_COLUMNS = (
    "dataset_id", "pickup_zone_id", "pickup_hour_utc", "trip_count", "total_distance_milli_miles",
    "total_fare_cents", "fare_observed_count",
)


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "date": T.DateType(), "binary": T.BinaryType(),
}


def columns(spec: str) -> T.StructType:
    """A schema from 'name type, ...' with simple types, without needing a Spark session."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


# Stored tables of the analytics consumer and of replays (without the batch column).
OUTCOMES = columns(
    "run_id string, event_id string, dataset_id string, outcome string, reason_code string, "
    "topic string, partition int, offset bigint, claimed_at timestamp")
TRIPS = columns(
    "dataset_id string, event_id string, run_id string, source_row_number bigint, pickup_at timestamp, "
    "dropoff_at timestamp, pickup_zone_id int, dropoff_zone_id int, distance_milli_miles bigint, "
    "fare_cents bigint, topic string, partition int, offset bigint, claimed_at timestamp")
REJECTIONS = columns(
    "dataset_id string, event_id string, validation_policy_version string, source_row_number bigint, "
    "reason_code string, detail string, rejected_at timestamp")
DEAD_LETTERS = columns(
    "consumer_group string, topic string, partition int, offset bigint, message_key string, "
    "payload_sha256 string, reason string, failure string")
HOURLY_STATS = columns(
    "dataset_id string, pickup_zone_id int, pickup_hour_utc timestamp, trip_count bigint, "
    "total_distance_milli_miles bigint, total_fare_cents bigint, fare_observed_count bigint")
ALERTS = columns(
    "alert_id string, event_id string, rule_id string, rule_version int, dataset_id string, payload string, "
    "created_at timestamp")
ALERT_OUTCOMES = columns(
    "consumer_group string, topic string, partition int, offset bigint, outcome string")
DATASETS = columns(
    "id string, source_type string, source_sha256 string, source_schema_version string, filename string, "
    "source_size_bytes bigint, status string, created_at timestamp")
RUNS = columns(
    "id string, dataset_id string, state string, started_at timestamp, finished_at timestamp, "
    "input_count bigint, accepted_count bigint, duplicate_count bigint, rejected_count bigint, "
    "created_at timestamp")
# What the analytics consumer decides about a log record.
VERDICT = columns("role string, first boolean, outcome string, failure string")
