"""Versions, names and codes shared by every job.

All of them are parameters of the jobs that use them; these are the defaults.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Identity and contract versions.
EVENT_ID_PREFIX = "nyc-yellow:v1:"
VALIDATION_POLICY_VERSION = "nyc-yellow-validation:v1"
ENVELOPE_VERSION = "raw-event:v1"
SOURCE_TYPE = "nyc-yellow"
SOURCE_SCHEMA_VERSION = "v1"

# Source wall clock.
SOURCE_TIME_ZONE = "America/New_York"

# Log topic and consumer groups.
TRIP_TOPIC = "trips.raw-events.v1"
ANALYTICS_GROUP = "analytics-consumer"
ALERTS_GROUP = "alerts-consumer"

# Envelope kinds.
KIND_TRIP = "TRIP"
KIND_REJECTION = "SOURCE_REJECTION"

# Columns every raw trip file must have.
REQUIRED_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
)

# Rejection reason codes of raw rows, in the order the checks run.
MISSING_PICKUP_TIMESTAMP = "MISSING_PICKUP_TIMESTAMP"
MISSING_DROPOFF_TIMESTAMP = "MISSING_DROPOFF_TIMESTAMP"
UNUSABLE_VALUE = "UNUSABLE_VALUE"
NONEXISTENT_LOCAL_TIMESTAMP = "NONEXISTENT_LOCAL_TIMESTAMP"
AMBIGUOUS_LOCAL_TIMESTAMP = "AMBIGUOUS_LOCAL_TIMESTAMP"
DROPOFF_BEFORE_PICKUP = "DROPOFF_BEFORE_PICKUP"
INVALID_PICKUP_ZONE = "INVALID_PICKUP_ZONE"
INVALID_DROPOFF_ZONE = "INVALID_DROPOFF_ZONE"
INVALID_DISTANCE = "INVALID_DISTANCE"
INVALID_FARE = "INVALID_FARE"

# Run states and outcomes.
CREATED, RUNNING, COMPLETED, FAILED, CANCELLED = (
    "CREATED", "RUNNING", "COMPLETED", "FAILED", "CANCELLED")
ACCEPTED, DUPLICATE, REJECTED = "ACCEPTED", "DUPLICATE", "REJECTED"

# Alert rule kinds, their parameter key and default threshold.
RULE_PARAMETERS = {
    "HIGH_FARE": ("threshold_cents", 10000),
    "LONG_DISTANCE": ("threshold_milli_miles", 50000),
    "UNUSUAL_DURATION": ("max_duration_seconds", 10800),
}

INT64_MAX = 9223372036854775807


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables and stream checkpoints: the session's checkpoint folder.

    Jobs write their tables and checkpoints below it, so that every executor and a restarted
    driver see them. It must be a shared file system on a cluster.
    """
    directory = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError("set spark.checkpoint.dir (SparkContext.setCheckpointDir) to a shared folder")
    return directory.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work folder, for one invocation of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
