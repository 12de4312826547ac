"""The analytics consumer's decisions: contract check, run gate, claims, outcomes, dead letters.

Everything is decided per log record in one DataFrame (the decision table); the stored tables
(outcome ledger, trips, rejections, dead letters) are projections of it.

Arrival order is (timestamp, partition, offset). "First per key" is computed as a grouped
minimum joined back to the records, not as a window: the aggregation combines map-side, and a
key that holds a large share of the records neither lands whole in one sort nor in one task of
the join, which adaptive execution splits when skewed.

All records of one event, in whatever runs, decide each other and no other event's. So a later batch
decides again only the events it brings records of, from what is stored of them (``operators/consumers``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import config
from tripledger.functions.checks import is_lower_hex_sha256
from tripledger.operators import envelopes
from tripledger.operators.joins import small_dimension

IDS, SOURCE_HASH, TIMES, ZONE_OR_DISTANCE, REJECTION_FIELDS = (
    "IDS", "SOURCE_HASH", "TIMES", "ZONE_OR_DISTANCE", "REJECTION_FIELDS")
RUN_NOT_RUNNABLE, SOURCE_MISMATCH = "RUN_NOT_RUNNABLE", "SOURCE_MISMATCH"
CLAIM, RETRY, GATE_FAILED = "CLAIM", "RETRY", "GATE_FAILED"

FAILURE_REASONS = {
    envelopes.DECODE: "the record is no JSON object with the fields and types of an envelope",
    envelopes.UNSUPPORTED_VERSION: "this consumer reads another envelope version",
    envelopes.WRONG_BODY: "the kind announces one body and the envelope holds another, both or none",
    envelopes.UNKNOWN_KIND: "the kind is neither a trip nor a rejection",
    envelopes.MISSING_TRIP: "the envelope announces a trip and holds none",
    IDS: "a dataset, a run or a well-formed event id is missing",
    SOURCE_HASH: "the trip does not name the hash of its source file",
    TIMES: "the trip lacks a time or ends before it begins",
    ZONE_OR_DISTANCE: "the trip has no positive pickup zone or a negative distance",
    REJECTION_FIELDS: "the rejection names no reason or no policy of this ledger",
    RUN_NOT_RUNNABLE: "no open run of this dataset has the record's run id",
    SOURCE_MISMATCH: "the trip comes from another file than its dataset",
}

POSITION = ("topic", "partition", "offset")


def arrival_order() -> Column:
    return F.struct(F.col("timestamp").alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o"))


def failure_reason(failure: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in FAILURE_REASONS.items() for x in kv])
    return F.concat(failure, F.lit(": "), F.coalesce(mapping[failure], F.lit("unprocessable record")))


def contract_error(decoded: DataFrame) -> Column:
    """The contract check of a decoded event; null when it passes."""
    ids_bad = (F.col("dataset_id") == "") | (F.col("run_id") == "") | ~is_lower_hex_sha256(F.col("event_id"))
    trip_error = (
        F.when(ids_bad, F.lit(IDS))
        .when(~is_lower_hex_sha256(F.col("source_sha256")), F.lit(SOURCE_HASH))
        .when(F.col("pickup_at").isNull() | F.col("dropoff_at").isNull()
              | (F.col("dropoff_at") < F.col("pickup_at")), F.lit(TIMES))
        .when((F.col("pickup_zone_id") <= 0) | (F.coalesce(F.col("dropoff_zone_id"), F.lit(1)) <= 0)
              | (F.col("distance_milli_miles") < 0), F.lit(ZONE_OR_DISTANCE))
    )
    rejection_error = (
        F.when(ids_bad, F.lit(IDS))
        .when((F.col("reason_code") == "") | (F.col("validation_policy_version") == ""), F.lit(REJECTION_FIELDS))
    )
    return F.when(F.col("error").isNull(), F.when(F.col("kind") == config.KIND_TRIP, trip_error)
                  .otherwise(rejection_error))


def validate_events(decoded: DataFrame) -> DataFrame:
    """Decoded events with ``contract_error``; ``valid`` is true exactly when it is null."""
    return decoded.withColumn("contract_error", contract_error(decoded)).withColumn(
        "valid", F.col("error").isNull() & F.col("contract_error").isNull())


def admit_events(validated: DataFrame, runs: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add ``gate_error`` and ``admitted`` to valid events, from the run and dataset catalogs.

    RUN_NOT_RUNNABLE when the run is unknown, not RUNNING, or of another dataset; then, for
    trips, SOURCE_MISMATCH when the dataset is unknown or its source hash differs.
    """
    run_side = small_dimension(runs.select(
        F.col("id").alias("_run_id"), F.col("dataset_id").alias("_run_dataset"), F.col("state").alias("_run_state")))
    dataset_side = small_dimension(datasets.select(
        F.col("id").alias("_ds_id"), F.col("source_sha256").alias("_ds_sha")))
    joined = (validated.join(run_side, F.col("run_id") == F.col("_run_id"), "left")
              .join(dataset_side, F.col("dataset_id") == F.col("_ds_id"), "left"))
    runnable = (F.col("_run_id").isNotNull() & (F.col("_run_state") == config.RUNNING)
                & (F.col("_run_dataset") == F.col("dataset_id")))
    source_ok = F.col("_ds_id").isNotNull() & (F.col("_ds_sha") == F.col("source_sha256"))
    gate = (F.when(~F.col("valid"), F.lit(None))
            .when(~runnable, F.lit(RUN_NOT_RUNNABLE))
            .when((F.col("kind") == config.KIND_TRIP) & ~source_ok, F.lit(SOURCE_MISMATCH)))
    return (joined.withColumn("gate_error", gate)
            .withColumn("admitted", F.col("valid") & F.col("gate_error").isNull())
            .drop("_run_id", "_run_dataset", "_run_state", "_ds_id", "_ds_sha"))


def gate(records: DataFrame, runs: DataFrame, datasets: DataFrame,
         versions: Sequence[str] = (config.ENVELOPE_VERSION,), turn: int = 0) -> DataFrame:
    """Decode, contract check and run gate of every record: a narrow step without a shuffle.

    Its result feeds ``decide``, which joins it with aggregates of itself. Write it out (or
    otherwise materialize it) first: the decoding expressions are costly, and the optimizer
    would otherwise repeat them in every branch of those joins and in pushed-down filters.

    ``subject`` is what a record shares with those that can change its decision: the event, or for a
    record without a valid one its own position. Records of a higher ``turn`` come after all others.
    """
    admitted = admit_events(validate_events(envelopes.decode_envelopes(records, versions)), runs, datasets)
    # Past this point only dead letters need the payload, and only its hash (of empty bytes for a
    # null value), so the raw bytes are not carried into the stored decisions.
    return admitted.withColumn(
        "payload_sha256", F.sha2(F.coalesce(F.col("value"), F.lit(b"").cast("binary")), 256)).drop("value").withColumn(
        "subject", F.when(F.col("valid"), F.col("event_id")).otherwise(F.concat_ws("/", *POSITION))).withColumn(
        "turn", F.lit(turn))


def for_decisions(gated: DataFrame) -> DataFrame:
    """Gated records with the message key and payload hash of refused ones only.

    Only dead letters show them, and an admitted record is a claim or a retry, never a dead letter. Without
    them a record takes little more than half the room wherever it is written or shuffled.
    """
    refused = ~F.coalesce(F.col("admitted"), F.lit(False))
    return gated.withColumns({name: F.when(refused, F.col(name)) for name in ("key", "payload_sha256")})


def decide(gated: DataFrame) -> DataFrame:
    """The decision of every gated log record of the analytics consumer.

    Adds to the gated record: ``role`` (CLAIM, RETRY, GATE_FAILED, null when invalid),
    ``outcome`` (ACCEPTED, DUPLICATE, REJECTED on claims), ``first`` (the claim that is stored as its
    dataset's trip or rejection) and ``failure`` (why it is quarantined, else null).
    """
    staged = gated.withColumn("_order", F.struct("turn", "timestamp", "partition", "offset", "topic"))
    pairs = (staged.filter(F.col("valid")).groupBy("run_id", "event_id")
             .agg(F.min(F.when(F.col("admitted"), F.col("_order"))).alias("_claim_order")))
    staged = staged.join(pairs, ["run_id", "event_id"], "left")
    role = (F.when(~F.col("valid"), F.lit(None))
            .when(F.col("admitted") & (F.col("_order") == F.col("_claim_order")), F.lit(CLAIM))
            .when(F.col("_claim_order").isNotNull() & (F.col("_order") > F.col("_claim_order")), F.lit(RETRY))
            .otherwise(F.lit(GATE_FAILED)))
    # A dataset stores an event's trip once, and its rejection once per policy.
    staged = staged.withColumn("role", role).withColumn(
        "_policy", F.coalesce("validation_policy_version", F.lit("")))
    once = ["dataset_id", "event_id", "_policy"]
    firsts = staged.filter(F.col("role") == CLAIM).groupBy(*once).agg(F.min("_order").alias("_first_order"))
    staged = staged.join(firsts, once, "left").withColumn(
        "first", F.coalesce((F.col("role") == CLAIM) & (F.col("_order") == F.col("_first_order")), F.lit(False)))
    outcome = (F.when(F.col("role").isNull() | (F.col("role") != CLAIM), F.lit(None))
               .when(F.col("kind") == config.KIND_REJECTION, F.lit(config.REJECTED))
               .when(F.col("first"), F.lit(config.ACCEPTED)).otherwise(F.lit(config.DUPLICATE)))
    failure = F.coalesce(F.col("error"), F.col("contract_error"),
                         F.when(F.col("role") == GATE_FAILED, F.col("gate_error")))
    return (staged.withColumn("outcome", outcome).withColumn("failure", failure)
            .drop("_claim_order", "_first_order", "_policy", "_order"))


def outcome_ledger(decisions: DataFrame) -> DataFrame:
    """One row per claimed (run_id, event_id): dataset, outcome, reason, claiming position."""
    return decisions.filter(F.col("role") == CLAIM).select(
        "run_id", "event_id", "dataset_id", "outcome",
        F.when(F.col("outcome") == config.REJECTED, F.col("reason_code")).alias("reason_code"),
        "topic", "partition", "offset", F.col("timestamp").alias("claimed_at"))


def stored_trips(decisions: DataFrame) -> DataFrame:
    """One row per (dataset_id, event_id) accepted, with the claiming record's trip fields."""
    return decisions.filter(F.col("outcome") == config.ACCEPTED).select(
        "dataset_id", "event_id", "run_id", "source_row_number", "pickup_at", "dropoff_at",
        "pickup_zone_id", "dropoff_zone_id", "distance_milli_miles", "fare_cents",
        "topic", "partition", "offset", F.col("timestamp").alias("claimed_at"))


def stored_rejections(decisions: DataFrame) -> DataFrame:
    """One row per (dataset, event, policy) rejected: the first claiming record's fields."""
    return decisions.filter((F.col("outcome") == config.REJECTED) & F.col("first")).select(
        "dataset_id", "event_id", "validation_policy_version", "source_row_number", "reason_code", "detail",
        F.col("timestamp").alias("rejected_at"))


def dead_letters(decisions: DataFrame, group: str = config.ANALYTICS_GROUP) -> DataFrame:
    """The quarantined positions: key text, payload hash (of empty bytes for a null value), reason.

    ``decisions`` carry the payload hash computed by ``gate``.
    """
    return decisions.filter(F.col("failure").isNotNull()).select(
        F.lit(group).alias("consumer_group"), "topic", "partition", "offset",
        F.col("key").cast("string").alias("message_key"),
        "payload_sha256", failure_reason(F.col("failure")).alias("reason"), "failure", "subject")
