"""One batch of each log consumer, written into a table store.

The batch jobs, ``foreachBatch`` of the streams, and restarts all call these functions. All tables of
a batch appear together once it is done, and a batch that is done is not taken in again.

The analytics tables do not depend on how the log is cut into batches, nor on the order in which these
arrive. An event's records decide each other, so a batch decides its events again together with what is
stored of them. Where an earlier decision no longer holds, the event's stored rows are withdrawn and
written anew, and the hourly statistics get the difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger import config, schemas
from tripledger.operators import corrections, envelopes, ledger, rules, stats
from tripledger.operators.joins import small_dimension
from tripledger.sources.store import BATCH, BUCKET, TableStore

ANALYTICS_TABLES = {
    "outcomes": schemas.OUTCOMES,
    "trips": schemas.TRIPS,
    "rejections": schemas.REJECTIONS,
    "dead_letters": schemas.DEAD_LETTERS,
    "hourly_stats": schemas.HOURLY_STATS,
}
ALERT_TABLES = {
    "alerts": schemas.ALERTS,
    "alert_outcomes": schemas.ALERT_OUTCOMES,
    "alert_dead_letters": schemas.DEAD_LETTERS,
}
_KEYS = ["dataset_id", "pickup_zone_id", "pickup_hour_utc"]
_SUBJECT = T.StructField("subject", T.StringType())
_BUCKET = T.StructField(BUCKET, T.IntegerType())
_VERDICT = ("role", "outcome", "first")


def _stored_decisions(store: TableStore, batch: str, arrived: DataFrame, again: bool) -> DataFrame | None:
    """What earlier batches decided about the subjects of ``arrived``, with the batch; None if nothing.

    A record taken in ``again`` may have had another subject when it could not be read.
    """
    if not store.exists("decisions"):
        return None
    # The columns of arrived records and what ``decide`` adds to them.
    schema = T.StructType([*arrived.schema.fields, *schemas.VERDICT.fields, _BUCKET])
    stored = corrections.live(store, "decisions", schema, "subject", exclude_batch=batch, with_batch=True)
    subjects = arrived.select("subject")
    if again:
        subjects = subjects.union(arrived.select(F.concat_ws("/", *ledger.POSITION)))
    found = corrections.matching(stored, subjects, ["subject"]).drop(BUCKET)
    return None if found.isEmpty() else found


def _merged(store: TableStore, arrived: DataFrame, stored: DataFrame, batch: str,
            again: bool) -> tuple[DataFrame, DataFrame | None]:
    """(decisions to store, earlier decisions to withdraw if any) after deciding both inputs together.

    A position met before is not a new record, unless it is taken in ``again`` to replace its earlier
    decision. Subjects whose stored decisions all hold only get the new ones; the others are withdrawn and
    written anew as a whole.
    """
    position = list(ledger.POSITION)
    known = stored.select(*arrived.columns, F.struct(BATCH, *_VERDICT).alias("before"))
    replaced = known.join(arrived.select(*position), position, "left_semi").select(*known.columns) if again else None
    if again:
        known = known.join(arrived.select(*position), position, "left_anti").select(*known.columns)
        new = arrived
    else:
        new = arrived.join(stored.select(*position), position, "left_anti")
    both = known.unionByName(new.withColumn("before", F.lit(None).cast(known.schema["before"].dataType)))
    store.write("reviewed", ledger.decide(both), batch)
    reviewed = store.read_batch("reviewed", batch)
    was_stored, holds = F.col("before").isNotNull(), F.lit(True)
    for name in _VERDICT:
        holds &= F.col(name).eqNullSafe(F.col(f"before.{name}"))
    changed = reviewed.filter(was_stored & ~holds).select("subject")
    store.write("reopened", (changed.union(replaced.select("subject")) if again else changed).distinct(), batch)
    reopened = store.read_batch("reopened", batch)
    if reopened.isEmpty():
        return reviewed.filter(~was_stored).drop("before"), None
    marked = reviewed.join(small_dimension(reopened.withColumn("reopened", F.lit(True))), "subject", "left")
    withdrawn = marked.filter(was_stored & F.col("reopened")).select(*known.columns)
    return (marked.filter(~was_stored | F.col("reopened")).drop("before", "reopened"),
            withdrawn.unionByName(replaced) if again else withdrawn)


def process_analytics_batch(store: TableStore, records: DataFrame, runs: DataFrame, datasets: DataFrame, batch: str,
                            versions: Sequence[str] = (config.ENVELOPE_VERSION,), turn: int = 0) -> None:
    """Decide one batch of log records and write its ledger, trips, rejections, dead letters, stats.

    With a ``turn`` above 0, quarantined records are taken in again: what is decided now replaces their
    earlier decisions, and they count as arriving after all records of lower turns, whatever their time.
    """
    if not store.begin(batch):
        return
    store.write("gated", ledger.for_decisions(ledger.gate(records, runs, datasets, versions, turn)), batch)
    arrived = store.read_batch("gated", batch)
    stored, withdrawn = _stored_decisions(store, batch, arrived, again=turn > 0), None
    if stored is None:
        decided = ledger.decide(arrived)
    else:
        decided, withdrawn = _merged(store, arrived, stored, batch, again=turn > 0)
    # A retry never becomes a claim again, since claims only move to earlier records.
    store.write("decisions", decided.filter("role is null or role != 'RETRY'"), batch, bucket_by=["subject"])
    decided = store.read_batch("decisions", batch)
    trips = ledger.stored_trips(decided)
    deltas = stats.hourly_zone_stats(trips)
    if withdrawn is not None:
        store.write(corrections.WITHDRAWN, withdrawn.select("subject", F.col(f"before.{BATCH}").alias("written_by"))
                    .distinct(), batch)
        taken_back = withdrawn.filter(F.col("before.outcome") == config.ACCEPTED)
        deltas = deltas.unionByName(stats.negated(stats.hourly_zone_stats(taken_back)))
    store.write_together({
        "outcomes": ledger.outcome_ledger(decided), "trips": trips, "rejections": ledger.stored_rejections(decided),
        "dead_letters": ledger.dead_letters(decided), "hourly_stats": deltas}, batch)
    store.publish(batch)
    store.discard(["gated", "reviewed", "reopened"], batch)


def analytics_table(store: TableStore, table: str) -> DataFrame:
    """A stored table as all batches leave it; hourly stats are the per-batch deltas summed."""
    schema = ANALYTICS_TABLES[table]
    if table == "hourly_stats":
        return stats.sum_stats(store.read(table, schema), _KEYS).filter("trip_count != 0")
    if table == "dead_letters":
        schema = T.StructType([*schema.fields, _SUBJECT])
        return corrections.live(store, table, schema, "subject").drop("subject")
    return corrections.live(store, table, schema)


def outcome_changes(store: TableStore, batch: str) -> DataFrame:
    """The outcome rows that ``batch`` added or corrected: their outcome before, null if new, and after.

    Both outcomes are equal where only the claiming record is another one.
    """
    keys, facts = ["run_id", "event_id"], ["dataset_id", "outcome", "reason_code", *ledger.POSITION]
    after = store.read_batch("outcomes", batch).select(*keys, F.struct(*facts).alias("after"))
    # Only rows that this batch has withdrawn can have the same key.
    earlier = store.at(batch).read("outcomes", schemas.OUTCOMES, exclude_batch=batch, with_batch=True)
    if store.exists(corrections.WITHDRAWN):
        withdrawn = store.read_batch(corrections.WITHDRAWN, batch).select(
            F.col("subject").alias("event_id"), F.col("written_by").alias(BATCH))
        before = earlier.join(small_dimension(withdrawn), ["event_id", BATCH], "left_semi")
    else:
        before = earlier.limit(0)
    both = after.join(before.select(*keys, F.struct(*facts).alias("before")), keys, "left")
    return both.filter(~F.col("after").eqNullSafe(F.col("before"))).select(
        *keys, "after.dataset_id", F.col("before.outcome").alias("outcome_before"),
        F.col("after.outcome").alias("outcome_after"))


def process_alerts_batch(store: TableStore, records: DataFrame, alert_rules: DataFrame, batch: str) -> None:
    """Evaluate one batch with the rules as they are now; store new alerts, outcomes, dead letters."""
    if not store.begin(batch):
        return
    routed = envelopes.alert_decode(records)
    store.write("alert_decisions", routed, batch)
    routed = store.read_batch("alert_decisions", batch)
    processed = routed.filter(F.col("is_trip"))
    matched = rules.evaluate_rules(processed, alert_rules)
    store.write("alert_matches", matched.select("topic", "partition", "offset", "alert_id", "event_id", "rule_id",
                                                "rule_version", "dataset_id", "payload", "timestamp"), batch)
    matched = store.read_batch("alert_matches", batch)
    positions = list(ledger.POSITION)

    def is_new(table: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """The ``rows`` whose keys no earlier batch has stored."""
        if not store.exists(table):
            return rows
        schema = T.StructType([*ALERT_TABLES[table].fields, _BUCKET])
        earlier = store.read(table, schema, exclude_batch=batch)
        return rows.join(corrections.matching(earlier, rows, keys).select(*keys), keys, "left_anti")

    hits = matched.select(*positions).distinct().withColumn("_hit", F.lit(True))
    outcomes = processed.select(*positions).join(hits, positions, "left").select(
        F.lit(config.ALERTS_GROUP).alias("consumer_group"), *positions,
        F.when(F.col("_hit"), F.lit("ALERT_GENERATED")).otherwise(F.lit("NO_ALERT")).alias("outcome"))
    dead = routed.filter(F.col("failure").isNotNull()).select(
        F.lit(config.ALERTS_GROUP).alias("consumer_group"), *positions,
        F.col("key").cast("string").alias("message_key"),
        F.when(F.col("value").isNotNull(), F.sha2("value", 256)).alias("payload_sha256"),
        ledger.failure_reason(F.col("failure")).alias("reason"), "failure")
    for table, rows, keys in (("alerts", rules.first_alerts(matched), ["alert_id"]),
                              ("alert_outcomes", outcomes, positions), ("alert_dead_letters", dead, positions)):
        store.write(table, is_new(table, rows, keys), batch, bucket_by=keys)
    store.publish(batch)
    store.discard(["alert_decisions", "alert_matches"], batch)


def alerts_table(store: TableStore, table: str) -> DataFrame:
    return store.read(table, ALERT_TABLES[table])


def write_merged_stats(store: TableStore, stored: DataFrame, new_trips: DataFrame, table: str,
                       batch: str) -> DataFrame:
    """Write stored hourly totals plus the new trips as a new table version and return it.

    The stored totals are only read; a failure, such as a sum beyond 64 bits, leaves them
    as they were.
    """
    store.write(table, stats.merge_hourly_stats(stored, new_trips), batch)
    return store.read_batch(table, batch)
