"""Jobs over the trip log for the analytics consumer: decode, check, gate, claim, store, report.

Each job takes a Spark session and a data folder holding the tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger import config, schemas
from tripledger.operators import consumers, envelopes, ledger, stats
from tripledger.sources import event_log, tables
from tripledger.sources.store import TableStore


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip log, spread over the cluster for decoding."""
    return event_log.spread(event_log.read_log(spark, tables.table_path(data_dir, tables.EVENT_LOG)))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.REPLAY_RUNS)


def datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.DATASETS)


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analytics consumer's decision of every record of the whole log, from empty tables.

    The gated records are written once to a fresh folder below the work folder, and the
    claims are decided over what was written.
    """
    store = TableStore(spark, config.new_run_dir(spark, "decisions"))
    store.write("gated", ledger.for_decisions(ledger.gate(
        log_records(spark, data_dir), runs(spark, data_dir), datasets(spark, data_dir))), "all")
    return ledger.decide(store.read_batch("gated", "all"))


def read_event_log(spark: SparkSession, data_dir: str, group: str = config.ANALYTICS_GROUP,
                   topic: str = config.TRIP_TOPIC) -> DataFrame:
    """Records of the topic not yet consumed by ``group``."""
    offsets = tables.read_table(spark, data_dir, tables.CONSUMER_OFFSETS)
    return event_log.unconsumed(log_records(spark, data_dir), offsets, group, topic)


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record routed as trip, rejection or decode error, with its body fields."""
    return envelopes.decode_envelopes(log_records(spark, data_dir)).select(*schemas.DECODED_COLUMNS)


def _decoded_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.decode_envelopes(log_records(spark, data_dir)).filter(F.col("error").isNull())


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract check of every decoded event."""
    checked = ledger.validate_events(_decoded_ok(spark, data_dir))
    return checked.select("topic", "partition", "offset", "valid", F.col("contract_error").alias("error"))


def admit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run and source gate of every valid event."""
    valid = ledger.validate_events(_decoded_ok(spark, data_dir)).filter(F.col("valid"))
    admitted = ledger.admit_events(valid, runs(spark, data_dir), datasets(spark, data_dir))
    return admitted.select("topic", "partition", "offset", "admitted", "gate_error")


def claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLAIM, RETRY or GATE_FAILED for every valid event."""
    return decisions(spark, data_dir).filter(F.col("valid")).select(
        "topic", "partition", "offset", "run_id", "event_id", "role")


def event_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.outcome_ledger(decisions(spark, data_dir))


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's accepted trips exactly once."""
    return ledger.stored_trips(decisions(spark, data_dir)).select(*schemas.TRIP_COLUMNS)


def record_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rejection per dataset, event and validation policy."""
    return ledger.stored_rejections(decisions(spark, data_dir)).drop("rejected_at")


def stored_analytics(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> TableStore:
    """The analytics consumer's tables written by one batch over the whole log, from empty tables."""
    store = store or TableStore(spark, config.new_run_dir(spark, "ledger"))
    consumers.process_analytics_batch(store, log_records(spark, data_dir), runs(spark, data_dir),
                                      datasets(spark, data_dir), batch="rebuild")
    return store


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions the analytics consumer quarantines, as appended to its failure table.

    From empty tables every quarantined position is new; the streaming consumer skips
    positions quarantined by earlier batches.
    """
    store = TableStore(spark, config.new_run_dir(spark, "dead-letters"))
    store.write("dead_letters", ledger.dead_letters(decisions(spark, data_dir)), "rebuild")
    return consumers.analytics_table(store, "dead_letters").drop("failure")


def hourly_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone statistics over every trip the ledger accepted."""
    return stats.hourly_zone_stats(ledger.stored_trips(decisions(spark, data_dir)))


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live outcome counters of every run."""
    return stats.run_counters(runs(spark, data_dir), event_ledger(spark, data_dir))


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rejections per dataset, policy and reason, with their share."""
    stored = ledger.stored_rejections(decisions(spark, data_dir))
    counts = stored.groupBy("dataset_id", "validation_policy_version", "reason_code").agg(
        F.count(F.lit(1)).alias("rejections"))
    totals = counts.groupBy("dataset_id", "validation_policy_version").agg(F.sum("rejections").alias("_total"))
    return (counts.join(totals, ["dataset_id", "validation_policy_version"])
            .withColumn("share", F.col("rejections") / F.col("_total")).drop("_total"))


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined positions and distinct payloads per consumer group and failure class."""
    from tripledger.plans import alerts

    analytics = ledger.dead_letters(decisions(spark, data_dir)).select("consumer_group", "failure", "payload_sha256")
    alert_side = alerts.alert_dead_letter_rows(spark, data_dir).select("consumer_group", "failure", "payload_sha256")
    both = analytics.unionByName(alert_side)
    return both.groupBy("consumer_group", "failure").agg(
        F.count(F.lit(1)).alias("positions"),
        (F.count_distinct("payload_sha256") + F.max(F.col("payload_sha256").isNull().cast("int"))).cast("bigint")
        .alias("distinct_payloads"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating an earlier delivery of the same key and value bytes."""
    records = log_records(spark, data_dir).filter(F.col("value").isNotNull()).withColumn(
        "_copy", F.struct(F.col("key"), F.sha2("value", 256).alias("h"), F.length("value").alias("n")))
    firsts = records.groupBy("_copy").agg(
        F.min(ledger.arrival_order()).alias("_first"), F.count(F.lit(1)).alias("copies"))
    joined = records.withColumn("_order", ledger.arrival_order()).join(
        firsts.filter(F.col("copies") > 1), "_copy")
    return joined.filter(F.col("_order") > F.col("_first")).select(
        "topic", "partition", "offset", F.col("_first.p").alias("first_partition"),
        F.col("_first.o").alias("first_offset"), "copies")


def approx_distinct_events(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Records and an estimate of distinct event ids per dataset (HyperLogLog++)."""
    return _decoded_ok(spark, data_dir).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("event_id", relative_error).cast("double").alias("distinct_events_estimate"))


class ConsumerLagError(RuntimeError):
    """Lag cannot be reported: no records, no committed position, or a negative lag."""


def consumer_lag(spark: SparkSession, data_dir: str, group: str = config.ANALYTICS_GROUP,
                 topic: str = config.TRIP_TOPIC) -> DataFrame:
    """End offset minus committed offset per partition of ``topic`` for ``group``, and the total."""
    ends = log_records(spark, data_dir).filter(F.col("topic") == topic).groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.min("offset").alias("_earliest"))
    committed = (tables.read_table(spark, data_dir, tables.CONSUMER_OFFSETS)
                 .filter((F.col("consumer_group") == group) & (F.col("topic") == topic))
                 .groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")))
    if ends.isEmpty():
        raise ConsumerLagError(f"topic {topic} has no records")
    if committed.isEmpty():
        raise ConsumerLagError(f"group {group} has no committed offsets for topic {topic}")
    rows = ends.join(F.broadcast(committed), "partition", "left").withColumn(
        "lag", F.col("end_offset") - F.coalesce(F.col("committed_offset"), F.col("_earliest")))
    checked = rows.withColumn("lag", F.when(F.col("lag") >= 0, F.col("lag")).otherwise(
        F.raise_error(F.lit("negative consumer lag")).cast("bigint")))
    # One row per partition of the topic: the total is a window over a handful of rows.
    with_total = checked.withColumn("total_lag", F.sum("lag").over(Window.partitionBy("topic")))
    return with_total.select("topic", "partition", "committed_offset", "end_offset", "lag", "total_lag")


# Reference SQL of consumer_lag for the analytics consumer on the trip topic, for tests.
CONSUMER_LAG_SQL = """
with ends as (
    select topic, partition, max("offset") + 1 as end_offset, min("offset") as earliest
    from event_log where topic = 'trips.raw-events.v1' group by topic, partition
), committed as (
    select partition, max(committed_offset) as committed_offset from consumer_offsets
    where consumer_group = 'analytics-consumer' and topic = 'trips.raw-events.v1' group by partition
), lags as (
    select e.topic, e.partition, c.committed_offset, e.end_offset,
           e.end_offset - coalesce(c.committed_offset, e.earliest) as lag
    from ends e left join committed c on c.partition = e.partition
)
select topic, partition, committed_offset, end_offset, lag, sum(lag) over () as total_lag from lags
"""

# Reference SQL of read_event_log for the analytics consumer, for tests.
UNCONSUMED_RECORDS_SQL = """
with committed as (
    select partition, max(committed_offset) as committed_offset from consumer_offsets
    where consumer_group = 'analytics-consumer' and topic = 'trips.raw-events.v1' group by partition
)
select l.topic, l.partition, l."offset", l.key, l.value, l."timestamp", l.timestampType
from event_log l left join committed c on c.partition = l.partition
where l.topic = 'trips.raw-events.v1' and (c.committed_offset is null or l."offset" >= c.committed_offset)
"""

# Reference SQL of redelivered_records, for tests.
REDELIVERIES_SQL = """
with copies as (
    select topic, partition, "offset",
           row_number() over w as copy_number,
           first_value(partition) over w as first_partition,
           first_value("offset") over w as first_offset,
           count(*) over (partition by key, value) as copies
    from event_log where value is not null
    window w as (partition by key, value order by "timestamp", partition, "offset"
                 rows between unbounded preceding and current row)
)
select topic, partition, "offset", first_partition, first_offset, copies from copies where copy_number > 1
"""
