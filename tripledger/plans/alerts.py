"""Jobs of the alerts consumer and the rule catalog.

The alerts consumer reads every log record, applies neither the contract check nor the run
gate, skips rejections, and evaluates every enabled rule version on each trip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import catalog, consumers, envelopes, ledger, rules
from tripledger.operators import normalize as norm
from tripledger.plans import log, sources
from tripledger.sources import tables
from tripledger.sources.store import TableStore


def alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.ALERT_RULES)


def routed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record routed as the alerts consumer does, written once and read back.

    The decode is costly and is followed by filters and joins that would otherwise repeat it.
    """
    store = TableStore(spark, config.new_run_dir(spark, "alert-routing"))
    store.write("routed", envelopes.alert_decode(log.log_records(spark, data_dir)), "all")
    return store.read_batch("routed", "all")


def processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRIP records the alerts consumer processes, with their trip fields."""
    return routed_records(spark, data_dir).filter(F.col("is_trip"))


def alert_dead_letter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routed_records(spark, data_dir).filter(F.col("failure").isNotNull())
    return routed.select(
        F.lit(config.ALERTS_GROUP).alias("consumer_group"), "topic", "partition", "offset",
        F.col("key").cast("string").alias("message_key"),
        F.when(F.col("value").isNotNull(), F.sha2("value", 256)).alias("payload_sha256"),
        ledger.failure_reason(F.col("failure")).alias("reason"), "failure")


def alert_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions the alerts consumer quarantines, as appended to its failure table."""
    return consumers.alerts_table(stored_alerts(spark, data_dir), "alert_dead_letters").drop("failure")


def high_fare(spark: SparkSession, data_dir: str, threshold_cents: int = 10000) -> DataFrame:
    """Processed trips with a fare above the threshold."""
    return rules.high_fare(processed_trips(spark, data_dir), threshold_cents).select(
        "topic", "partition", "offset", "event_id", "fare_cents")


def long_distance(spark: SparkSession, data_dir: str, threshold_milli_miles: int = 50000) -> DataFrame:
    """Processed trips with a distance above the threshold."""
    return rules.long_distance(processed_trips(spark, data_dir), threshold_milli_miles).select(
        "topic", "partition", "offset", "event_id", "distance_milli_miles")


def unusual_duration(spark: SparkSession, data_dir: str, max_duration_seconds: int = 10800) -> DataFrame:
    """Processed trips whose whole-second duration is negative or above the limit."""
    return rules.unusual_duration(processed_trips(spark, data_dir), max_duration_seconds).select(
        "topic", "partition", "offset", "event_id", "duration_seconds")


def alerts_of_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.evaluate_rules(processed_trips(spark, data_dir), alert_rules(spark, data_dir))


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per processed trip record and matching enabled rule version."""
    return alerts_of_log(spark, data_dir).select(
        "topic", "partition", "offset", "alert_id", "event_id", "rule_id", "rule_version", "dataset_id", "payload")


def stored_alerts(spark: SparkSession, data_dir: str) -> TableStore:
    """The alerts consumer's tables written by one batch over the whole log, from empty tables.

    Only new alert ids, new positions and new dead letters are appended, as in every batch.
    """
    store = TableStore(spark, config.new_run_dir(spark, "alerts"))
    consumers.process_alerts_batch(store, log.log_records(spark, data_dir), alert_rules(spark, data_dir), "all")
    return store


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert once, as first delivered, as appended to the alerts table."""
    return consumers.alerts_table(stored_alerts(spark, data_dir), "alerts")


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALERT_GENERATED or NO_ALERT for every processed trip position, as appended to its table."""
    return consumers.alerts_table(stored_alerts(spark, data_dir), "alert_outcomes")


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts and distinct events per dataset and rule version."""
    return dedupe_alerts(spark, data_dir).groupBy("dataset_id", "rule_id", "rule_version").agg(
        F.count(F.lit(1)).alias("alert_count"), F.count_distinct("event_id").alias("event_count"))


def list_alerts(spark: SparkSession, data_dir: str, dataset_id: str | None = None, rule_id: str | None = None,
                page: int = 0, limit: int = 50) -> DataFrame:
    """An offset page of stored alerts, newest first, with the filtered total."""
    page = max(int(page), 0)
    limit = min(max(int(limit), 1), 500)
    stored = dedupe_alerts(spark, data_dir)
    if dataset_id is not None and dataset_id.strip():
        stored = stored.filter(F.col("dataset_id") == dataset_id)
    if rule_id is not None and rule_id.strip():
        stored = stored.filter(F.col("rule_id") == rule_id)
    total = stored.count()
    ordered = catalog.first_rows(stored, [F.col("created_at").desc(), F.col("alert_id").asc()], (page + 1) * limit)
    rows = ordered.filter(F.col("position") > page * limit).withColumn(
        "position", (F.col("position") - page * limit).cast("int"))
    return rows.withColumn("total", F.lit(total).cast("bigint")).select(
        "position", "alert_id", "event_id", "rule_id", "rule_version", "dataset_id", "payload", "created_at",
        "total")


def source_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled rules evaluated directly on the accepted rows of the raw trip file."""
    trips = norm.accepted(sources.normalize_trips(spark, data_dir)).withColumn("dataset_id", F.lit(None).cast("string"))
    return rules.evaluate_rules(trips, alert_rules(spark, data_dir)).select(
        "alert_id", "event_id", "rule_id", "rule_version", "payload")


def apply_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every requested rule change, applied in order; the updated rules are written."""
    store = TableStore(spark, config.new_run_dir(spark, "rule-changes"))
    existing = alert_rules(spark, data_dir)
    store.write("rule_changes", rules.apply_rule_changes(existing, tables.read_table(
        spark, data_dir, tables.RULE_CHANGES)), "changes")
    results = store.read_batch("rule_changes", "changes")
    store.write("alert_rules", rules.updated_rules(existing, results), "changes")
    return results.select("change_id", "verdict", "rule_id", "rule_version", "enabled_after")


def backtest_rule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts that the requested rule changes would add or drop on the trips of all raw files.

    The stored rules and alerts stay as they are.
    """
    store = TableStore(spark, config.new_run_dir(spark, "backtest"))
    existing = alert_rules(spark, data_dir)
    store.write("rule_changes", rules.apply_rule_changes(existing, tables.read_table(
        spark, data_dir, tables.RULE_CHANGES)), "trial")
    store.write("rules", rules.updated_rules(existing, store.read_batch("rule_changes", "trial")), "trial")
    counted = [rules.trip_metrics(norm.accepted(sources.normalize_table(spark, data_dir, table)))
               .groupBy("kind", "metric").agg(F.count(F.lit(1)).alias("n"))
               for table in (tables.TRIP_RECORDS, *tables.MONTHLY_TRIP_RECORDS)]
    store.write("histogram", reduce(DataFrame.unionByName, counted).groupBy("kind", "metric").agg(
        F.sum("n").alias("n")), "trial")
    return rules.backtest(existing, store.read_batch("rules", "trial"), store.read_batch("histogram", "trial"))


def resolve_rules(spark: SparkSession, data_dir: str, rule_id: str | None = None, version: int | None = None,
                  latest: bool = False) -> DataFrame:
    """All rule versions, by rule id then newest version, with the latest one marked.

    With ``rule_id``, only that rule: one exact ``version`` (that row or nothing), or with
    ``latest`` its highest version, enabled or not.
    """
    stored = alert_rules(spark, data_dir).dropDuplicates(["rule_id", "rule_version"])
    highest = F.max("rule_version").over(Window.partitionBy("rule_id"))
    resolved = stored.select("rule_id", "rule_version", "kind", "parameters", "enabled",
                             (F.col("rule_version") == highest).alias("is_latest"))
    if rule_id is not None:
        resolved = resolved.filter(F.col("rule_id") == rule_id)
        if version is not None:
            resolved = resolved.filter(F.col("rule_version") == version)
        elif latest:
            resolved = resolved.filter(F.col("is_latest"))
    return resolved.orderBy(F.col("rule_id").asc(), F.col("rule_version").desc())


# Reference SQL of resolve_rules over the alert_rules table, for tests.
RULE_VERSIONS_SQL = """
with versions as (select distinct rule_id, rule_version, kind, parameters, enabled from alert_rules)
select rule_id, rule_version, kind, parameters, enabled,
       rule_version = max(rule_version) over (partition by rule_id) as is_latest
from versions
order by rule_id asc, rule_version desc
"""
