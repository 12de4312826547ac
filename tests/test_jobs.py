"""Whole jobs over the small tables: the laws the stored tables must obey."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import consumers, envelopes, runs, rules
from tripledger.plans import jobs, log, sources, streams
from tripledger.sources import event_log, tables, trip_files


def paths(small_dir):
    return [tables.table_path(small_dir, tables.TRIP_RECORDS)], tables.table_path(small_dir, tables.ZONE_LOOKUP)


def test_published_envelopes_decode_to_the_normalized_rows(spark, small_dir, tmp_path):
    files, zones = paths(small_dir)
    log_path = str(tmp_path / "log")
    published = jobs.publish_files(spark, files, zones, log_path, dataset_id="d1", run_id="r1")
    normalized = sources.normalize_trips(spark, small_dir)
    assert published.count() == normalized.count()
    decoded = envelopes.decode_envelopes(spark.read.parquet(log_path))
    assert decoded.filter(F.col("error").isNotNull()).count() == 0
    trip_columns = ["event_id", "source_row_number", "pickup_at", "dropoff_at", "pickup_zone_id",
                    "dropoff_zone_id", "distance_milli_miles", "fare_cents"]
    want = normalized.filter(F.col("reason_code").isNull()).select(*trip_columns)
    got = decoded.filter(F.col("kind") == "TRIP").select(*trip_columns)
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    rejected = ["event_id", "reason_code", "detail", "validation_policy_version"]
    assert normalized.filter(F.col("reason_code").isNotNull()).select(*rejected).exceptAll(
        decoded.filter(F.col("kind") == "SOURCE_REJECTION").select(*rejected)).count() == 0


def test_publication_writes_each_envelope_once(spark, small_dir, tmp_path):
    files, zones = [f"{small_dir}/trip_records.parquet"], f"{small_dir}/zone_lookup.parquet"
    log_path = tmp_path / "out" / "log"
    first = jobs.publish_files(spark, files, zones, str(log_path), label="first")
    second = jobs.publish_files(spark, files, zones, str(log_path), label="second")
    assert [path.name for path in log_path.parent.iterdir()] == ["log"]
    n = spark.read.parquet(files[0]).count()
    # Each result holds its own publication, not the other one in the same log.
    assert first.count() == second.count() == n and first.select("value").intersect(second.select("value")).isEmpty()
    assert event_log.read_log(spark, str(log_path)).count() == 2 * n


def test_publish_refuses_empty_ids(spark, small_dir, tmp_path):
    files, zones = paths(small_dir)
    with pytest.raises(Exception):
        jobs.publish_files(spark, files, zones, str(tmp_path / "log"), dataset_id="", run_id="r1")


def test_scan_lists_missing_columns_sorted(spark, tmp_path):
    path = str(tmp_path / "partial.parquet")
    spark.createDataFrame([(1, 2.0)], "PULocationID int, trip_distance double").write.parquet(path)
    with pytest.raises(trip_files.MissingColumnsError) as failure:
        trip_files.scan_trip_source(spark, path)
    assert str(failure.value) == ("missing columns: DOLocationID, fare_amount, tpep_dropoff_datetime, "
                                  "tpep_pickup_datetime")


def test_stream_equals_batch(spark, small_dir):
    streamed = streams.stream_analytics(spark, small_dir)
    batch = log.hourly_zone_stats(spark, small_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_alerts_equal_batch_dedupe(spark, small_dir):
    from tripledger.plans import alerts

    streamed = streams.stream_alerts(spark, small_dir)
    batch = alerts.dedupe_alerts(spark, small_dir).drop("created_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


# Made-up catalogs and requests for the run life cycle.
RUNS = [("r1", "d1", "CREATED", None, None, dt.datetime(2025, 1, 1)),
        ("r2", "d1", "RUNNING", dt.datetime(2025, 1, 1, 1), None, dt.datetime(2025, 1, 1)),
        ("r3", "d2", "COMPLETED", dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 1, 1))]
REQUESTS = [(1, "r1", "d1", "START", None, 1), (2, "r1", "d1", "START", None, 2), (3, "r2", "d1", "COMPLETE", 4, 3),
            (4, "r2", "d1", "COMPLETE", 5, 4), (5, "r2", "d1", "FAIL", None, 5), (6, "r3", "d2", "CANCEL", None, 6),
            (7, "r9", "d1", "START", None, 7), (8, "r8", "d1", "CREATE", None, 8), (9, "r8", "d1", "CREATE", None, 9),
            (10, "r7", "dX", "CREATE", None, 10), (11, "r1", "d1", "CANCEL", None, 11)]


def test_run_transitions(spark):
    runs_df = spark.createDataFrame(RUNS, "id string, dataset_id string, state string, started_at timestamp, "
                                          "finished_at timestamp, created_at timestamp")
    requests = spark.createDataFrame(
        [(i, r, d, a, e, dt.datetime(2025, 1, 2) + dt.timedelta(minutes=m)) for i, r, d, a, e, m in REQUESTS],
        "request_id bigint, run_id string, dataset_id string, action string, expected_count bigint, "
        "requested_at timestamp")
    datasets = spark.createDataFrame([("d1",), ("d2",)], "id string")
    counts = spark.createDataFrame([("r2", 5, 4, 0, 1)], "run_id string, input_count bigint, accepted_count bigint, "
                                                         "duplicate_count bigint, rejected_count bigint")
    got = {r.request_id: (r.verdict, r.state_after)
           for r in runs.apply_run_transitions(runs_df, requests, datasets, counts).collect()}
    assert got == {1: ("OK", "RUNNING"), 2: ("CONFLICT", "RUNNING"), 3: ("CONFLICT", "RUNNING"),
                   4: ("OK", "COMPLETED"), 5: ("CONFLICT", "COMPLETED"), 6: ("CONFLICT", "COMPLETED"),
                   7: ("NOT_FOUND", None), 8: ("OK", "RUNNING"), 9: ("CONFLICT", "RUNNING"),
                   10: ("NOT_FOUND", None), 11: ("OK", "CANCELLED")}


def test_rule_thresholds(spark):
    params = [("HIGH_FARE", '{"threshold_cents": 30000.9}'), ("HIGH_FARE", '{"threshold_cents": "7500"}'),
              ("HIGH_FARE", None), ("HIGH_FARE", ""), ("LONG_DISTANCE", '{"other": 1}'),
              ("UNUSUAL_DURATION", '{"max_duration_seconds": -3.7}'), ("HIGH_FARE", "not json")]
    df = spark.createDataFrame(params, "kind string, parameters string")
    got = [r.t for r in df.select(rules.rule_threshold(F.col("kind"), F.col("parameters")).alias("t")).collect()]
    assert got == [30000, 10000, 10000, 10000, 50000, -3, 10000]


def test_rule_changes(spark):
    existing = spark.createDataFrame([("high_fare", 1, "HIGH_FARE", "{}", True, dt.datetime(2025, 1, 1))],
                                     "rule_id string, rule_version int, kind string, parameters string, "
                                     "enabled boolean, created_at timestamp")
    stamp = dt.datetime(2025, 1, 2)
    changes = spark.createDataFrame([
        (1, stamp, "CREATE", "high_fare", None, "high_fare", '{"threshold_cents": 5}', None),
        (2, stamp, "CREATE", "high_fare", 1, "HIGH_FARE", "{}", True),
        (3, stamp, "DISABLE", "high_fare", 1, None, None, None),
        (4, stamp, "ENABLE", "nope", None, None, None, None),
        (5, stamp, "CREATE", " ", None, "HIGH_FARE", "{}", True),
        (6, stamp, "CREATE", "slow", None, "UNUSUAL_DURATION", '{"max_duration_seconds": "9"}', True),
        (7, stamp, "CREATE", "odd", None, "SPEEDING", "{}", True),
    ], "change_id bigint, requested_at timestamp, action string, rule_id string, rule_version int, kind string, "
       "parameters string, enabled boolean")
    results = rules.apply_rule_changes(existing, changes).cache()
    got = {r.change_id: (r.verdict, r.rule_version, r.enabled_after) for r in results.collect()}
    table = {(r.rule_id, r.rule_version): (r.kind, r.parameters, r.enabled)
             for r in rules.updated_rules(existing, results).collect()}
    assert table == {("high_fare", 1): ("HIGH_FARE", "{}", False),
                     ("high_fare", 2): ("HIGH_FARE", '{"threshold_cents": 5}', True)}
    assert got == {1: ("OK", 2, True), 2: ("CONFLICT", None, None), 3: ("OK", 1, False), 4: ("NOT_FOUND", None, None),
                   5: ("INVALID", None, None), 6: ("INVALID", None, None), 7: ("INVALID", None, None)}


def test_every_report_runs_on_the_odd_tables(spark, odd_dir):
    from tripledger.plans import alerts, reports

    for job in (sources.normalize_all_sources, sources.inspect_source, sources.latency_summary,
                log.dead_letters, log.run_counters, log.consumer_lag, reports.reconcile_ledger,
                reports.list_runs, alerts.evaluate_rules, alerts.apply_rule_changes):
        job(spark, odd_dir).collect()
    checks = reports.reconcile_ledger(spark, odd_dir).collect()
    assert all(r.ok for r in checks)


def test_ledger_rebuild_keeps_every_law(spark, small_dir):
    store = jobs.rebuild_analytics(spark, small_dir)
    outcomes = consumers.analytics_table(store, "outcomes")
    assert outcomes.groupBy("run_id", "event_id").count().filter("count > 1").count() == 0
    accepted = outcomes.filter(F.col("outcome") == config.ACCEPTED)
    assert accepted.groupBy("dataset_id", "event_id").count().filter("count > 1").count() == 0
    assert outcomes.filter((F.col("outcome") == config.REJECTED) != F.col("reason_code").isNotNull()).count() == 0
    dead = consumers.analytics_table(store, "dead_letters")
    assert dead.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_resolve_one_version_or_the_latest(spark, small_dir):
    from tripledger.plans import alerts

    every = alerts.resolve_rules(spark, small_dir).collect()
    assert every == sorted(every, key=lambda r: (r.rule_id, -r.rule_version))
    latest = alerts.resolve_rules(spark, small_dir, rule_id="high_fare", latest=True).collect()
    assert [(r.rule_version, r.is_latest) for r in latest] == [(max(r.rule_version for r in every
                                                                    if r.rule_id == "high_fare"), True)]
    assert [r.rule_version for r in alerts.resolve_rules(spark, small_dir, rule_id="high_fare", version=2).collect()] == [2]
    assert alerts.resolve_rules(spark, small_dir, rule_id="high_fare", version=99).count() == 0
