"""Written tables after refused requests, strict decoding, per-file columns, large files, ranks."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripledger.operators import envelopes, rules, runs
from tripledger.operators.normalize import accepted
from tripledger.plans import sources
from tripledger.sources import trip_files
from tripledger.sources.store import TableStore

RUN = ("id string, dataset_id string, state string, started_at timestamp, finished_at timestamp, created_at timestamp, "
       "input_count long, accepted_count long, duplicate_count long, rejected_count long")


def at(hour):
    return dt.datetime(2025, 1, 1, hour)


def test_refused_requests_leave_runs_as_they_are(spark):
    table = spark.createDataFrame([("done", "d", "COMPLETED", at(1), at(2), at(0), 111, 100, 10, 1),
                                   ("open", "d", "RUNNING", at(1), None, at(0), 0, 0, 0, 0)], RUN)
    requests = spark.createDataFrame(
        [(1, "done", "d", "START", None, at(5)), (9, "open", "d", "COMPLETE", 14, at(6)),
         (3, "open", "d", "CANCEL", None, at(7))],
        "request_id long, run_id string, dataset_id string, action string, expected_count long, requested_at timestamp")
    counters = spark.createDataFrame([("open", "d", "RUNNING", 14, 9, 3, 2)],
                                     "run_id string, dataset_id string, state string, input_count long, "
                                     "accepted_count long, duplicate_count long, rejected_count long")
    results = runs.apply_run_transitions(table, requests, spark.createDataFrame([("d",)], "id string"), counters)
    got = {r.id: (r.state, r.input_count, r.accepted_count) for r in runs.updated_runs(table, results, counters).collect()}
    assert got == {"done": ("COMPLETED", 111, 100), "open": ("COMPLETED", 14, 9)}


def test_rule_changes_apply_by_time(spark):
    table = spark.createDataFrame([("r", 1, "HIGH_FARE", "{}", True, at(0))],
                                  "rule_id string, rule_version int, kind string, parameters string, enabled boolean, "
                                  "created_at timestamp")
    changes = spark.createDataFrame([(8, at(1), "DISABLE", "r", 1, None, None, None),
                                     (2, at(2), "ENABLE", "r", 1, None, None, None)],
                                    "change_id long, requested_at timestamp, action string, rule_id string, "
                                    "rule_version int, kind string, parameters string, enabled boolean")
    assert [r.enabled for r in rules.updated_rules(table, rules.apply_rule_changes(table, changes)).collect()] == [True]


@pytest.mark.parametrize("number, want", [("30000.9999999", 30000), ("-1.5", -1), ("1e40", (1 << 63) - 1), ("7", 7),
                                          ("9007199254740993", 9007199254740993), ('"5"', 10000), ("null", 10000)])
def test_thresholds_are_truncated(spark, number, want):
    key = rules.config.RULE_PARAMETERS["HIGH_FARE"][0]
    threshold = rules.rule_threshold(F.lit("HIGH_FARE"), F.lit(f'{{"{key}": {number}}}'))
    assert spark.range(1).select(threshold.alias("t")).first().t == want


def test_decoding_is_strict_by_place(spark):
    good = {"schema_version": "raw-event:v1", "kind": "TRIP", "trip": {"EventID": "e", "PickupAt": "2025-01-01T00:00:00Z"}}
    text = json.dumps(good)
    late = json.dumps(good | {"trip": {"PickupAt": "2025-01-01T00:00:00Z\n"}})
    cases = [(text, None), (json.dumps(good | {"other": {"kind": 5}}), None), (text + " x", "DECODE"), (text + text, "DECODE"),
             (json.dumps(good | {"kind": 5}), "DECODE"), (json.dumps(good | {"trip": {"eventId": 5}}), "DECODE"),
             (late, "DECODE"), (text + " \n", None)]
    rows = spark.createDataFrame([("t", 0, i, b"k", value.encode(), at(1)) for i, (value, _) in enumerate(cases)],
                                 "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    got = {r.offset: r.error for r in envelopes.decode_envelopes(rows).collect()}
    assert got == {i: error for i, (_, error) in enumerate(cases)}


def test_hash_ends_where_it_ends(spark):
    value = F.col("h")
    rows = spark.createDataFrame([("a" * 64,), ("a" * 64 + "\n",)], "h string")
    assert [r[0] for r in rows.select(sources.norm.checks.is_lower_hex_sha256(value)).collect()] == [True, False]


def test_each_file_needs_the_columns(spark, tmp_path, small_dir):
    whole = spark.read.parquet(f"{small_dir}/trip_records.parquet").limit(5)
    whole.coalesce(1).write.parquet(f"{tmp_path}/trips/a")
    whole.drop("fare_amount").coalesce(1).write.parquet(f"{tmp_path}/trips/b")
    with pytest.raises(trip_files.MissingColumnsError, match="/b/.*fare_amount"):
        trip_files.scan_trip_source(spark, [f"{tmp_path}/trips/a", f"{tmp_path}/trips/b"])


def test_large_files_hash_in_chunks(spark, tmp_path, monkeypatch):
    for name, size in (("small.bin", 10), ("large.bin", 5000)):
        (tmp_path / name).write_bytes(bytes(range(250)) * (size // 250) + b"z")
    monkeypatch.setattr(trip_files, "MAX_WHOLE_BYTES", 1000)
    got = {r.filename: r.source_sha256 for r in trip_files.fingerprint_sources(spark, str(tmp_path)).collect()}
    assert got == {p.name: hashlib.sha256(p.read_bytes()).hexdigest() for p in Path(tmp_path).iterdir()}


def test_percentiles_take_the_exact_rank(spark, small_dir):
    trips, durations = accepted(sources.normalize_trips(spark, small_dir)), defaultdict(list)
    for row in trips.select("pickup_zone_id", (F.unix_micros("dropoff_at") - F.unix_micros("pickup_at")).alias("d")).collect():
        durations[row.pickup_zone_id].append(row.d / 1e6)
    for row in sources.approx_duration_percentiles(spark, small_dir).collect():
        values = sorted(durations[row.pickup_zone_id])
        assert row.trips == len(values)
        for estimate, share in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            exact = values[min(int(len(values) * share), len(values) - 1)]
            assert abs(estimate - exact) <= max(0.02 * exact, 1 if exact < 50 else 0)


def test_a_batch_replaces_its_rows_even_by_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1,), (2,)], "n long")
    store.write("t", rows, "first")
    store.write("t", rows, "a:b")
    store.write("t", rows.limit(0), "first")
    assert sorted(r.n for r in store.read_all("t").collect()) == [1, 2] and store.read_batch("t", "first").count() == 0
    assert store.kept("known", lambda: rows, "b").count() == 2 and store.kept("known", lambda: rows.limit(0), "b").count() == 2
