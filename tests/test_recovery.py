"""Redriven dead letters against a loop over them, and trips shared by files against plain sets."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from test_ledger import catalogs, make_log

from tripledger import config, schemas
from tripledger.operators import consumers, ledger
from tripledger.plans import jobs, log, recovery, sources
from tripledger.sources import tables

VERSION = "raw-event:v999"


def tables_of(store):
    return {name: sorted(consumers.analytics_table(store, name).collect(), key=repr)
            for name in consumers.ANALYTICS_TABLES}


def made_up_folder(spark, folder):
    """A made-up log, a third of whose records have a version that the consumer does not read yet."""
    rng, rows = random.Random(9), []
    for topic, partition, offset, key, value, stamp, kind in make_log(10, 90):
        value = value.replace(b"raw-event:v1", VERSION.encode()) if rng.random() < 0.3 else value
        rows.append((topic, partition, offset, key, value, stamp, kind))
    for name, table in ((tables.EVENT_LOG, spark.createDataFrame(rows, schemas.LOG_RECORD)),
                        (tables.REPLAY_RUNS, catalogs(spark)[0]), (tables.DATASETS, catalogs(spark)[1])):
        table.write.parquet(tables.table_path(str(folder), name))
    return str(folder)


def test_redrive(spark, tmp_path):
    folder = made_up_folder(spark, tmp_path)
    store = jobs.rebuild_analytics(spark, folder)
    before = tables_of(store)
    gated = ledger.gate(log.log_records(spark, folder), log.runs(spark, folder), log.datasets(spark, folder),
                        (config.ENVELOPE_VERSION, VERSION)).collect()
    quarantined = {(r.topic, r.partition, r.offset) for r in before["dead_letters"]}
    outcomes = {(r.run_id, r.event_id) for r in before["outcomes"]}
    accepted = {(r.dataset_id, r.event_id) for r in before["trips"]}
    want = {}
    for r in sorted(gated, key=lambda r: (r.timestamp, r.partition, r.offset)):
        position = (r.topic, r.partition, r.offset)
        if position not in quarantined:
            continue
        if r.valid and (r.run_id, r.event_id) in outcomes:
            want[position] = "RETRY"
        elif not r.admitted:
            want[position] = "FAILED"
        else:
            outcomes.add((r.run_id, r.event_id))
            known = (r.dataset_id, r.event_id) in accepted
            want[position] = "REJECTED" if r.kind == config.KIND_REJECTION else "DUPLICATE" if known else "ACCEPTED"
            if r.kind == config.KIND_TRIP:
                accepted.add((r.dataset_id, r.event_id))
    got = {(r.topic, r.partition, r.offset): r.result for r in recovery.redrive(spark, folder, store, [VERSION]).collect()}
    assert got == want and set(want.values()) == {"ACCEPTED", "DUPLICATE", "REJECTED", "RETRY", "FAILED"}
    after = tables_of(store)
    assert {(r.run_id, r.event_id) for r in after["outcomes"]} == outcomes
    assert {(r.dataset_id, r.event_id) for r in after["trips"]} == accepted
    assert sum(r.trip_count for r in after["hourly_stats"]) == len(accepted)
    failed = {position for position, result in want.items() if result == "FAILED"}
    assert {(r.topic, r.partition, r.offset) for r in after["dead_letters"]} == failed
    again = recovery.redrive(spark, folder, store, [VERSION], turn=2).collect()
    assert {r.result for r in again} == {"FAILED"} and len(again) == len(failed)
    assert tables_of(store) == after


def test_shared_trips(spark):
    rng = random.Random(6)
    start, rows, held = dt.datetime(2025, 1, 1), [], {}
    for trip in range(60):
        content = (start + dt.timedelta(hours=trip), start + dt.timedelta(hours=trip + 1), 1, rng.choice([None, 4]), trip, None)
        # One trip is in every file.
        for name in "abcdef" if trip == 0 else rng.sample("abcdef", rng.choice([1, 1, 2, 3])):
            held.setdefault(name, Counter())[content] = n = rng.randint(1, 3)
            rows.append((*content, name, n))
    by_file = spark.createDataFrame(rows, "pickup_at timestamp, dropoff_at timestamp, pickup_zone_id int, dropoff_zone_id int, "
                                          "distance_milli_miles long, fare_cents long, source_sha256 string, n long")
    want = []
    for a, b in combinations("abcdef", 2):
        shared = held[a].keys() & held[b].keys()
        want.append((a, b, len(shared), sum(held[a][t] for t in shared), sum(held[b][t] for t in shared)))
    assert sorted(map(tuple, sources.file_overlaps(by_file).collect())) == want
    merged = {tuple(r)[:6]: (r.copies, r.files) for r in sources.consolidate_trips(by_file).collect()}
    assert merged == {t: (max(h[t] for h in held.values()), sum(t in h for h in held.values()))
                      for t in set().union(*held.values())}
