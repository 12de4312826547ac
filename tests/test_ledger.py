"""The analytics consumer's decisions against a brute-force replay of the log in arrival order."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tripledger import schemas
from tripledger.operators import consumers, ledger
from tripledger.plans import jobs, log

S1, S2 = "a1" * 32, "b2" * 32
EVENTS = [f"{i:02x}" * 32 for i in range(1, 7)]
# Made-up catalog: runs r1 and r2 of dataset d1, r3 of d2 are running; r4 of d1 is closed.
RUNS = [("r1", "d1", "RUNNING"), ("r2", "d1", "RUNNING"), ("r3", "d2", "RUNNING"), ("r4", "d1", "COMPLETED")]
DATASETS = [("d1", S1), ("d2", S2)]


def make_log(seed: int, n: int = 60):
    rng = random.Random(seed)
    rows = []
    for offset in range(n):
        run = rng.choice(["r1", "r2", "r3", "r4", "r9"])
        dataset = rng.choice(["d1", "d1", "d2"])
        event = rng.choice(EVENTS)
        kind = rng.choice(["TRIP", "TRIP", "TRIP", "SOURCE_REJECTION"])
        if kind == "TRIP":
            body = {"trip": {"DatasetID": dataset, "RunID": run, "EventID": event,
                             "SourceSHA256": rng.choice([S1, S2, S1.upper()]), "SourceRowNumber": rng.randint(0, 9),
                             "PickupAt": "2024-05-01T10:00:00Z", "DropoffAt": "2024-05-01T10:20:00Z",
                             "PickupZoneID": rng.choice([132, 4, 0]), "DropoffZoneID": None,
                             "DistanceMilliMiles": rng.randint(0, 9000), "FareCents": rng.choice([None, 1500])}}
        else:
            body = {"rejection": {"DatasetID": dataset, "RunID": run, "EventID": event, "SourceRowNumber": 3,
                                  "ReasonCode": "INVALID_FARE", "Detail": "x",
                                  "ValidationPolicyVersion": "nyc-yellow-validation:v1"}}
        value = json.dumps({"schema_version": "raw-event:v1", "kind": kind, **body})
        if rng.random() < 0.05:
            value = value[:30]
        # Equal timestamps across partitions happen; the partition then orders them.
        stamp = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rng.randint(0, n // 3))
        rows.append(("t", rng.randint(0, 2), offset, event.encode(), value.encode(), stamp, 1))
    return rows


def brute_force(rows):
    """Walk the records in (timestamp, partition, offset) order, as one consumer would."""
    runs = {r: (d, s) for r, d, s in RUNS}
    shas = dict(DATASETS)
    claimed, accepted = {}, set()
    roles, outcomes = {}, {}
    for topic, partition, offset, _, value, stamp, _ in sorted(rows, key=lambda r: (r[5], r[1], r[2])):
        try:
            env = json.loads(value)
        except ValueError:
            continue
        kind = env["kind"]
        body = env["trip"] if kind == "TRIP" else env["rejection"]
        if kind == "TRIP" and (body["SourceSHA256"] != body["SourceSHA256"].lower() or body["PickupZoneID"] <= 0):
            continue
        pair = (body["RunID"], body["EventID"])
        run = runs.get(body["RunID"])
        admitted = run is not None and run[1] == "RUNNING" and run[0] == body["DatasetID"]
        if admitted and kind == "TRIP":
            admitted = shas.get(body["DatasetID"]) == body["SourceSHA256"]
        position = (topic, partition, offset)
        if pair in claimed:
            roles[position] = "RETRY"
        elif admitted:
            claimed[pair] = position
            roles[position] = "CLAIM"
            if kind == "SOURCE_REJECTION":
                outcomes[pair] = "REJECTED"
            elif (body["DatasetID"], body["EventID"]) in accepted:
                outcomes[pair] = "DUPLICATE"
            else:
                accepted.add((body["DatasetID"], body["EventID"]))
                outcomes[pair] = "ACCEPTED"
        else:
            roles[position] = "GATE_FAILED"
    return roles, outcomes


def decide(spark, rows, runs, datasets):
    gated = ledger.gate(spark.createDataFrame(rows, schemas.LOG_RECORD), runs, datasets).cache()
    return ledger.decide(gated)


def stored_tables(spark, batches):
    """The consumer's tables after taking in the batches one after the other, as sorted rows."""
    runs, datasets = catalogs(spark)
    store = jobs.new_store(spark, "batches")
    for number, rows in enumerate(batches):
        consumers.process_analytics_batch(store, spark.createDataFrame(rows, schemas.LOG_RECORD), runs, datasets,
                                          f"b{number}")
    return {name: sorted(consumers.analytics_table(store, name).collect(), key=repr)
            for name in consumers.ANALYTICS_TABLES}


def catalogs(spark):
    runs = spark.createDataFrame(RUNS, "id string, dataset_id string, state string")
    datasets = spark.createDataFrame(DATASETS, "id string, source_sha256 string")
    return runs, datasets


def test_roles_and_outcomes_match_brute_force(spark):
    runs, datasets = catalogs(spark)
    for seed in range(2):
        rows = make_log(seed)
        roles, outcomes = brute_force(rows)
        decided = decide(spark, rows, runs, datasets).cache()
        got_roles = {(r.topic, r.partition, r.offset): r.role for r in decided.filter(F.col("valid")).collect()}
        assert got_roles == roles
        got = {(r.run_id, r.event_id): r.outcome for r in ledger.outcome_ledger(decided).collect()}
        assert got == outcomes
        trips = ledger.stored_trips(decided)
        assert trips.count() == trips.select("dataset_id", "event_id").distinct().count()
        assert trips.count() == sum(1 for o in outcomes.values() if o == "ACCEPTED")


def test_batches_in_any_order_equal_one(spark):
    rows = make_log(7, 90)
    whole = stored_tables(spark, [rows])
    assert all(whole.values())
    in_order = sorted(rows, key=lambda r: (r[5], r[1], r[2]))
    assert stored_tables(spark, [in_order[:45], in_order[45:]]) == whole
    assert stored_tables(spark, [in_order[45:], in_order[:45]]) == whole
    shuffled = random.Random(3).sample(rows, len(rows))
    # The last batch is taken in for a second time.
    assert stored_tables(spark, [shuffled[:30], shuffled[30:60], shuffled[60:], shuffled[20:50]]) == whole


def test_redelivery_changes_nothing(spark):
    runs, datasets = catalogs(spark)
    rows = make_log(11)
    again = [(t, p, o + 1000, k, v, s + dt.timedelta(hours=1), ty) for t, p, o, k, v, s, ty in rows]
    once = ledger.outcome_ledger(decide(spark, rows, runs, datasets))
    twice = ledger.outcome_ledger(decide(spark, rows + again, runs, datasets))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_only_refused_records_carry_key_and_payload_hash(spark, small_dir):
    decided = log.decisions(spark, small_dir)
    carried = decided.groupBy("admitted").agg(F.count("key"), F.count("payload_sha256")).collect()
    assert {tuple(row)[1:] for row in carried if row.admitted} == {(0, 0)}
    whole = ledger.decide(ledger.gate(log.log_records(spark, small_dir), log.runs(spark, small_dir),
                                      log.datasets(spark, small_dir)))
    dead = [ledger.dead_letters(rows) for rows in (decided, whole)]
    assert dead[0].exceptAll(dead[1]).isEmpty() and dead[0].count() == dead[1].count() > 0
