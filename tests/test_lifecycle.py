"""Records and run changes in time order, against a loop that handles them one at a time."""

from __future__ import annotations

import datetime as dt
import json
import random

from test_ledger import DATASETS, RUNS, make_log

from tripledger import schemas
from tripledger.operators import lifecycle
from tripledger.plans import jobs

REQUESTS = "request_id long, run_id string, dataset_id string, action string, expected_count long, requested_at timestamp"
STATES = {"r1": "RUNNING", "r2": "CREATED", "r3": "CREATED", "r4": "COMPLETED"}


def make_requests(seed):
    """Made-up requests: most completions expect a count that the run soon has."""
    rng = random.Random(seed)
    return [(number, rng.choice(["r1", "r2", "r2", "r3", "r4", "r9", "r8"]), rng.choice(["d1", "d1", "d2", "d7"]),
             rng.choice(["CREATE", "START", "START", "COMPLETE", "COMPLETE", "COMPLETE", "FAIL", "CANCEL"]),
             rng.choice([0, 1, 2, 2, 3, 3, 4, None]), dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rng.randint(0, 20)))
            for number in range(30)]


def one_at_a_time(records, requests):
    runs = {run: [dataset, STATES[run]] for run, dataset, _ in RUNS}
    frozen = {run for run, state in STATES.items() if state == "COMPLETED"}
    shas, outcomes, accepted, refused = dict(DATASETS), {}, set(), {}
    events = [((r[5], 0, r[0], 0), r) for r in requests] + [((r[5], 1, r[1], r[2]), r) for r in records]
    for (_, is_record, _, _), event in sorted(events, key=lambda e: e[0]):
        if not is_record:
            _, run, dataset, action, expected, _ = event
            if action == "CREATE":
                if dataset in shas and run not in runs:
                    runs[run] = [dataset, "RUNNING"]
            elif run in runs:
                state, done = runs[run][1], sum(pair[0] == run for pair in outcomes)
                if state == "CREATED" and action in ("START", "CANCEL"):
                    runs[run][1] = {"START": "RUNNING", "CANCEL": "CANCELLED"}[action]
                elif state == "RUNNING" and (action in ("FAIL", "CANCEL") or action == "COMPLETE" and expected == done):
                    runs[run][1] = {"FAIL": "FAILED", "CANCEL": "CANCELLED", "COMPLETE": "COMPLETED"}[action]
            continue
        try:
            envelope = json.loads(event[4])
        except ValueError:
            continue
        body = envelope.get("trip") or envelope["rejection"]
        is_trip = envelope["kind"] == "TRIP"
        if is_trip and (not body["SourceSHA256"].islower() or body["PickupZoneID"] <= 0):
            continue
        run, dataset, name = body["RunID"], body["DatasetID"], body["EventID"]
        if (run, name) in outcomes:
            continue
        if runs.get(run) != [dataset, "RUNNING"] or is_trip and shas[dataset] != body["SourceSHA256"]:
            refused[run] = refused.get(run, 0) + 1
        elif not is_trip:
            outcomes[run, name] = "REJECTED"
        else:
            outcomes[run, name] = "DUPLICATE" if (dataset, name) in accepted else "ACCEPTED"
            accepted.add((dataset, name))
    rows = []
    for run, (dataset, state) in runs.items():
        own = [outcome for pair, outcome in outcomes.items() if pair[0] == run]
        counts = [len(own), *[own.count(o) for o in ("ACCEPTED", "DUPLICATE", "REJECTED")]]
        rows.append((run, dataset, state, *([9, 5, 3, 1] if run in frozen else counts), refused.get(run, 0)))
    return sorted(rows)


def test_equals_one_at_a_time(spark):
    none = None
    runs = spark.createDataFrame(
        [(run, dataset, STATES[run], none, none, *([9, 5, 3, 1] if run == "r4" else [0] * 4), dt.datetime(2024, 1, 1))
         for run, dataset, _ in RUNS], schemas.RUNS)
    datasets = spark.createDataFrame(DATASETS, "id string, source_sha256 string")
    states = set()
    for seed in range(4):
        records, requests = make_log(seed, 90), make_requests(seed)
        got = lifecycle.replay_lifecycle(jobs.new_store(spark, "lifecycle"),
                                         spark.createDataFrame(records, schemas.LOG_RECORD), runs,
                                         spark.createDataFrame(requests, REQUESTS), datasets)
        want = one_at_a_time(records, requests)
        assert sorted(map(tuple, got.collect())) == want
        states |= {(row[2], row[3] > 0) for row in want}
    assert ("COMPLETED", True) in states
