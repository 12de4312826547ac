"""The run life cycle: requested changes applied in order, with legal moves only.

Legal moves: CREATED to RUNNING (START) or CANCELLED (CANCEL); RUNNING to COMPLETED
(COMPLETE), FAILED (FAIL) or CANCELLED (CANCEL). CREATE adds a RUNNING run. COMPLETE also
needs the expected count to equal the run's outcomes in the ledger, and freezes the counters.
Requests of one run only touch that run, so runs and requests are co-grouped by run id and
each group is folded in request order in a pandas task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger import config

RESULT = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("run_id", T.StringType()),
    T.StructField("verdict", T.StringType()), T.StructField("state_after", T.StringType()),
    T.StructField("dataset_id", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("frozen", T.BooleanType()),
    # The request's place in the order of application within its run.
    T.StructField("step", T.LongType()),
])
_MOVES = {
    ("START", config.CREATED): config.RUNNING,
    ("CANCEL", config.CREATED): config.CANCELLED,
    ("CANCEL", config.RUNNING): config.CANCELLED,
    ("COMPLETE", config.RUNNING): config.COMPLETED,
    ("FAIL", config.RUNNING): config.FAILED,
}


def _none(value):
    return None if value is None or (not isinstance(value, str) and pd.isna(value)) else value


def _fold(run: pd.DataFrame, requests: pd.DataFrame) -> pd.DataFrame:
    state = dataset = started = finished = created = None
    if not run.empty:
        first = run.iloc[0]
        state, dataset = first["state"], first["dataset_id"]
        started, finished, created = _none(first["started_at"]), _none(first["finished_at"]), first["created_at"]
    out = []
    ordered = requests.sort_values(["requested_at", "request_id"])
    for step, request in enumerate(ordered.itertuples(index=False)):
        verdict, frozen = "OK", False
        if request.action == "CREATE":
            if not bool(request.dataset_exists):
                verdict = "NOT_FOUND"
            elif state is not None:
                verdict = "CONFLICT"
            else:
                state, dataset = config.RUNNING, request.dataset_id
                started = created = request.requested_at
        elif state is None:
            verdict = "NOT_FOUND"
        else:
            target = _MOVES.get((request.action, state))
            expected = _none(request.expected_count)
            if target is None:
                verdict = "CONFLICT"
            elif request.action == "COMPLETE" and (expected is None or int(expected) != int(request.outcomes)):
                verdict = "CONFLICT"
            else:
                if target == config.RUNNING:
                    started = request.requested_at
                else:
                    finished = request.requested_at if started is not None else None
                frozen = target == config.COMPLETED
                state = target
        out.append(dict(request_id=int(request.request_id), run_id=request.run_id, verdict=verdict,
                        state_after=state, dataset_id=dataset, started_at=started, finished_at=finished,
                        created_at=created, frozen=frozen, step=step))
    return pd.DataFrame(out, columns=[f.name for f in RESULT.fields])


def apply_run_transitions(runs: DataFrame, requests: DataFrame, datasets: DataFrame, counters: DataFrame) -> DataFrame:
    """One verdict row per request (plus the run's fields after it), in request order per run.

    ``counters`` holds the ledger's outcome counts per run (run_id, input_count, ...).
    """
    known = datasets.select(F.col("id").alias("dataset_id")).distinct().withColumn("dataset_exists", F.lit(True))
    enriched = (requests.join(known, "dataset_id", "left")
                .join(counters.select("run_id", F.col("input_count").alias("outcomes")), "run_id", "left")
                .select("request_id", "run_id", "dataset_id", "action", "expected_count", "requested_at",
                        F.coalesce("dataset_exists", F.lit(False)).alias("dataset_exists"),
                        F.coalesce("outcomes", F.lit(0)).alias("outcomes")))
    current = runs.select(F.col("id").alias("run_id"), "dataset_id", "state", "started_at", "finished_at", "created_at")

    def fold(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if right.empty:
            return pd.DataFrame(columns=[f.name for f in RESULT.fields])
        return _fold(left, right)

    return current.groupBy("run_id").cogroup(enriched.groupBy("run_id")).applyInPandas(fold, RESULT)


def updated_runs(runs: DataFrame, results: DataFrame, counters: DataFrame) -> DataFrame:
    """The runs table after the requests: last state per run, frozen counters on completion.

    Only accepted requests count, so a refused one leaves a run and its counters as they are.
    """
    last = results.filter(F.col("verdict") == "OK").groupBy("run_id").agg(
        F.max_by(F.struct("dataset_id", "state_after", "started_at", "finished_at", "created_at", "frozen"),
                 "step").alias("_l"))
    changed = last.join(counters.drop("dataset_id", "state"), "run_id", "left").select(
        F.col("run_id").alias("id"), "_l.dataset_id", F.col("_l.state_after").alias("state"), "_l.started_at",
        "_l.finished_at",
        *[F.when(F.col("_l.frozen"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("input_count", "accepted_count", "duplicate_count", "rejected_count")],
        "_l.created_at")
    untouched = runs.join(last.select(F.col("run_id").alias("id")), "id", "left_anti")
    return untouched.select(*changed.columns).unionByName(changed)
