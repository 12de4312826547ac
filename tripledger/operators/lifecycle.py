"""Log records and run changes replayed together in time order.

A record meets its run in the state of that moment, and a run only completes when its outcomes so far
number as many as expected. A run is open during one span of time, so its records need not be walked one
by one: requests alone tell when it opens, and the outcomes counted between its completion requests
tell which of them closes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import ledger, stats
from tripledger.operators.joins import small_dimension
from tripledger.sources.store import TableStore

COUNTERS = ("input_count", "accepted_count", "duplicate_count", "rejected_count")
_CLOSING = {"COMPLETE": config.COMPLETED, "FAIL": config.FAILED, "CANCEL": config.CANCELLED}


def _moment(time: Column, *, of_record: bool) -> Column:
    """Place in the merged order: by time, requests before records, then by id or by position."""
    first, second = ("partition", "offset") if of_record else ("request_id", None)
    return F.struct(time.alias("time"), F.lit(int(of_record)).alias("record"), F.col(first).cast("long").alias("a"),
                    (F.col(second) if second else F.lit(0)).cast("long").alias("b"))


def opened_runs(runs: DataFrame, requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every run with the moment ``opened`` from which it takes records, null if it never does.

    ``before`` is its state until then; ``dropped`` the moment at which a run that had not started was
    cancelled. A run that is absent from ``runs`` begins with the first request that may create it.
    """
    moment = _moment(F.col("requested_at"), of_record=False)
    first = {action: F.min(F.when(F.col("action") == action, moment)) for action in ("START", "CANCEL")}
    moves = requests.groupBy("run_id").agg(first["START"].alias("start"), first["CANCEL"].alias("cancel"))
    known = runs.select(F.col("id").alias("run_id"), "dataset_id", "state", "started_at", "finished_at", "created_at",
                        *COUNTERS).join(moves, "run_id", "left")
    is_created = F.col("state") == config.CREATED
    starts = is_created & F.col("start").isNotNull() & (F.col("cancel").isNull() | (F.col("start") < F.col("cancel")))
    # A run that is open from the beginning opens before any moment.
    beginning = F.struct(F.lit("0001-01-01 00:00:00").cast("timestamp").alias("time"), F.lit(0).alias("record"),
                         F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    existing = known.select(
        "run_id", "dataset_id", F.col("state").alias("before"), "started_at", "finished_at", "created_at", *COUNTERS,
        F.when(F.col("state") == config.RUNNING, beginning).when(starts, F.col("start")).alias("opened"),
        F.when(is_created & ~starts, F.col("cancel")).alias("dropped"))
    creations = (requests.filter(F.col("action") == "CREATE")
                 .join(datasets.select(F.col("id").alias("dataset_id")).distinct(), "dataset_id", "left_semi")
                 .join(runs.select(F.col("id").alias("run_id")), "run_id", "left_anti")
                 .groupBy("run_id").agg(F.min(F.struct(moment.alias("opened"), "dataset_id")).alias("c")))
    none = F.lit(None).cast("timestamp")
    created = creations.select(
        "run_id", "c.dataset_id", F.lit(None).cast("string").alias("before"), none.alias("started_at"),
        none.alias("finished_at"), F.col("c.opened.time").alias("created_at"),
        *[F.lit(0).cast("long").alias(c) for c in COUNTERS], "c.opened",
        F.lit(None).cast(existing.schema["dropped"].dataType).alias("dropped"))
    return existing.unionByName(created)


def _closings(store: TableStore, gated: DataFrame, opened: DataFrame, requests: DataFrame, batch: str) -> DataFrame:
    """(run_id, closed, final): the moment at which each run closes, if it does, and its state then."""
    asked = (requests.filter(F.col("action").isin(*_CLOSING)).withColumn(
        "moment", _moment(F.col("requested_at"), of_record=False))
        .join(opened.filter("opened is not null").select("run_id", "opened"), "run_id")
        .filter(F.col("moment") > F.col("opened")))
    certain = asked.filter(F.col("action") != "COMPLETE").groupBy("run_id").agg(
        F.min(F.struct("moment", "action")).alias("certain"))
    completions = (asked.filter((F.col("action") == "COMPLETE") & F.col("expected_count").isNotNull())
                   .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("moment", "expected_count"))).alias("tries")))
    # Each event counts from its first record that its open run would take. How many tries precede it is all
    # that matters, so a run of any size is counted in one step and leaves a row per try.
    firsts = (gated.filter("admitted").select("run_id", "event_id", _moment(F.col("timestamp"), of_record=True).alias("m"))
              .join(small_dimension(opened.filter("opened is not null").select("run_id", "opened")), "run_id")
              .filter(F.col("m") > F.col("opened")).groupBy("run_id", "event_id").agg(F.min("m").alias("m")))
    slots = (firsts.join(small_dimension(completions), "run_id")
             .groupBy("run_id", F.size(F.filter("tries", lambda t: t["moment"] < F.col("m"))).alias("slot"))
             .agg(F.count(F.lit(1)).alias("n")))
    per_run = slots.groupBy("run_id").agg(F.collect_list(F.struct("slot", "n")).alias("slots"))
    so_far = lambda place: F.aggregate(F.filter("slots", lambda s: s["slot"] <= place), F.lit(0).cast("long"),
                                       lambda total, s: total + s["n"])
    tried = (completions.join(per_run, "run_id", "left")
             .withColumn("slots", F.coalesce("slots", F.expr("cast(array() as array<struct<slot:int,n:bigint>>)")))
             .withColumn("counted", F.transform("tries", lambda t, place: F.struct(
                 t["moment"].alias("moment"), (so_far(place) == t["expected_count"]).alias("ok"))))
             .select("run_id", F.filter("counted", lambda t: t["ok"]).alias("met"))
             .select("run_id", F.try_element_at("met", F.lit(1))["moment"].alias("completed")))
    both = certain.join(tried, "run_id", "full")
    action = F.col("certain.action")
    completes = F.col("completed").isNotNull() & (F.col("certain").isNull() | (F.col("completed") < F.col("certain.moment")))
    store.write("closings", both.select(
        "run_id", F.when(completes, F.col("completed")).otherwise(F.col("certain.moment")).alias("closed"),
        F.when(completes, F.lit(config.COMPLETED)).when(action == "FAIL", F.lit(config.FAILED))
        .when(action == "CANCEL", F.lit(config.CANCELLED)).alias("final")).filter("closed is not null"), batch)
    return store.read_batch("closings", batch)


def replay_lifecycle(store: TableStore, records: DataFrame, runs: DataFrame, requests: DataFrame, datasets: DataFrame,
                     batch: str = "lifecycle") -> DataFrame:
    """Replay ``records`` and ``requests`` in time order; returns every run's final state and counters.

    Starts from ``runs`` as they stand and an empty ledger. Writes the outcome ledger, the dead letters
    and the runs with their final states and counters, frozen at completion. ``refused_count`` counts
    the run's valid records that it did not take and that repeat no outcome.
    """
    store.write("opened_runs", opened_runs(runs, requests, datasets), batch)
    opened = store.read_batch("opened_runs", batch)
    # The gate as if every run were open; when it really is comes next.
    open_runs = opened.select(F.col("run_id").alias("id"), "dataset_id", F.lit(config.RUNNING).alias("state"))
    store.write("gated", ledger.gate(records, open_runs, datasets), batch)
    gated = store.read_batch("gated", batch)
    closings = _closings(store, gated, opened, requests, batch)
    spans = opened.select("run_id", "opened").join(closings, "run_id", "left")
    moment = _moment(F.col("timestamp"), of_record=True)
    is_open = F.coalesce((moment > F.col("opened")) & (F.col("closed").isNull() | (moment < F.col("closed"))), F.lit(False))
    met = gated.join(small_dimension(spans), "run_id", "left").withColumn("is_open", is_open)
    met = (met.withColumn("gate_error", F.when(F.col("valid") & ~F.col("is_open"), F.lit(ledger.RUN_NOT_RUNNABLE))
                          .otherwise(F.col("gate_error")))
           .withColumn("admitted", F.col("admitted") & F.col("is_open")).select(*gated.columns))
    store.write("met", met, batch)
    store.write("decisions", ledger.decide(store.read_batch("met", batch)), batch)
    decided = store.read_batch("decisions", batch)
    store.write("outcomes", ledger.outcome_ledger(decided), batch)
    store.write("dead_letters", ledger.dead_letters(decided), batch)

    counted = stats.outcome_counts(store.read_batch("outcomes", batch)).select(
        "run_id", *[F.col(c).alias(f"new_{c}") for c in COUNTERS])
    refused = decided.filter(F.col("role") == ledger.GATE_FAILED).groupBy("run_id").agg(F.count(F.lit(1)).alias("refused_count"))
    was_complete = F.coalesce(F.col("before") == config.COMPLETED, F.lit(False))
    state = (F.when(F.col("final").isNotNull(), F.col("final")).when(F.col("opened").isNotNull(), F.lit(config.RUNNING))
             .when(F.col("dropped").isNotNull(), F.lit(config.CANCELLED)).otherwise(F.col("before")))
    counters = [F.when(was_complete, F.col(c)).otherwise(F.coalesce(f"new_{c}", F.lit(0))).cast("long").alias(c)
                for c in COUNTERS]
    final = (opened.join(closings, "run_id", "left").join(counted, "run_id", "left").join(refused, "run_id", "left")
             .select("run_id", "dataset_id", state.alias("state"),
                     F.coalesce("started_at", F.when(F.col("opened.record") == 0, F.col("opened.time"))).alias("started_at"),
                     F.coalesce("finished_at", "closed.time").alias("finished_at"), "created_at", *counters,
                     F.coalesce("refused_count", F.lit(0)).alias("refused_count")))
    store.write("runs", final.withColumnRenamed("run_id", "id"), batch)
    store.discard(["gated", "met"], batch)
    return store.read_batch("runs", batch).select(F.col("id").alias("run_id"), "dataset_id", "state", *COUNTERS,
                                                  "refused_count")
