"""Jobs that write stored tables: the ledger rebuild, catalogs, file replays and publishing.

Each job takes a Spark session and a data folder holding the tables by name. The tables it
writes go to a fresh folder below the session's checkpoint folder (``config.work_dir``), or
to a ``TableStore`` the caller passes; the result is read back from what was written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import consumers, envelopes, replay, runs, stats
from tripledger.operators import normalize as norm
from tripledger.plans import log, sources
from tripledger.sources import event_log, tables, trip_files, zone_lookup
from tripledger.sources.store import TableStore

LEDGER_COLUMNS = ("run_id", "event_id", "dataset_id", "outcome", "reason_code", "topic", "partition", "offset")


def new_store(spark: SparkSession, name: str) -> TableStore:
    """An empty table store in a fresh folder below the work folder."""
    return TableStore(spark, config.new_run_dir(spark, name))


def rebuild_analytics(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> TableStore:
    """Decide the whole log in one batch into ``store``: ledger, trips, rejections, dead letters, stats."""
    return log.stored_analytics(spark, data_dir, store)


def build_event_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome ledger of the whole log, rebuilt from empty tables in one batch."""
    store = rebuild_analytics(spark, data_dir)
    return consumers.analytics_table(store, "outcomes").select(*LEDGER_COLUMNS)


def register_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset catalog after registering both raw trip files; ``created`` marks new rows."""
    store = new_store(spark, "catalog")
    files = trip_files.fingerprint_sources(spark, [tables.table_path(data_dir, t) for t in sources.RAW_TABLES])
    updated = replay.registration(log.datasets(spark, data_dir), files, F.current_timestamp())
    store.write("datasets", updated, "registration")
    return store.read_batch("datasets", "registration")


def apply_run_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and resulting state of every requested run change, applied in request order.

    Completion is checked against the outcome ledger rebuilt from the log; the updated runs
    table, with counters frozen at completion, is written beside the ledger.
    """
    store = rebuild_analytics(spark, data_dir)
    counts = stats.outcome_counts(consumers.analytics_table(store, "outcomes"))
    current = log.runs(spark, data_dir)
    results = runs.apply_run_transitions(current, tables.read_table(spark, data_dir, tables.RUN_REQUESTS),
                                         log.datasets(spark, data_dir), counts)
    store.write("run_requests", results, "transitions")
    results = store.read_batch("run_requests", "transitions")
    store.write("runs", runs.updated_runs(current, results, counts), "transitions")
    return results.select("request_id", "run_id", "verdict", "state_after")


def replay_files(spark: SparkSession, store: TableStore, paths: Sequence[str], zone_lookup_path: str,
                 label: str = "1", batch: str | None = None) -> DataFrame:
    """Replay raw trip files into ``store``: one dataset per file hash and one run per file.

    Registers the files, opens a RUNNING run per file, normalizes every row, stores
    outcomes, trips, rejections and hourly stats, then completes the runs with their frozen
    counters and returns them. The batch key defaults to the replay label, so starting the
    same replay again after a stop rewrites its partly written output in the same runs.
    """
    batch = batch or f"replay-{label}"
    clock = F.current_timestamp()
    rows = trip_files.scan_trip_source(spark, list(paths))
    files = trip_files.fingerprint_sources(spark, list(paths))
    replay.register_files(store, files, batch, clock)
    replay.open_runs(store, files, batch, clock, label)
    hashed = trip_files.with_source_hash(spark, rows, list(paths))
    zones = zone_lookup.load_zone_lookup(spark, zone_lookup_path)
    normalized = norm.normalize_trips(hashed, zones, keep=("source_path",))
    return replay.replay_normalized(store, normalized, batch, clock, label)


def replay_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw trip file: rows read and the accepted, duplicate and rejected counts of its run."""
    store = new_store(spark, "replay")
    completed = replay_files(spark, store, [tables.table_path(data_dir, tables.TRIP_RECORDS)],
                             tables.table_path(data_dir, tables.ZONE_LOOKUP))
    return replay.file_counts(completed)


def reconcile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw trip file once, then check its stored counters and stats against its rows."""
    store = new_store(spark, "reconcile")
    completed = replay_files(spark, store, [tables.table_path(data_dir, tables.TRIP_RECORDS)],
                             tables.table_path(data_dir, tables.ZONE_LOOKUP))
    return replay.reconcile_replay(sources.normalize_trips(spark, data_dir), completed, replay.replayed_stats(store))


def publish_files(spark: SparkSession, paths: Sequence[str], zone_lookup_path: str, log_path: str,
                  dataset_id: str | None = None, run_id: str | None = None, label: str = "publish",
                  topic: str = config.TRIP_TOPIC) -> DataFrame:
    """Normalize raw trip files and append one envelope per row to the log at ``log_path``.

    Without explicit ids each file's dataset id comes from its hash and its run id from the
    dataset, label and path, as a replay derives them. Returns key, value, event_id, kind of
    the envelopes written, read back from the log, which holds the only copy.
    """
    rows = trip_files.with_source_hash(spark, trip_files.scan_trip_source(spark, list(paths)), list(paths))
    zones = zone_lookup.load_zone_lookup(spark, zone_lookup_path)
    normalized = norm.normalize_trips(rows, zones, keep=("source_path",))
    keyed = replay.run_envelopes(normalized, label, dataset_id, run_id)
    start = event_log.end_offset(spark, log_path)
    event_log.append_records(spark, keyed.select("key", "value"), log_path, topic)
    end = event_log.end_offset(spark, log_path)
    appended = event_log.read_log(spark, log_path).filter((F.col("offset") >= start) & (F.col("offset") < end))
    return envelopes.with_identity(appended.select("key", "value"))


def publish_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the raw trip file published to a fresh log as a keyed, versioned envelope."""
    store = new_store(spark, "publish")
    return publish_files(spark, [tables.table_path(data_dir, tables.TRIP_RECORDS)],
                         tables.table_path(data_dir, tables.ZONE_LOOKUP), store.path("log"))


def zone_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's share of its dataset's trips, per hour and in all, to find zones that dominate."""
    store = new_store(spark, "zone-skew")
    store.write("hourly", log.hourly_zone_stats(spark, data_dir).select(
        "dataset_id", "pickup_zone_id", "pickup_hour_utc", "trip_count"), "report")
    hourly = store.read_batch("hourly", "report")
    total = lambda name, *keys: hourly.groupBy(*keys).agg(F.sum("trip_count").alias(name))
    return (hourly.join(total("in_hour", "dataset_id", "pickup_hour_utc"), ["dataset_id", "pickup_hour_utc"])
            .join(total("in_zone", "dataset_id", "pickup_zone_id"), ["dataset_id", "pickup_zone_id"])
            .join(total("in_all", "dataset_id"), "dataset_id")
            .select("dataset_id", "pickup_zone_id", "pickup_hour_utc", "trip_count",
                    (F.col("trip_count") / F.col("in_hour")).alias("hour_share"),
                    (F.col("in_zone") / F.col("in_all")).alias("zone_share")))
