"""Jobs that mend stored tables: backups, rewound consumers, late records and redriven dead letters.

They work on the tables of a ``TableStore`` that the log consumers keep, and take catalogs from a data
folder holding the tables by name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import consumers, corrections, ledger, lifecycle
from tripledger.operators.joins import small_dimension
from tripledger.plans import alerts, jobs, log
from tripledger.sources import tables
from tripledger.sources.store import TableStore
from tripledger.streaming import consumers as streaming

_POSITION = list(ledger.POSITION)
# Everything that the two consumers need to go on: their tables, and the decisions they compare with.
BACKED_UP = {
    "decisions": ("subject", ["subject"]), "outcomes": ("event_id", []), "trips": ("event_id", []),
    "rejections": ("event_id", []), "dead_letters": ("subject", []), "hourly_stats": ("", []),
    "alerts": ("", ["alert_id"]), "alert_outcomes": ("", _POSITION), "alert_dead_letters": ("", _POSITION),
}


def consumed_tables(store: TableStore) -> dict[str, DataFrame]:
    """The tables of both consumers by name, as they are now."""
    return ({name: consumers.analytics_table(store, name) for name in consumers.ANALYTICS_TABLES}
            | {name: consumers.alerts_table(store, name) for name in consumers.ALERT_TABLES})


def recover(spark: SparkSession, data_dir: str, backup: TableStore, since: dt.datetime) -> TableStore:
    """A new table set: the backup, and every log record from ``since`` on consumed after it.

    Records that the backup already holds change nothing, so any time before its last record will do.
    """
    store = jobs.new_store(spark, "recovered")
    corrections.copy_tables(backup, store, BACKED_UP, "backup")
    log_path = tables.table_path(data_dir, tables.EVENT_LOG)
    streaming.run_analytics(spark, log_path, store, store.path("_checkpoint-analytics"), lambda: log.runs(spark, data_dir),
                            lambda: log.datasets(spark, data_dir), since=since, name="analytics-")
    streaming.run_alerts(spark, log_path, store, store.path("_checkpoint-alerts"),
                         lambda: alerts.alert_rules(spark, data_dir), since=since, name="alerts-")
    return store


def redrive(spark: SparkSession, data_dir: str, store: TableStore, versions: Sequence[str], turn: int = 1) -> DataFrame:
    """Decide every quarantined record of ``store`` again, with further envelope ``versions`` accepted.

    Each record sees the outcomes there are and those of earlier redriven ones. Recovered outcomes,
    trips and rejections are added, and all but the records that fail again leave the quarantine. Returns
    the result per position. A further redrive takes the next ``turn``.
    """
    batch = f"redrive-{turn}"
    store.write("redriven", consumers.analytics_table(store, "dead_letters").select(*_POSITION), batch)
    redriven = store.read_batch("redriven", batch)
    records = log.log_records(spark, data_dir).join(small_dimension(redriven), _POSITION, "left_semi")
    consumers.process_analytics_batch(store, records, log.runs(spark, data_dir), log.datasets(spark, data_dir), batch,
                                      (config.ENVELOPE_VERSION, *versions), turn)
    decided = store.read_batch("decisions", batch).select(
        *_POSITION, F.when(F.col("failure").isNotNull(), "FAILED").otherwise(F.col("outcome")).alias("result"))
    # Retries leave no decision.
    return redriven.join(decided, _POSITION, "left").select(*_POSITION, F.coalesce("result", F.lit("RETRY")).alias("result"))


def redrive_dead_letters(spark: SparkSession, data_dir: str, versions: Sequence[str] = ("raw-event:v999",)) -> DataFrame:
    """Quarantined records of the whole log processed again, now that further envelope versions are read."""
    return redrive(spark, data_dir, jobs.rebuild_analytics(spark, data_dir), versions)


def replay_run_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state and counters of every run, with records and run changes replayed in time order."""
    return lifecycle.replay_lifecycle(
        jobs.new_store(spark, "lifecycle"), log.log_records(spark, data_dir), log.runs(spark, data_dir),
        tables.read_table(spark, data_dir, tables.RUN_REQUESTS), log.datasets(spark, data_dir))
