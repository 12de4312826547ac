"""Queries compared with their reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tripledger.plans import alerts, log, reports, sources

CASES = [
    (sources.load_zone_lookup, sources.APPROVED_ZONES_SQL),
    (alerts.resolve_rules, alerts.RULE_VERSIONS_SQL),
    (reports.dataset_status, reports.DATASET_STATUS_SQL),
    (reports.list_datasets, reports.DATASET_PAGE_SQL),
    (log.consumer_lag, log.CONSUMER_LAG_SQL),
    (log.read_event_log, log.UNCONSUMED_RECORDS_SQL),
    (log.redelivered_records, log.REDELIVERIES_SQL),
]
TABLES = ("zone_lookup", "event_log", "datasets", "replay_runs", "alert_rules", "consumer_offsets")


def normal(row):
    """Bytes as bytes, instants as naive UTC times."""
    def one(value):
        if isinstance(value, (bytes, bytearray, memoryview)):
            return bytes(value)
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return tuple(one(v) for v in row)


def connection(folder):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"create view {table} as select * from read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small_tables(spark, small_dir, job, sql):
    want = sorted((normal(r) for r in connection(small_dir).execute(sql).fetchall()), key=repr)
    got = sorted((normal(r) for r in job(spark, small_dir).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("job,sql", CASES[2:], ids=[job.__name__ for job, _ in CASES[2:]])
def test_odd_tables(spark, odd_dir, job, sql):
    want = sorted((normal(r) for r in connection(odd_dir).execute(sql).fetchall()), key=repr)
    got = sorted((normal(r) for r in job(spark, odd_dir).collect()), key=repr)
    assert got == want
