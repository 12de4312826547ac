"""Comparison of table sets, and tables written at the same time."""

from __future__ import annotations

import threading

from tripledger.operators.parity import table_parity
from tripledger.plans import jobs
from tripledger.sources.store import TableStore


def test_repeats_nulls_and_empty_tables_compare_in_one_query(spark):
    schema = "id int, text string"
    some = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], schema)
    others = spark.createDataFrame([(1, "a"), (2, None), (4, "d"), (4, "d")], schema)
    none = spark.createDataFrame([], schema)
    spark.sparkContext.setJobGroup("parity-building", "no table is counted on its own")
    compared = table_parity(spark, {"mixed": some, "same": some, "none": none, "ids": some},
                            {"mixed": others, "same": some, "none": none, "ids": others}, ignore=["text"])
    assert not list(spark.sparkContext.statusTracker().getJobIdsForGroup("parity-building"))
    assert {tuple(row) for row in compared.collect()} == {
        ("mixed", 4, 4, 2, 2, False), ("same", 4, 4, 0, 0, True), ("none", 0, 0, 0, 0, True), ("ids", 4, 4, 2, 2, False)}


def test_independent_tables_are_written_at_the_same_time(spark, monkeypatch):
    store, write, both = jobs.new_store(spark, "together"), TableStore.write, threading.Barrier(2, timeout=60)
    monkeypatch.setattr(TableStore, "write", lambda *given: (both.wait(), write(*given)))
    store.write_together({"few": spark.range(3), "more": spark.range(5)}, "first")
    assert (store.read_batch("few", "first").count(), store.read_batch("more", "first").count()) == (3, 5)
