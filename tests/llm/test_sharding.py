"""The lookup table is even and stable, and placement follows it."""

from __future__ import annotations

from collections import Counter

import pytest

from tripledger.llm.sharding import SLOTS, lookup_table, place_documents

SHARDS = [f"shard-{i}" for i in range(50)]


def test_table_is_even_and_changes_little():
    table = lookup_table(SHARDS)
    counts = Counter(table)
    assert len(table) == SLOTS and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup_table(SHARDS[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 49)
    assert moved < 0.1 * SLOTS


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a", "b", "c"], 2)])
def test_bad_shards(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_placement(spark):
    schema = "doc_id long, text string, slot string, shard string"
    docs = spark.createDataFrame([(i % 5000, "t", "s", None) for i in range(5010)]
                                 + [(None, f"text {i}", None, None) for i in range(500)] + [(None, None, None, None)],
                                 schema)
    rows = place_documents(docs, SHARDS).collect()
    table = lookup_table(SHARDS)
    assert len(rows) == docs.count() and all(r.shard == SHARDS[table[r.slot]] for r in rows)
    assert len({(r.doc_id, r.shard) for r in rows if r.doc_id is not None}) == 5000
    assert len({r.shard for r in rows if r.doc_id is None}) > 40
    assert place_documents(docs.limit(0), SHARDS).count() == 0
