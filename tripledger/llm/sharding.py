"""Placement of documents on shards by a lookup table that changes little when shards do.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take
turns in claiming their next free slot until the table is full, so each gets an equal share. A
document's slot is the hash of its key, and a broadcast of the table, whose size is fixed, gives
its shard.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard's number for each slot. ``slots`` must be prime and at least ``len(shards)``."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards):
        raise ValueError("shards need distinct names, and there must be a slot for each")
    seeds = [int.from_bytes(blake2b(name.encode(), digest_size=16).digest()) for name in shards]
    place = [seed % slots for seed in seeds]
    step = [(seed >> 64) % (slots - 1) + 1 for seed in seeds]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
    return table


def table_rows(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the lookup table as rows."""
    names = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    return (spark.range(1).select(F.posexplode(names).alias("slot", "number"))
            .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("number").cast("int") + 1).alias("shard")))


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """(key, slot, shard) of each document.

    Equal keys get the same shard. Rows without a key are spread by their text. An empty table
    gives an empty result; other columns play no part.
    """
    own = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64("text"))
    placed = docs.select(F.col(key), F.pmod(own, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table_rows(docs.sparkSession, shards, slots)), "slot").select(key, "slot", "shard")
