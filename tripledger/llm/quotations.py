"""Conversations from messages that quote each other.

Mail and forum archives hold replies that repeat what they answer after ``>`` signs. The quoted
passages of each level are hashed and looked up among the messages' own texts, which links a reply
to what it answers. Following the links up gives the conversations, without any quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tripledger.llm.components import roots_of
from tripledger.llm.storage import small_batches, written

_QUOTE = re.compile(r"(?:\s?>)+")
_RUN = T.StructType().add("level", T.IntegerType()).add("key", T.LongType())
_PARSED = T.StructType().add("text", T.StringType()).add("key", T.LongType()).add("quoted", T.ArrayType(_RUN))


def passage_key(lines: list[str]) -> int | None:
    """The hash of a passage's words; letter case and line breaks do not count."""
    words = " ".join(lines).lower().split()
    if not words:
        return None
    value = xxh3_64_intdigest(" ".join(words).encode())
    return value - (1 << 64) if value >> 63 else value


def parse(text: str | None) -> tuple[str, int | None, list[tuple[int, int]]]:
    """The message's own text, its key, and (level, key) of each run of quoted lines."""
    own, runs, level = [], [], 0
    for line in (text or "").split("\n"):
        found = _QUOTE.match(line)
        depth = found.group().count(">") if found else 0
        if not depth:
            own.append(line)
        elif depth != level:
            runs.append((depth, [line[found.end():]]))
        else:
            runs[-1][1].append(line[found.end():])
        level = depth
    keys = [(depth, passage_key(lines)) for depth, lines in runs]
    return "\n".join(own).strip(), passage_key(own), [found for found in keys if found[1] is not None]


@F.pandas_udf(_PARSED)
def _parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [parse(text) for text in texts]
        yield pd.DataFrame({"text": pd.Series([row[0] for row in rows], dtype="object"),
                            "key": pd.Series([row[1] for row in rows], dtype="Int64"),
                            "quoted": pd.Series([[{"level": level, "key": key} for level, key in row[2]]
                                                 for row in rows], dtype="object")})


def _ranged(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` stored with their range partition as ``part``: a large group spans several parts."""
    return written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")


def _last_before(rows: DataFrame) -> DataFrame:
    """For each row of (key, id, asked): the largest id before it of a row of its key not ``asked``.

    Windows cover one part of a key; what earlier parts end with is added from a small table.
    """
    rows = _ranged(rows, "key", "id")
    original = F.when(~F.col("asked"), F.col("id"))
    ends = rows.groupBy("key", "part").agg(F.max(original).alias("end"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = written(ends.withColumn("carried", F.max("end").over(earlier)).drop("end"), "part-ends")
    # Ids are compared by range, so that a message never answers itself.
    within = Window.partitionBy("key", "part").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max(original).over(within)).join(ends, ["key", "part"])
            .withColumn("found", F.coalesce("near", "carried")))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``position``: their number, from 0, in their conversation by message id."""
    rows = _ranged(rows, "conversation_id", "message_id")
    earlier = Window.partitionBy("conversation_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = written(rows.groupBy("conversation_id", "part").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"), "part-sizes")
    within = Window.partitionBy("conversation_id", "part").orderBy("message_id")
    return (rows.withColumn("number", F.row_number().over(within)).join(before, ["conversation_id", "part"])
            .withColumn("position", F.col("before") + F.col("number") - 1))


def link_quotations(messages: DataFrame) -> DataFrame:
    """(conversation_id, position, message_id, parent_id, depth, text) of each message.

    ``messages`` has ``message_id`` (long, rising with time) and ``text``. A reply answers the
    latest earlier message whose own text it quotes at the lowest level found; where that message
    is missing, a deeper quote links the reply to an earlier one. ``conversation_id`` is the id of
    the conversation's first message, ``depth`` the number of answers above a message, and
    ``text`` the message without its quotes.

    Messages without quotes, or whose quotes match nothing, begin a conversation, as do missing
    and empty texts. Of rows that repeat an id, the one with the smallest text stands for all;
    rows without an id are left out, as nothing can refer to them. Other columns play no part.
    """
    small_batches(messages.sparkSession)
    rows = messages.filter("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id"))
    parsed = written(rows.agg(F.min("text").alias("raw")).select("message_id", _parsed("raw").alias("m"))
                     .select("message_id", "m.*"), "messages")
    quoted = parsed.select(F.col("message_id").alias("id"), F.explode("quoted").alias("q"))
    asked = quoted.groupBy("id", F.col("q.key").alias("key")).agg(F.min("q.level").alias("level"))
    originals = parsed.filter("key is not null").select("key", F.col("message_id").alias("id"))
    met = _last_before(originals.withColumn("asked", F.lit(False)).withColumn("level", F.lit(None).cast("int"))
                       .unionByName(asked.withColumn("asked", F.lit(True))))
    # The lowest level wins; of several passages at that level, the latest message.
    parents = written(met.filter("asked and found is not null").groupBy(F.col("id").alias("node"))
                      .agg(F.min(F.struct("level", (-F.col("found")).alias("latest"))).alias("best"))
                      .select("node", (-F.col("best.latest")).alias("parent")), "answers")
    roots = roots_of(parents).select(F.col("node").alias("message_id"), F.col("parent").alias("root"), "depth")
    linked = (parsed.select("message_id", "text")
              .join(parents.select(F.col("node").alias("message_id"), F.col("parent").alias("parent_id")),
                    "message_id", "left")
              .join(roots, "message_id", "left")
              .select(F.coalesce("root", "message_id").alias("conversation_id"), "message_id", "parent_id",
                      F.coalesce("depth", F.lit(0)).alias("depth"), "text"))
    return _numbered(linked).select("conversation_id", "position", "message_id", "parent_id", "depth", "text")
