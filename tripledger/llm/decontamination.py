"""Find benchmark items in documents, small edits included.

An item with at most k edits, cut into k + 1 pieces, keeps at least one piece unchanged. All pieces
are searched in one pass over each text. The pieces are short, so most hits are chance: each edit
changes at most one of an item's bits of five characters, and a place that lacks more than k of them
is passed over. At the others Myers' bit-parallel algorithm gives the least edit distance between
the item and any part of the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import small_batches, written

MAX_EDITS = 0.1
# Shorter items are everyday phrases that stand everywhere.
MIN_ITEM = 16
BIT = 5
# Characters of items that are searched in one pass over the documents.
BLOCK_CHARACTERS = 2_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(length: int) -> int:
    """Edits allowed in an item: a tenth of its length."""
    return int(length * MAX_EDITS)


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece): one piece more than the item's edit budget, of even lengths."""
    count = edit_budget(len(item)) + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def lacks(part: str, bits: list[str], most: int) -> bool:
    """Whether more than ``most`` of the bits are not in a part of a text."""
    for bit in bits:
        if bit not in part:
            most -= 1
            if most < 0:
                return True
    return False


def closest(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` that is closest to ``item``."""
    places: dict[str, int] = {}
    for i, character in enumerate(item):
        places[character] = places.get(character, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best, best_end = distance, 0
    for end, character in enumerate(text, 1):
        equal = places.get(character, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | every & ~(diagonal | up), up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        if distance < best:
            best, best_end = distance, end
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        up, down = right_down | every & ~(diagonal | right_up), right_up & diagonal
    return best, best_end


class ItemSearch:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: dict[str, list[int]] = {}
        for item_id, item in items:
            self.items.setdefault(item, []).append(item_id)
        self.automaton, owners = ahocorasick.Automaton(), {}
        self.bits = {item: [item[i:i + BIT] for i in range(0, len(item) - BIT + 1, BIT)] for item in self.items}
        for item in self.items:
            if len(item) >= MIN_ITEM:
                for offset, piece in pieces(item):
                    owners.setdefault(piece, []).append((item, offset))
        for piece, found in owners.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def _windows(self, text: str) -> dict[str, list[list[int]]]:
        """The parts of the text, by item, in which the item may stand; parts do not overlap."""
        windows: dict[str, list[list[int]]] = {}
        for end, (length, found) in self.automaton.iter(text) if len(self.automaton) else ():
            for item, offset in found:
                budget = edit_budget(len(item))
                first = end + 1 - length - offset - budget
                windows.setdefault(item, []).append([max(0, first), first + len(item) + 2 * budget])
        for item, parts in windows.items():
            parts.sort()
            joined = [parts[0]]
            for start, end in parts[1:]:
                if start <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], end)
                else:
                    joined.append([start, end])
            windows[item] = joined
        return windows

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, distance, end) of each item found, at its closest place."""
        text = normalised(text)
        best = {text: (0, len(text))} if text in self.items else {}
        for item, parts in self._windows(text).items():
            budget = edit_budget(len(item))
            for start, end in parts:
                part = text[start:end]
                if lacks(part, self.bits[item], budget):
                    continue
                place = part.find(item)
                distance, stop = (0, place + len(item)) if place >= 0 else closest(item, part)
                if distance <= budget and (item not in best or distance < best[item][0]):
                    best[item] = distance, start + stop
                if not distance:
                    break
        return [(item_id, *found) for item, found in best.items() for item_id in self.items[item]]


@lru_cache(maxsize=1)
def _search_of(block: _Block) -> ItemSearch:
    return ItemSearch(block.items.value)


class _Block:
    """A broadcast block of items; equal by name, so that a worker prepares its search once."""

    def __init__(self, items):
        self.name, self.items = uuid.uuid4().hex, items

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Block) and self.name == other.name

    def __hash__(self) -> int:
        return hash(self.name)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, whatever the size of the benchmark."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        text = normalised(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, end) for each item that a document holds.

    An item is found when some part of the text differs from it in at most a tenth of its
    characters; letter case and white space do not count. Items of fewer than 16 characters are
    found only as whole documents. ``end`` is where the closest part ends in the normalised text.
    Missing and empty items and texts match nothing. Repeated rows each give their matches; other
    columns play no part. A benchmark larger than one block takes one pass over ``docs`` for each.
    """
    schema = "doc_id long, item_id long, distance long, end long"
    spark, found = docs.sparkSession, None
    small_batches(spark)

    def scan(items: list[tuple[int, str]]) -> DataFrame:
        block = _Block(spark.sparkContext.broadcast(items))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = _search_of(block)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for hit in search.search(text.as_py())]
                yield pa.RecordBatch.from_pydict({
                    name: pa.array([row[i] for row in rows], pa.int64())
                    for i, name in enumerate(("doc_id", "item_id", "distance", "end"))})

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(match, schema)

    for items in _blocks(benchmark):
        matches = scan(items)
        found = matches if found is None else written(found.unionByName(matches), "benchmark-matches")
    return spark.createDataFrame([], schema) if found is None else found
