"""Ranked full-text search: exact inner products of sparse term vectors, found with ball trees.

A document is a sparse vector of saturated term frequencies, an item one of term weights, and a score
their inner product in integers. Each task arranges its documents in ball trees. The product with a
ball's centre plus its radius times the item's length bounds every score inside, so an item visits balls
from the highest bound down and stops where no better document can follow.

Documents are read once: only the items' terms are kept of them. The weights depend on all documents, so
the trees are built once these have been counted.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import small_batches, written

# Items are searched for in blocks of so many characters, which every task holds.
BLOCK_CHARACTERS = 1_000_000
# A tree holds the documents of so many term entries.
TREE_ENTRIES = 2_000_000
LEAF = 64
# Bounds are computed in doubles from values below 2**53; this covers their rounding many times over.
_SLACK = 1e-9

# In UTF-8, every byte of a character beyond ASCII is at least 0x80.
_SEPARATORS = re.compile(rb"[^0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with only A-Z in lower case."""
    # Lone surrogates can't be encoded strictly; they are characters like any other.
    return [term for term in _SEPARATORS.split((text or "").encode("utf-8", "surrogatepass").lower()) if term]


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def frequencies(tf: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """The saturated frequency of terms that occur ``tf`` times in documents of ``length`` terms."""
    average = np.array([10 + (90 * int(n) * documents) // total for n in length], dtype=np.int64)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * average)


class BallTree:
    """Sparse vectors in nested balls; rows are given as (indptr, columns, values)."""

    def __init__(self, indptr: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.indptr, self.columns, self.values, self.width = indptr, columns, values, width
        self.squares = np.add.reduceat(values.astype(np.float64) ** 2, indptr[:-1])
        # Per ball: centre (columns, values), radius, and its rows or two smaller balls.
        self.centres, self.radii, self.inside = [], [], []
        self._ball(np.arange(len(indptr) - 1))

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of ``rows`` stand, and where each row starts among them."""
        sizes = self.indptr[rows + 1] - self.indptr[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        return np.arange(sizes.sum()) + np.repeat(self.indptr[rows] - starts, sizes), starts

    def products(self, rows: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Inner products of ``rows`` with a dense vector, exact for integers."""
        at, starts = self._entries(rows)
        return np.add.reduceat(self.values[at] * dense[self.columns[at]], starts)

    def _ball(self, rows: np.ndarray) -> int:
        at, _ = self._entries(rows)
        centre = np.bincount(self.columns[at], self.values[at], self.width) / len(rows)
        distance = np.maximum(self.squares[rows] - 2 * self.products(rows, centre) + centre @ centre, 0.0)
        kept, number = np.flatnonzero(centre), len(self.centres)
        self.centres.append((kept, centre[kept]))
        # Subtracting squares loses half the digits; the margin is relative to what was subtracted.
        margin = _SLACK * (self.squares[rows].max() + centre @ centre)
        self.radii.append(math.sqrt(distance.max() + margin) * (1 + _SLACK))
        self.inside.append(rows)
        if len(rows) > LEAF:
            # Rows go to the nearer of two distant ones; a lopsided split is moved to the middle.
            first = self._row(rows[np.argmax(distance)])
            second = self._row(rows[np.argmax(self.squares[rows] - 2 * self.products(rows, first))])
            lean = self.products(rows, second - first) - (second @ second - first @ first) / 2
            order, cut = np.argsort(lean, kind="stable"), int((lean < 0).sum())
            if min(cut, len(rows) - cut) < len(rows) // 16:
                cut = len(rows) // 2
            self.inside[number] = (self._ball(rows[order[:cut]]), self._ball(rows[order[cut:]]))
        return number

    def _row(self, row: int) -> np.ndarray:
        part = slice(self.indptr[row], self.indptr[row + 1])
        return np.bincount(self.columns[part], self.values[part], self.width)

    def best(self, query: np.ndarray, keys: np.ndarray, k: int, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``found``, the best (score, -key) so far in ascending order, after looking through the tree."""
        reach = math.sqrt(float((query.astype(np.float64) ** 2).sum())) * (1 + _SLACK)

        def bound(ball: int) -> float:
            columns, values = self.centres[ball]
            return (float(values @ query[columns]) + reach * self.radii[ball]) * (1 + _SLACK)

        heap = [(-bound(0), 0)]
        while heap:
            top, ball = heapq.heappop(heap)
            # An equal score may still win by its key; no score is above 0 below a bound of 1.
            if -top < max(1, found[0][0] if len(found) == k else 1):
                break
            if isinstance(self.inside[ball], tuple):
                for child in self.inside[ball]:
                    heapq.heappush(heap, (-bound(child), child))
                continue
            rows = self.inside[ball]
            scores = self.products(rows, query)
            good = scores >= max(1, found[0][0] if len(found) == k else 1)
            found = sorted([*found, *zip(scores[good].tolist(), (-keys[rows[good]]).tolist())])[-k:]
        return found


def _kept_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and those of the vocabulary."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": batch["doc_id"], "n": [], "terms": [], "counts": []}
            for text in batch["text"]:
                words = terms(text.as_py())
                held = Counter(filter(None, map(vocabulary.get, words)))
                rows["n"].append(len(words))
                rows["terms"].append(list(held))
                rows["counts"].append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(rows["n"], pa.int64()), pa.array(rows["terms"], pa.list_(pa.int32())),
                 pa.array(rows["counts"], pa.list_(pa.int64()))], names=list(rows))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(stored: DataFrame, items: list[dict[int, int]], documents: int, total: int, width: int, k: int) -> DataFrame:
    """(item, doc_id, score): the best of each partition for every item, given as term -> weight."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = []
        for item in items:
            query = np.zeros(width, dtype=np.int64)
            query[list(item)] = list(item.values())
            queries.append(query)
        found: list[list[tuple[int, int]]] = [[] for _ in items]
        held: list[pa.RecordBatch] = []

        def look() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            counts = table["counts"].combine_chunks()
            sizes = np.array(table["terms"].combine_chunks().value_lengths())
            lengths = np.repeat(table["n"].to_numpy(), sizes)
            values = frequencies(counts.flatten().to_numpy(), lengths, documents, total)
            tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
                            table["terms"].combine_chunks().flatten().to_numpy().astype(np.int64), values, width)
            keys = table["doc_id"].to_numpy()
            for number, query in enumerate(queries):
                found[number] = tree.best(query, keys, k, found[number])
            held.clear()

        entries = 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].flatten())
            if entries >= TREE_ENTRIES:
                look()
                entries = 0
        if entries:
            look()
        rows = [(number, -key, score) for number, best in enumerate(found) for score, key in best]
        yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], pa.int64()) for at in range(3)],
                                         names=["item", "doc_id", "score"])

    # Documents without any of the terms score 0.
    return stored.filter("size(terms) > 0 and doc_id is not null").mapInArrow(
        search, "item long, doc_id long, score long")


def _blocks(items: DataFrame, characters: int) -> Iterator[list]:
    """The items in blocks of bounded length, so that the driver and the tasks hold one at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        size += len(row.text or "") + 1
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10,
                   block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item's text best.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are
    taken in lower case. A rare term weighs more, repetitions count less and less, and long documents
    need more of them; each different term of an item counts once. Equal scores go by ascending
    ``doc_id``; documents with a score of 0 are not listed.

    Missing and empty texts have no terms: as documents they count for nothing, as items they find
    nothing. Documents without an id count in the statistics and are not listed. Repeated rows each take
    a rank, repeated items each get their result; other columns play no part.
    """
    spark = docs.sparkSession
    small_batches(spark)
    found, place = None, 0
    for block in _blocks(items, block_characters):
        item_terms = [set(terms(row.text)) for row in block]
        # Numbered from 1: 0 would be dropped as false.
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*item_terms)), 1)}
        stored = written(_kept_terms(docs, vocabulary), "document-terms")
        documents, total = stored.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = dict(map(tuple, stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
        weights = [{vocabulary[term]: term_weight(documents, holding[vocabulary[term]])
                    for term in held if vocabulary[term] in holding} for held in item_terms]
        names = spark.createDataFrame([(place + number, row.item_id) for number, row in enumerate(block)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = _search(stored, weights, documents, max(total, 1), len(vocabulary) + 1, k)
        part = written(hits.withColumn("item", F.col("item") + place).join(F.broadcast(names), "item"), "matches")
        found = part if found is None else found.unionByName(part)
        place += len(block)
    if found is None:
        kind = items.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
