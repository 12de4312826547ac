"""Exact top-k search by inner product over integer vectors, in buckets of similar length.

The vectors are stored in order of length, so that each batch a task reads is a bucket of similar
lengths. What a query's best products so far demand of the cosine in a bucket decides how the bucket
is searched: not at all, if no vector in it is long enough; by length, if the demand is low; by a few
coordinates that a vector of that cosine must have in range, if it is high. The remaining candidates'
products are computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.storage import written

SCALE = 1024
QUERY_BLOCK = 4096
BUCKET = 4096
# Products with so many vectors give each query a first lower bound for its k-th best.
STARTING_VECTORS = 2048
# From this local cosine on, coordinates prune more than lengths do.
COSINE_BY_COORDINATE = 0.5
COORDINATES = 4
# Rounding of lengths and cosines stays far below this.
_SLACK = 1e-9
# Sums of products below this are exact as doubles.
_EXACT = float(1 << 53)
_LOWEST = np.iinfo(np.int64).min


def integer_vectors(rows: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector, length): components times ``scale``, rounded down; unusable vectors are left out."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < float(1 << 31)))
    return (rows.filter(F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), scaled.cast("array<long>").alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))


def _matrix(vectors: pa.Array | list, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in enumerate(vectors):
        values = vector.values.to_numpy() if isinstance(vector, pa.Scalar) else vector
        out[row, :min(width, len(values))] = values[:width]
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: in floating point where no sum can leave its range of integers."""
    top = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if top < _EXACT:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


class Queries:
    """A block of queries and the best (score, id) that each has met."""

    def __init__(self, ids: list[int], vectors: list[list[int]], k: int):
        self.ids, self.k = np.array(ids, dtype=np.int64), k
        self.width = max(map(len, vectors), default=0)
        self.matrix = _matrix(vectors, self.width)
        self.lengths = np.sqrt((self.matrix.astype(np.float64) ** 2).sum(axis=1))
        self.units = self.matrix / np.maximum(self.lengths, 1.0)[:, None]
        # The coordinates in which each query is largest.
        self.focus = np.argsort(-np.abs(self.units), axis=1)[:, :COORDINATES]
        self.floor = np.full(len(ids), _LOWEST, dtype=np.int64)
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))
                                                            for _ in ids]

    def offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.floor[query]) & (ids != self.ids[query])
        if not good.any():
            return
        scores = np.concatenate([self.found[query][0], scores[good]])
        ids = np.concatenate([self.found[query][1], ids[good]])
        best = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = scores[best], ids[best]
        if len(best) == self.k:
            self.floor[query] = max(self.floor[query], scores[best[-1]])

    def search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Look through one bucket, whose vectors stand in descending order of length."""
        if not len(ids):
            return
        reach = self.lengths * lengths[0]
        floor = self.floor.astype(np.float64)
        # A query or bucket of length 0 has products of 0 only.
        cosine = np.where(reach > 0, floor / np.maximum(reach, 1e-300), np.where(floor > 0, 2.0, -1.0))
        by_length = np.flatnonzero(cosine < COSINE_BY_COORDINATE)
        if len(by_length):
            # Vectors too short for every one of these queries stand at the end.
            shortest = np.min(np.where(floor[by_length] > 0, floor[by_length] / np.maximum(
                self.lengths[by_length], 1.0), 0.0)) * (1 - _SLACK)
            count = int(np.searchsorted(-lengths, -shortest, side="right"))
            for query, scores in zip(by_length, products(self.matrix[by_length], vectors[:count])):
                self.offer(query, scores, ids[:count])
        by_coordinate = np.flatnonzero((cosine >= COSINE_BY_COORDINATE) & (cosine <= 1 + _SLACK))
        if len(by_coordinate):
            units = (vectors / np.maximum(lengths, 1.0)[:, None]).T
            spread = np.arccos(np.minimum(cosine[by_coordinate], 1.0))
            angles = np.arccos(np.clip(np.take_along_axis(self.units, self.focus, 1)[by_coordinate], -1.0, 1.0))
            lows = np.cos(np.minimum(angles + spread[:, None], math.pi)) - 1e-6
            highs = np.cos(np.maximum(angles - spread[:, None], 0.0)) + 1e-6
            for query, low, high in zip(by_coordinate, lows, highs):
                focus = units[self.focus[query]]
                left = np.flatnonzero(((focus >= low[:, None]) & (focus <= high[:, None])).all(axis=0))
                if len(left):
                    self.offer(query, products(self.matrix[query:query + 1], vectors[left])[0], ids[left])


def _search_block(stored: DataFrame, queries: list, floors: dict[int, int], k: int) -> DataFrame:
    """(query, query_id, vec_id, score): the best of each partition for every query of the block."""
    ids, vectors = [row.vec_id for row in queries], [row.vector for row in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Queries(ids, vectors, k)
        for query, floor in floors.items():
            block.floor[query] = floor
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(-lengths, kind="stable")
            lengths, vec_ids = lengths[order], batch["vec_id"].to_numpy()[order]
            matrix = _matrix(batch["vector"], block.width)[order]
            for start in range(0, len(order), BUCKET):
                part = slice(start, start + BUCKET)
                block.search(vec_ids[part], matrix[part], lengths[part])
        places = np.repeat(np.arange(len(ids)), [len(scores) for scores, _ in block.found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(block.ids[places]),
             pa.array(np.concatenate([found for _, found in block.found] or [[]]).astype(np.int64)),
             pa.array(np.concatenate([scores for scores, _ in block.found] or [[]]).astype(np.int64))],
            names=["query", "query_id", "vec_id", "score"])

    return stored.select("vec_id", "vector", "length").mapInArrow(
        search, "query long, query_id long, vec_id long, score long")


def top_products(rows: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding",
                 query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query, over all rows.

    ``rows`` has ``vec_id`` and ``vector``; the rows that fulfil ``is_query``, a condition on ``vec_id``,
    are the queries. Components are scaled and rounded down to integers first. Rows with the query's own
    id are left out; equal scores go by ascending ``vec_id``. Vectors that are null or hold a null, a
    value that is not finite or one beyond 2**21 take no part, nor do rows without an id; a shorter
    vector counts as ending in zeros. A repeated query row gets its result each time.
    """
    stored = integer_vectors(rows, vector)
    # Ids spread vectors of equal length over several partitions.
    stored = written(stored.repartitionByRange(F.desc("length"), "vec_id")
                     .sortWithinPartitions(F.desc("length"), "vec_id"), "vectors")
    numbered = stored.filter(is_query).select("vec_id", "vector", F.monotonically_increasing_id().alias("n"))
    queries = written(numbered, "queries")
    count = queries.count()
    # Even blocks of a bounded size: only one at a time passes the driver on its way to the tasks.
    blocks = -(-count // query_block)
    start = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(STARTING_VECTORS).collect()
    found = None
    for number in range(blocks):
        block = queries.filter(F.pmod(F.xxhash64("n"), F.lit(blocks)) == number).collect()
        if not block:
            continue
        first = Queries([row.vec_id for row in block], [row.vector for row in block], k)
        for query, scores in enumerate(products(first.matrix, _matrix([row.vector for row in start], first.width))):
            first.offer(query, scores, np.array([row.vec_id for row in start]))
        floors = {query: int(floor) for query, floor in enumerate(first.floor) if floor > _LOWEST}
        part = written(_search_block(stored, block, floors, k).withColumn("block", F.lit(number)), "products")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
