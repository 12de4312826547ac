"""Top products against a search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripledger.llm.vector_search import Queries, top_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows, k):
    """Every query against every other row, in plain Python."""
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for query, q in usable:
        if query % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query)[:k]
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)]
    return sorted(want)


def search(spark, rows, k, **options):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, top_products(table, F.col("vec_id") % 10 == 0, k, **options).collect()))


def test_equals_plain_search(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(400):
        size = rng.choice([0.2, 1, 1, 4])
        rows.append((i, [float(np.float32(size * (c + rng.gauss(0, 0.1)))) for c in rng.choice(centres)]))
    # Made-up odd rows: ties, zeros, missing parts and values that are not finite.
    rows += [(1000, rows[3][1]), (1001, rows[3][1]), (1010, [0.0] * 8), (1020, None), (1030, [1.0, None]),
             (1040, [math.nan] * 8), (1050, [math.inf] * 8), (None, [1.0] * 8), (1060, [2.0, 1.0]), (1070, [])]
    assert search(spark, rows, 5, query_block=20) == plain_search(rows, 5)


def test_few_rows_and_none(spark):
    assert search(spark, [], 10) == []
    assert search(spark, [(10, [1.0])], 10) == []
    assert search(spark, [(10, [1.0]), (11, [-1.0])], 10) == [(10, 1, 11, -1024 * 1024)]


def test_every_way_through_a_bucket_is_exact():
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(3000, 6)) * rng.choice([50, 400, 3000], size=(3000, 1))).astype(np.int64)
    ids, lengths = np.arange(3000), np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths)
    queries = Queries(list(range(60)), vectors[:60].tolist(), 7)
    for start in range(0, 3000, 100):
        part = order[start:start + 100]
        queries.search(ids[part], vectors[part], lengths[part])
    for query in range(60):
        scores = vectors @ vectors[query]
        want = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        assert queries.found[query][1].tolist() == want
