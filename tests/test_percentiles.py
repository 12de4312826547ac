"""Exact percentiles against sorting in Python, including values spread over many buckets."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from tripledger.plans.sources import exact_percentiles


def reference(values, q):
    ordered = sorted(values)
    return ordered[min(math.floor(len(ordered) * q), len(ordered) - 1)]


def ms(value):
    return float((Decimal(value) / Decimal(1000)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_matches_sorting(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.randint(0, 3_600_000_000) for _ in range(3000)],       # wide spread, many buckets
        "narrow": [rng.randint(500, 520) for _ in range(200)],             # many ties
        "signed": [rng.randint(-5_000_000, 5_000_000) for _ in range(301)],
        "one": [42_000],
        "huge": [0, 86_400_000_000, -86_400_000_000, 1],
        None: [7_000, 3_000, 5_000],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r for r in exact_percentiles(df, "g", "v", (0.5, 0.95, 0.99), 1000.0).collect()}
    for g, values in groups.items():
        row = got[g]
        assert row.samples == len(values)
        assert row.p50_ms == ms(reference(values, 0.5)), g
        assert row.p95_ms == ms(reference(values, 0.95)), g
        assert row.p99_ms == ms(reference(values, 0.99)), g
        assert (row.min_ms, row.max_ms) == (ms(min(values)), ms(max(values)))
        mean = (Decimal(sum(values)) / len(values) / 1000).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.avg_ms == float(mean)
