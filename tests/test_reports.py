"""Reports whose totals follow from the normalized rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tripledger.plans import jobs, log, sources


def test_inspection_counts_every_row_once(spark, small_dir):
    reasons = Counter(r.reason_code for r in sources.normalize_trips(spark, small_dir).select("reason_code").collect())
    row = sources.inspect_source(spark, small_dir).first()
    assert row[1:4] == (sum(reasons.values()), reasons[None], sum(reasons.values()) - reasons[None])
    assert row.reason_counts == {reason: n for reason, n in reasons.items() if reason}


def test_rejection_trend_covers_all_rejected_rows(spark, small_dir):
    rows = sources.rejection_trend(spark, small_dir).collect()
    rejected = sources.normalize_all_sources(spark, small_dir).filter("reason_code is not null").count()
    assert len({(r.day, r.reason_code) for r in rows}) == len(rows)
    assert sum(r.rejections for r in rows) > rejected
    assert all(r.share == r.rejections / r.source_rows <= 1 for r in rows)


def test_zone_shares_sum_to_one(spark, small_dir):
    by_hour, by_zone, rows = defaultdict(float), defaultdict(dict), jobs.zone_skew_report(spark, small_dir).collect()
    for row in rows:
        by_hour[row.dataset_id, row.pickup_hour_utc] += row.hour_share
        by_zone[row.dataset_id].setdefault(row.pickup_zone_id, row.zone_share)
    assert len(rows) == log.hourly_zone_stats(spark, small_dir).count()
    assert all(total == pytest.approx(1) for total in by_hour.values())
    assert all(sum(zones.values()) == pytest.approx(1) for zones in by_zone.values())
