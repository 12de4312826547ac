"""Taxis in service, feed defects and trials of rule changes, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from tripledger import config
from tripledger.operators import defects, rules
from tripledger.operators import normalize as norm
from tripledger.plans import alerts, jobs, sources, streams
from tripledger.sources import tables

HOUR = 3600
START = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def test_hours_of_all_files_hold_all_trip_time(spark, small_dir):
    total = sum((row.dropoff_at - row.pickup_at) // dt.timedelta(microseconds=1) * row.copies
                for row in sources.consolidate_trip_files(spark, small_dir).collect())
    hours = sources.taxis_in_service(spark, small_dir).collect()
    assert sum(row.occupied_micros for row in hours) == total
    assert all(0 < row.peak <= row.trips for row in hours)


def likelihood(k, n):
    return sum(part * math.log(part / n) for part in (k, n - k) if part)


def test_change_days_by_trying_every_day(spark):
    rng = random.Random(6)
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    counts = [(vendor, day(i), reason, rng.randrange(1, 50) * (9 if reason and i > 6 + vendor else 1))
              for vendor in (1, 2) for i in range(15) for reason in (None, "A", "B") if rng.random() < 0.8]
    counts += [(3, day(1), "A", 4), (None, day(1), "A", 4), (1, None, "A", 4), (4, day(1), None, 3), (4, day(2), None, 3)]
    counts += [(5, day(1), "A", 2), (5, day(2), "A", 2), (5, day(3), "A", 2)]  # always rejected: all days tie
    got = {(r.vendor_id, r.reason_code): r for r in defects.change_days(spark.createDataFrame(
        counts, "vendor_id bigint, day date, reason_code string, n bigint")).collect()}
    rows, bad = defaultdict(Counter), defaultdict(Counter)
    for vendor, when, reason, n in counts:
        if vendor is not None and when is not None:
            rows[vendor][when] += n
            if reason:
                bad[vendor, reason][when] += n
    expected = {key for key in bad if len(rows[key[0]]) > 1}
    assert set(got) == expected
    for vendor, reason in expected:
        n, k, gains = rows[vendor], bad[vendor, reason], {}
        for split in sorted(n)[1:]:
            n0, k0 = (sum(c[d] for d in n if d < split) for c in (n, k))
            gains[split] = likelihood(k0, n0) + likelihood(k.total() - k0, n.total() - n0) - likelihood(k.total(), n.total())
        first = min(d for d, gain in gains.items() if gain >= max(gains.values()) - defects.TIE)
        row = got[vendor, reason]
        assert row.change_day == first and abs(row.gain - gains[first]) < 2e-6
        assert row.share_before == sum(k[d] for d in n if d < first) / sum(n[d] for d in n if d < first)


def test_matches_counted_one_by_one(spark):
    rng = random.Random(7)
    values = Counter((kind, rng.choice([rng.randrange(-50, 50), rng.randrange(-10 ** 6, 10 ** 6)]))
                     for kind in config.RULE_PARAMETERS for _ in range(300))
    histogram = spark.createDataFrame([(k, m, n) for (k, m), n in values.items()] + [("HIGH_FARE", None, 9)],
                                      "kind string, metric bigint, n bigint")
    wanted = [(kind, rng.choice([rng.choice([m for k, m in values if k == kind]), -7, 10 ** 12, -10 ** 12]))
              for kind in config.RULE_PARAMETERS for _ in range(25)]
    versions = [(f"r{i}", 1, kind, f'{{"{config.RULE_PARAMETERS[kind][0]}": {limit}}}', True)
                for i, (kind, limit) in enumerate(wanted)] + [("other", 1, "NO_SUCH_KIND", None, True)]
    got = {row.rule_id: row.matches for row in rules.count_matches(histogram, spark.createDataFrame(
        versions, "rule_id string, rule_version int, kind string, parameters string, enabled boolean")).collect()}
    for i, (kind, limit) in enumerate(wanted):
        assert got[f"r{i}"] == sum(n for (k, m), n in values.items() if k == kind and (
            m > limit or kind == "UNUSUAL_DURATION" and m < 0)), (kind, limit)
    assert got["other"] == 0 and len(got) == len(versions)


def test_backtest_equals_counting_alerts_under_both_rule_sets(spark, small_dir):
    results = rules.apply_rule_changes(alerts.alert_rules(spark, small_dir),
                                       tables.read_table(spark, small_dir, tables.RULE_CHANGES))
    old = alerts.alert_rules(spark, small_dir)
    count = lambda rule_set: sum(rules.evaluate_rules(
        norm.accepted(sources.normalize_table(spark, small_dir, table)), rule_set).count()
        for table in (tables.TRIP_RECORDS, *tables.MONTHLY_TRIP_RECORDS))
    tried = alerts.backtest_rule_changes(spark, small_dir).collect()
    assert sum(row.alert_change for row in tried) == count(rules.updated_rules(old, results)) - count(old)
    assert any(row.alert_change for row in tried)


def test_published_files_equal_their_rows_after_a_restart(spark, small_dir):
    store = jobs.new_store(spark, "test-publication")
    columns = ["event_id", "pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id", "distance_milli_miles",
               "fare_cents", "reason_code", "detail"]
    want = Counter(row for table in (tables.TRIP_RECORDS, *tables.MONTHLY_TRIP_RECORDS)
                   for row in sources.normalize_table(spark, small_dir, table).select(*columns).collect())
    for _ in range(2):
        assert Counter(streams.stream_publish_trip_files(spark, small_dir, store).select(*columns).collect()) == want
    # The streams lose what they had noted of their progress and append every record again.
    again = jobs.new_store(spark, "test-publication-again")
    spark.read.parquet(store.path("log")).write.parquet(again.path("log"))
    assert Counter(streams.stream_publish_trip_files(spark, small_dir, again).select(*columns).collect()) == want


def test_more_trips_are_compared_by_more_tasks(spark, small_dir, monkeypatch):
    want = Counter(sources.trips_by_file(spark, small_dir).collect())
    monkeypatch.setattr(sources, "TRIPS_PER_TASK", 50)
    by_file = sources.trips_by_file(spark, small_dir)
    assert Counter(by_file.collect()) == want
    assert by_file.rdd.getNumPartitions() > 20
