"""Wall-clock localization against zoneinfo, and the deterministic ids against fixed vectors."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions import checks
from tripledger.operators import rules

NEW_YORK = ZoneInfo("America/New_York")
UTC = dt.timezone.utc


def reference(wall: dt.datetime):
    """NONEXISTENT, AMBIGUOUS, or the UTC instant, by trying both folds."""
    first = wall.replace(tzinfo=NEW_YORK, fold=0)
    second = wall.replace(tzinfo=NEW_YORK, fold=1)
    if first.astimezone(UTC).astimezone(NEW_YORK).replace(tzinfo=None) != wall:
        return "NONEXISTENT_LOCAL_TIMESTAMP"
    if first.utcoffset() != second.utcoffset():
        return "AMBIGUOUS_LOCAL_TIMESTAMP"
    return first.astimezone(UTC).replace(tzinfo=None)


def localize(spark, walls):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(walls)],
                               T.StructType([T.StructField("i", T.IntegerType()),
                                             T.StructField("t", T.TimestampNTZType())]))
    out = checks.with_localized(df, "t", "u", "MISSING_PICKUP_TIMESTAMP", "America/New_York")
    return out.select("i", F.unix_micros("u.value").alias("micros"), "u.reason_code", "u.detail").orderBy("i").collect()


def test_against_zoneinfo_around_both_changes(spark):
    walls = []
    for day in (dt.datetime(2024, 3, 10), dt.datetime(2024, 11, 3), dt.datetime(2024, 7, 1), dt.datetime(2023, 3, 12)):
        walls += [day + dt.timedelta(minutes=15 * k) for k in range(0, 16)]
    walls += [dt.datetime(2024, 3, 10, 2, 30, 0, 500000), dt.datetime(2024, 11, 3, 1, 59, 59, 999999), None]
    got = localize(spark, walls)
    for wall, row in zip(walls, got):
        if wall is None:
            assert row.reason_code == "MISSING_PICKUP_TIMESTAMP" and row.detail == "timestamp is required"
            continue
        want = reference(wall)
        if isinstance(want, str):
            assert row.reason_code == want, wall
            assert row.micros is None
        else:
            assert row.reason_code is None, wall
            assert row.micros == int((want - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1)), wall


def test_details_show_fraction_only_when_nonzero(spark):
    rows = localize(spark, [dt.datetime(2024, 3, 10, 2, 5), dt.datetime(2024, 11, 3, 1, 5, 7, 250000)])
    assert rows[0].detail == "nonexistent New York wall time: 2024-03-10T02:05:00"
    assert rows[1].detail == "ambiguous New York wall time: 2024-11-03T01:05:07.250000"


def test_session_time_zone_does_not_matter(spark):
    walls = [dt.datetime(2024, 6, 1, 12, 0), dt.datetime(2024, 1, 1, 0, 30)]
    before = localize(spark, walls)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = localize(spark, walls)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_instants_and_other_types(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp")
    out = checks.with_localized(df, "t", "u", "MISSING_DROPOFF_TIMESTAMP", "America/New_York").first()
    assert out.u.reason_code is None
    text = spark.createDataFrame([("2024-01-01 00:00:00",)], "t string")
    bad = checks.with_localized(text, "t", "u", "MISSING_DROPOFF_TIMESTAMP", "America/New_York").first()
    assert (bad.u.reason_code, bad.u.detail) == ("UNUSABLE_VALUE", "timestamp is not a datetime")


def test_event_id_vector(spark):
    df = spark.createDataFrame([("ab" * 32, 42), ("AB" * 32, 42)], "h string, n bigint")
    ids = [r.e for r in df.select(checks.event_id(F.col("h"), F.col("n"), "nyc-yellow:v1:").alias("e")).collect()]
    assert ids == ["deb9be0d41a3f263ea2ef69f050ecd28ab1197142e3fe41f0111dae6cd07bf81"] * 2


@pytest.mark.parametrize("h,n", [("ab" * 31, 1), ("zz" * 32, 1), ("ab" * 32, -1)])
def test_event_id_refuses_bad_input(spark, h, n):
    df = spark.createDataFrame([(h, n)], "h string, n bigint")
    with pytest.raises(Exception):
        df.select(checks.event_id(F.col("h"), F.col("n"), "nyc-yellow:v1:")).collect()


def test_alert_id_vector(spark):
    df = spark.createDataFrame([("evt123", "high_fare", 1)], "e string, r string, v int")
    got = df.select(rules.alert_id(F.col("e"), F.col("r"), F.col("v")).alias("a")).first().a
    assert got == "9b156e785c3c21e87782494b7f9b5ff83c541ab2bf3cad442e194b8d1f1863f3"


def test_every_hour_of_many_years_against_zoneinfo(spark):
    # Years within and outside those whose clock changes the plan knows.
    walls = [dt.datetime(year, month, 1) + dt.timedelta(hours=h, minutes=30)
             for year in (1975, 1999, 2006, 2007, 2049, 2050, 2060) for month in (3, 4, 10, 11) for h in range(0, 744)]
    for wall, row in zip(walls, localize(spark, walls)):
        want = reference(wall)
        got = row.reason_code or dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row.micros)
        assert got == want, wall
