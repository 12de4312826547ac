"""Zone ids read from integers, floats and text, then checked against the approved lookup."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.operators import normalize as norm


def checked(spark, values, dtype):
    rows = spark.createDataFrame(
        [("ab" * 32, i, v, None) for i, v in enumerate(values)],
        T.StructType([T.StructField("source_sha256", T.StringType()), T.StructField("source_row_number", T.LongType()),
                      T.StructField("PULocationID", dtype), T.StructField("DOLocationID", T.DoubleType())]))
    zones = spark.createDataFrame([(z,) for z in (1, 4, 132, 265)], "zone_id int")
    out = norm.validate_zones(rows, zones).filter(F.col("column") == "pickup").orderBy("source_row_number")
    return [(r.zone_id, r.reason_code, r.detail) for r in out.collect()]


def test_text_zones(spark):
    values = [" 132 ", "+4", "-0", "１", "132.0", "1.9", "N/A", "", None, "7", "99999999999999999999"]
    got = checked(spark, values, T.StringType())
    not_integer = (None, "INVALID_PICKUP_ZONE", "zone is not an integer")
    assert got[:2] == [(132, None, None), (4, None, None)]
    assert got[2] == (None, "INVALID_PICKUP_ZONE", "zone 0 is not in the approved lookup")
    assert got[3] == (1, None, None)
    assert got[4:9] == [not_integer] * 5
    assert got[9] == (None, "INVALID_PICKUP_ZONE", "zone 7 is not in the approved lookup")
    assert got[10] == (None, "INVALID_PICKUP_ZONE", "zone 99999999999999999999 is not in the approved lookup")


def test_float_zones_truncate(spark):
    got = checked(spark, [1.9, 132.7, float("nan"), float("inf"), -0.5, 2147483647.0], T.DoubleType())
    assert got[0] == (1, None, None) and got[1] == (132, None, None)
    assert got[2][2] == got[3][2] == "zone is not an integer"
    assert got[4] == (None, "INVALID_PICKUP_ZONE", "zone 0 is not in the approved lookup")
    assert got[5] == (None, "INVALID_PICKUP_ZONE", "zone 2147483647 is not in the approved lookup")


def test_null_dropoff_is_valid(spark):
    rows = spark.createDataFrame([("ab" * 32, 0, 4, None), ("ab" * 32, 1, 4, 999)],
                                 "source_sha256 string, source_row_number bigint, PULocationID int, DOLocationID int")
    zones = spark.createDataFrame([(4,)], "zone_id int")
    out = norm.validate_zones(rows, zones).filter(F.col("column") == "dropoff").orderBy("source_row_number").collect()
    assert (out[0].zone_id, out[0].reason_code) == (None, None)
    assert (out[1].reason_code, out[1].detail) == ("INVALID_DROPOFF_ZONE", "zone 999 is not in the approved lookup")
