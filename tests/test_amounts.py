"""Exact fixed-point conversion of distances and fares, checked against Python's decimal."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions import checks

INT64 = 2 ** 63


def expected_scaled(text: str | None, scale: int, non_negative: bool):
    """Brute-force reference: the value times 10**scale, rounded half away from zero."""
    if text is None:
        return None
    cleaned = text.strip()
    cleaned = "".join(str(int(c)) if c.isdecimal() else c for c in cleaned)
    if cleaned.lower().lstrip("+-") in ("nan", "inf", "infinity") or not cleaned:
        return "reject"
    try:
        value = Decimal(cleaned)
    except InvalidOperation:
        return "reject"
    if not value.is_finite() or "," in cleaned or "_" in cleaned:
        return "reject"
    if non_negative and value < 0:
        return "reject"
    if value != 0 and value.adjusted() > 40:
        return "reject"
    if value == 0 or value.adjusted() < -40:
        return 0
    with localcontext() as context:
        context.prec = 200
        scaled = (value.copy_abs() * (Decimal(10) ** scale)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    scaled = -scaled if value < 0 else scaled
    if not -INT64 <= scaled < INT64:
        return "reject"
    return int(scaled)


def convert(spark, values, dtype, scale, non_negative, required=True):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)],
                               T.StructType([T.StructField("i", T.IntegerType()), T.StructField("x", dtype)]))
    out = checks.with_fixed_point(df, "x", "out", scale, "BAD", required=required, non_negative=non_negative)
    rows = out.select("i", "out.value", "out.reason_code", "out.detail").orderBy("i").collect()
    return [(r.value, r.reason_code, r.detail) for r in rows]


def test_examples_of_rounding(spark):
    # Half away from zero on the decimal text, never through a binary float.
    values = ["1.2345", "12.345", "-1.005", "1.005", " 7 ", "1e2", "1E+2", "0.0005", "-0.0004"]
    got = convert(spark, values, T.StringType(), 3, non_negative=False)
    assert [g[0] for g in got] == [1235, 12345, -1005, 1005, 7000, 100000, 100000, 1, 0]
    fares = convert(spark, ["12.345", "-1.005", "1.005"], T.StringType(), 2, non_negative=False)
    assert [g[0] for g in fares] == [1235, -101, 101]


def test_text_that_is_not_a_number(spark):
    values = ["1,5", "$12.50", "", "abc", "NaN", "Infinity", "inf", "-inf", "1e", "."]
    got = convert(spark, values, T.StringType(), 3, non_negative=False)
    assert all(g[0] is None and g[1] == "BAD" for g in got)
    details = [g[2] for g in got]
    assert details[:4] == ["value is not numeric"] * 4
    assert details[4:8] == ["value is outside the accepted domain"] * 4


def test_unicode_digits_and_padding(spark):
    # Arabic-Indic and full-width digits read as their ASCII values.
    got = convert(spark, ["١٢.٥", "３４", "  5.5 \t"], T.StringType(), 2,
                  non_negative=True)
    assert [g[0] for g in got] == [1250, 3400, 550]


def test_negative_distance_is_tested_before_rounding(spark):
    got = convert(spark, ["-0.0004", "-0", "0"], T.StringType(), 3, non_negative=True)
    assert got[0] == (None, "BAD", "value is outside the accepted domain")
    assert got[1][0] == 0 and got[2][0] == 0


def test_doubles_use_their_shortest_text(spark):
    values = [1.2345, 12.345, float("nan"), float("inf"), float("-inf"), None, 1e17, 2.675]
    got = convert(spark, values, T.DoubleType(), 2, non_negative=False, required=False)
    assert got[0][0] == 123 and got[1][0] == 1235 and got[7][0] == 268
    assert got[2][2] == got[3][2] == got[4][2] == "value must be finite"
    assert got[5] == (None, None, None)
    assert got[6] == (10 ** 19, None, None) or got[6][1] == "BAD"


def test_beyond_64_bits_is_outside_the_domain(spark):
    got = convert(spark, ["92233720368547758.08", "1e30", "-92233720368547758.08"], T.StringType(), 2,
                  non_negative=False)
    assert got[0][1] == "BAD" and got[1][1] == "BAD"
    assert got[2][0] == -(2 ** 63)


numbers = st.one_of(
    st.sampled_from(["0e99999", "-0.0e9999999", "7e99999", "7e-99999", "-7e-123456789012", "1e00002"]),
    st.decimals(allow_nan=False, allow_infinity=False, min_value=-10 ** 12, max_value=10 ** 12, places=6)
    .map(str),
    st.builds(lambda m, e: f"{m}e{e}", st.integers(-10 ** 6, 10 ** 6), st.integers(-12, 12)),
    st.text(alphabet="0123456789.-+eE ", min_size=1, max_size=8),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(numbers, min_size=20, max_size=80))
def test_matches_decimal_reference(spark, values):
    got = convert(spark, values, T.StringType(), 3, non_negative=True)
    for text, (value, reason, _) in zip(values, got):
        want = expected_scaled(text, 3, non_negative=True)
        if want == "reject":
            assert reason == "BAD", text
        else:
            assert (value, reason) == (want, None), text


def test_float_reference(spark):
    values = [0.1, 0.125, 2.5e-3, 123456.789, 1e-7, 3.0000000000000004]
    got = convert(spark, values, T.DoubleType(), 3, non_negative=True)
    for v, (value, _, _) in zip(values, got):
        assert value == expected_scaled(repr(v), 3, True), v
    assert not math.isnan(values[0])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False),
                          st.floats(-1e6, 1e6), st.integers(-10 ** 9, 10 ** 9).map(lambda n: n / 2000)),
                min_size=50, max_size=200))
def test_any_double_equals_its_decimal_text(spark, values):
    got = convert(spark, values, T.DoubleType(), 3, non_negative=False)
    for value, (scaled, reason, _) in zip(values, got):
        want = expected_scaled(repr(value), 3, non_negative=False)
        assert (reason == "BAD") if want == "reject" else ((scaled, reason) == (want, None)), value


def test_whole_numbers_are_scaled_and_bounded(spark):
    got = convert(spark, [7, -7, 2 ** 62, None], T.LongType(), 3, non_negative=True)
    assert got == [(7000, None, None)] + [(None, "BAD", "value is outside the accepted domain")] * 2 + [
        (None, "BAD", "value is required")]
