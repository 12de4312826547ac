"""Per-column checks of raw trip values, as staged built-in column expressions.

Each check adds one struct column (value, reason_code, detail) to a DataFrame; reason and detail
are null when the value is usable. The checks branch on the column's physical type at plan time,
so each source file is read by the rules of its own schema.

Shared intermediate values (cleaned text, the parts of a number, the UTC wall time) are added as
columns in their own projection. Catalyst keeps a projection apart when merging it would repeat
a costly expression, so each intermediate value is computed once per row and the generated code
stays small.
"""

from __future__ import annotations

import datetime as dt
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions import text

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)
# Years whose clock changes are known when the plan is made; times outside them are tested one by one.
_KNOWN_YEARS = (2000, 2050)
# Any decimal of up to 15 digits survives the way through a double.
_EXACT_DOUBLE = 1e15


def checked(value: Column, reason: Column, detail: Column) -> Column:
    """The struct every check returns."""
    return F.struct(value.alias("value"), reason.alias("reason_code"), detail.alias("detail"))


def with_first_failure(df: DataFrame, out: str, value: Column,
                       failures: list[tuple[Column, str, Column | str]]) -> DataFrame:
    """Add ``out``: the value, or the first failing (condition, code, detail) with a null value.

    The conditions are tested once, in a projection of their own.
    """
    failed = f"{out}__failed"
    first = F.lit(None).cast("int")
    for i, (condition, _, _) in reversed(list(enumerate(failures))):
        first = F.when(condition, F.lit(i)).otherwise(first)
    reason = detail = F.lit(None).cast("string")
    for i, (_, code, message) in enumerate(failures):
        message = message if isinstance(message, Column) else F.lit(message)
        reason = F.when(F.col(failed) == i, F.lit(code)).otherwise(reason)
        detail = F.when(F.col(failed) == i, message).otherwise(detail)
    known = F.col(failed).isNull()
    return df.withColumn(failed, first).withColumn(out, checked(
        F.when(known, value), F.when(~known, reason), F.when(~known, detail))).drop(failed)


def epoch_micros_of_wall(wall: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock (timestamp_ntz) value."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), wall)


def wall_iso_text(wall: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss, plus six fraction digits when they are not all zero."""
    micros = F.pmod(epoch_micros_of_wall(wall), F.lit(1_000_000))
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


@cache
def _days_near_clock_changes(time_zone: str) -> str:
    """Per known year, an SQL array of the days from 1970-01-01 that are next to a change of the zone's clock."""
    zone, epoch = ZoneInfo(time_zone), dt.date(1970, 1, 1).toordinal()
    offset = lambda day: dt.datetime.combine(dt.date.fromordinal(day), dt.time(), zone).utcoffset()
    years = []
    for year in range(*_KNOWN_YEARS):
        days = range(dt.date(year, 1, 1).toordinal() - 1, dt.date(year + 1, 1, 1).toordinal() + 1)
        near = {day + i - epoch for day in days if offset(day) != offset(day + 1) for i in (-1, 0, 1)}
        years.append(f"cast(array({', '.join(map(str, sorted(near)))}) as array<int>)")
    return f"array({', '.join(years)})"


def _may_meet_clock_change(source: str, time_zone: str) -> Column:
    """False only for wall times in ``source`` that the zone surely passes exactly once."""
    day = f"cast(`{source}` as date)"
    return F.expr(f"coalesce(array_contains(get({_days_near_clock_changes(time_zone)}, "
                  f"year({day}) - {_KNOWN_YEARS[0]}), unix_date({day})), true)")


def with_localized(df: DataFrame, source: str, out: str, missing_code: str, time_zone: str) -> DataFrame:
    """Add ``out``: the wall-clock time ``source`` in ``time_zone`` as a UTC instant, or a reason.

    A timestamp_ntz is a wall time: it is rejected when the zone skips it (spring gap) or
    passes it twice (autumn overlap). A timestamp already is an instant and is taken as is.
    Any other type is unusable; text is never parsed. Results do not depend on the session
    time zone.
    """
    dtype = df.schema[source].dataType
    value = F.col(source)
    required = (value.isNull(), missing_code, "timestamp is required")
    if isinstance(dtype, T.TimestampType):
        return with_first_failure(df, out, value, [required])
    if not isinstance(dtype, T.TimestampNTZType):
        return with_first_failure(df, out, F.lit(None).cast("timestamp"), [
            required, (F.lit(True), "UNUSABLE_VALUE", "timestamp is not a datetime")])
    zone = F.lit(time_zone)
    utc, near = f"{out}__utc", f"{out}__near"
    staged = df.withColumns({utc: F.convert_timezone(zone, F.lit("UTC"), value),
                             near: _may_meet_clock_change(source, time_zone)})
    hour = F.expr("INTERVAL 1 HOUR")
    back = F.convert_timezone(F.lit("UTC"), zone, F.col(utc))
    ambiguous = (F.convert_timezone(F.lit("UTC"), zone, F.col(utc) + hour) == value) | (
        F.convert_timezone(F.lit("UTC"), zone, F.col(utc) - hour) == value)
    iso = wall_iso_text(value)
    return with_first_failure(staged, out, F.timestamp_micros(epoch_micros_of_wall(F.col(utc))), [
        required,
        (F.col(near) & (back != value), "NONEXISTENT_LOCAL_TIMESTAMP",
         F.concat(F.lit("nonexistent New York wall time: "), iso)),
        (F.col(near) & ambiguous, "AMBIGUOUS_LOCAL_TIMESTAMP", F.concat(F.lit("ambiguous New York wall time: "), iso)),
    ]).drop(utc, near)


def _scaled(number: Column, scale_digits: int) -> Column:
    """A number or its text times 10**scale_digits, rounded half away from zero; null beyond 64 bits."""
    rounded = number.try_cast(f"decimal({20 + scale_digits},{scale_digits})")
    return (rounded * F.lit(10 ** scale_digits)).try_cast("bigint")


def _scaled_double(value: Column, scale_digits: int) -> Column:
    """As ``_scaled``, of a double's shortest decimal text.

    If the nearest whole number of units, divided again, gives the same double, that number is
    exact. Only other values go through a decimal.
    """
    scale = F.lit(float(10 ** scale_digits))
    units = F.rint(value * scale)
    exact = (F.abs(units) < _EXACT_DOUBLE) & (units / scale == value)
    return F.when(exact, units.cast("bigint")).otherwise(_scaled(value, scale_digits))


def _scaled_text(clean: Column, scale_digits: int) -> Column:
    """As ``_scaled``, of cleaned decimal text.

    An exponent of five or more digits is not written out: it makes any number zero or too large.
    """
    return (F.when(~text.has_huge_exponent(clean), _scaled(clean, scale_digits))
            .when(text.is_nearly_zero(clean), F.lit(0).cast("bigint")))


def with_fixed_point(df: DataFrame, source: str, out: str, scale_digits: int, code: str,
                     required: bool, non_negative: bool) -> DataFrame:
    """Add ``out``: a decimal amount as an exact integer of 10**-scale_digits units.

    Rounds half away from zero. Floats use their decimal text; text is trimmed and may use
    exponents and any Unicode decimal digits. NaN, infinity, negatives (when not allowed,
    tested before rounding) and results beyond signed 64 bits are rejected.
    """
    dtype = df.schema[source].dataType
    value, given = F.col(source), F.col(source).isNotNull()
    scaled, clean, outside = f"{out}__scaled", f"{out}__clean", "value is outside the accepted domain"
    failures: list[tuple[Column, str, Column | str]] = []
    if required:
        failures.append((value.isNull(), code, "value is required"))
    staged, negative = df, value < 0
    if isinstance(dtype, _FRACTIONAL):
        wide = value.cast("double")
        failures.append((F.isnan(wide) | (F.abs(wide) == float("inf")), code, "value must be finite"))
        units = _scaled_double(wide, scale_digits)
    elif isinstance(dtype, _INTEGRAL) or isinstance(dtype, T.DecimalType):
        units = _scaled(value, scale_digits)
    elif isinstance(dtype, T.StringType):
        staged = df.withColumn(clean, text.clean_number_text(value))
        failures.append((given & text.is_special_text(F.col(clean)), code, outside))
        failures.append((given & ~text.is_decimal_text(F.col(clean)), code, "value is not numeric"))
        units, negative = _scaled_text(F.col(clean), scale_digits), text.is_negative(F.col(clean))
    else:
        failures.append((given, code, "value is not numeric"))
        units, negative = F.lit(None).cast("bigint"), F.lit(False)
    if non_negative:
        failures.append((negative, code, outside))
    failures.append((given & F.col(scaled).isNull(), code, outside))
    return with_first_failure(staged.withColumn(scaled, units), out, F.col(scaled), failures).drop(scaled, clean)


def with_zone_candidate(df: DataFrame, source: str, out: str, code: str, required: bool) -> DataFrame:
    """Add ``out``: struct(value bigint, text, reason_code, detail), a zone id read as an integer.

    ``text`` is the integer's decimal form for messages (it may exceed bigint). Floats truncate
    toward zero, NaN and infinity are not integers; text must be an optionally signed whole
    number. The lookup check comes later, as a join.
    """
    dtype = df.schema[source].dataType
    value = F.col(source)
    number_text = f"{out}__text"
    if isinstance(dtype, _INTEGRAL):
        staged = df.withColumn(number_text, value.cast("string"))
        number, bad = value.cast("bigint"), F.lit(False)
    elif isinstance(dtype, _FRACTIONAL):
        widened = value.cast("double")
        finite = ~F.isnan(widened) & (F.abs(widened) != float("inf"))
        as_long = widened.try_cast("bigint")
        staged = df.withColumn(number_text, F.when(finite, F.coalesce(
            as_long.cast("string"), widened.try_cast("decimal(38,0)").cast("string"),
            F.format_string("%.0f", widened))))
        number, bad = F.when(finite, as_long), value.isNotNull() & ~finite
    elif isinstance(dtype, T.StringType):
        staged = df.withColumn(number_text, text.whole_number_text(text.clean_number_text(value)))
        number, bad = F.col(number_text).try_cast("bigint"), value.isNotNull() & F.col(number_text).isNull()
    else:
        staged = df.withColumn(number_text, F.lit(None).cast("string"))
        number, bad = F.lit(None).cast("bigint"), value.isNotNull()
    failures: list[tuple[Column, str, Column | str]] = [(bad, code, "zone is not an integer")]
    if required:
        failures.insert(0, (value.isNull(), code, "zone is not an integer"))
    result = F.col(out)
    return with_first_failure(staged, out, number, failures).withColumn(out, F.struct(
        result["value"].alias("value"),
        F.when(result["reason_code"].isNull(), F.col(number_text)).alias("text"),
        result["reason_code"].alias("reason_code"), result["detail"].alias("detail"),
    )).drop(number_text)


def event_id(source_sha256: Column, row_number: Column, prefix: str) -> Column:
    """SHA-256 hex of prefix + lower-case file hash + ':' + row number.

    A hash that is not 64 hex characters or a negative row number raises an error.
    """
    lowered = F.lower(source_sha256)
    return (
        F.when(lowered.isNull() | ~lowered.rlike(r"^[0-9a-f]{64}\z"),
               F.raise_error(F.lit("source hash must be 64 hexadecimal characters")).cast("string"))
        .when(row_number.isNull() | (row_number < 0),
              F.raise_error(F.lit("source row number must be a non-negative integer")).cast("string"))
        .otherwise(F.sha2(F.concat(F.lit(prefix), lowered, F.lit(":"), row_number.cast("string")), 256))
    )


def is_lower_hex_sha256(value: Column) -> Column:
    """True for exactly 64 lower-case hexadecimal characters."""
    return F.coalesce(value.rlike(r"^[0-9a-f]{64}\z"), F.lit(False))
