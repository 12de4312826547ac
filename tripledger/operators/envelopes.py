"""The versioned JSON envelope of the trip log: decode, route and encode.

A record's value is a UTF-8 JSON object ``{schema_version, kind, trip | rejection}``. Decoding
follows the log's contract: keys match case-insensitively, unknown keys are ignored, absent
text is empty, absent counts are 0, and absent optional values and times are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import config, schemas
from tripledger.sources.tables import keep_compiled

DECODE = "DECODE"
UNSUPPORTED_VERSION = "UNSUPPORTED_VERSION"
WRONG_BODY = "WRONG_BODY"
UNKNOWN_KIND = "UNKNOWN_KIND"
MISSING_TRIP = "MISSING_TRIP"

_KEYS = tuple(dict.fromkeys(
    list(schemas.ENVELOPE_KEYS) + [k for k, _, _ in schemas.TRIP_FIELDS] + [k for k, _, _ in schemas.REJECTION_FIELDS]))
_ALTERNATION = "|".join(_KEYS)
# A known key spelled in another case, such as "eventId" for "EventID".
_OTHER_SPELLING = rf'"(?!(?:{_ALTERNATION})"\s*:)(?i:{_ALTERNATION})"\s*:'
_STRING_KEYS = [k for k, _, t in schemas.TRIP_FIELDS + schemas.REJECTION_FIELDS if t.typeName() == "string"]
_STRING_KEYS = tuple(dict.fromkeys(["schema_version", "kind"] + [k for k in _STRING_KEYS if not k.endswith("At")]))
# A field of that name holding a number, boolean, array or object. Where it stands is checked next.
_MISTYPED_TEXT = rf'"(?i:{"|".join(_STRING_KEYS)})"\s*:\s*[-0-9tf\[{{]'
_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def canonical_keys(text: Column) -> Column:
    """Rewrite known keys in any letter case to their canonical spelling.

    Clean records, the common case, pass one guard scan and are not rewritten.
    """
    rewritten = text
    for key in _KEYS:
        rewritten = F.regexp_replace(rewritten, rf'"(?i:{key})"(\s*):', f'"{key}"$1:')
    return F.when(text.rlike(_OTHER_SPELLING), rewritten).otherwise(text)


def _rfc3339(text: Column) -> Column:
    return F.when(text.rlike(_RFC3339), text.try_cast("timestamp"))


def _mistyped(text: Column) -> Column:
    """A text field of the envelope holds another type: a type error, as in a strict decoder.

    Unknown objects may use the same names, so the types are looked up by place, and only for
    records that the cheap pattern points out.
    """
    parsed = F.try_parse_json(text)
    paths = ["$.schema_version", "$.kind"] + [
        f"$.{body}.{key}" for body, fields in (("trip", schemas.TRIP_FIELDS), ("rejection", schemas.REJECTION_FIELDS))
        for key, _, kind in fields if kind.typeName() == "string" and not key.endswith("At")]
    kinds = F.array(*(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) for path in paths))
    wrong = F.exists(kinds, lambda kind: F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False)))
    return F.when(text.rlike(_MISTYPED_TEXT), parsed.isNull() | wrong).otherwise(False)


def _single_value(text: Column) -> Column:
    """Nothing follows the JSON value: it still parses as a member of a larger object."""
    member = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    return F.coalesce(F.from_json(member, "complete boolean")["complete"], F.lit(False))


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Add ``env`` (parsed envelope with times as instants) and ``decode_failed``."""
    staged = keep_compiled(records).withColumn("_text", canonical_keys(F.col("value").cast("string")))
    staged = staged.withColumn("_env", F.from_json(F.col("_text"), schemas.ENVELOPE, _JSON_OPTIONS))
    trip = F.col("_env.trip")
    pickup, dropoff = _rfc3339(trip["PickupAt"]), _rfc3339(trip["DropoffAt"])
    bad_time = (trip["PickupAt"].isNotNull() & pickup.isNull()) | (trip["DropoffAt"].isNotNull() & dropoff.isNull())
    negative_row = (F.coalesce(trip["SourceRowNumber"], F.lit(0)) < 0) | (
        F.coalesce(F.col("_env.rejection.SourceRowNumber"), F.lit(0)) < 0)
    failed = (F.col("value").isNull() | F.col("_env").isNull() | F.col("_env._corrupt_record").isNotNull()
              | ~F.col("_text").rlike(r"^\s*\{") | _mistyped(F.col("_text")) | ~_single_value(F.col("_text"))
              | bad_time | negative_row)
    return staged.select(
        *[F.col(c) for c in records.columns],
        F.coalesce(failed, F.lit(True)).alias("decode_failed"),
        F.col("_env.schema_version").alias("_version"),
        F.col("_env.kind").alias("_kind"),
        F.col("_env.trip").alias("_trip"),
        F.col("_env.rejection").alias("_rejection"),
        pickup.alias("_pickup"), dropoff.alias("_dropoff"),
    )


def _text(field: Column) -> Column:
    return F.coalesce(field, F.lit(""))


def _count(field: Column) -> Column:
    return F.coalesce(field, F.lit(0))


def decode_envelopes(records: DataFrame, versions: Sequence[str] = (config.ENVELOPE_VERSION,)) -> DataFrame:
    """Route every log record as TRIP, SOURCE_REJECTION, or a decode error.

    Errors, first that applies: DECODE, UNSUPPORTED_VERSION, WRONG_BODY, UNKNOWN_KIND.
    Besides the contract columns the result keeps the record's key, value and timestamp.
    """
    parsed = parse_envelopes(records)
    version, kind = _text(F.col("_version")), _text(F.col("_kind"))
    has_trip, has_rejection = F.col("_trip").isNotNull(), F.col("_rejection").isNotNull()
    error = (
        F.when(F.col("decode_failed"), F.lit(DECODE))
        .when(~version.isin(*versions), F.lit(UNSUPPORTED_VERSION))
        .when((kind == config.KIND_TRIP) & (~has_trip | has_rejection), F.lit(WRONG_BODY))
        .when((kind == config.KIND_REJECTION) & (~has_rejection | has_trip), F.lit(WRONG_BODY))
        .when(~kind.isin(config.KIND_TRIP, config.KIND_REJECTION), F.lit(UNKNOWN_KIND))
    )
    staged = parsed.withColumn("error", error)
    ok = F.col("error").isNull()
    is_trip = ok & (F.col("_kind") == config.KIND_TRIP)
    is_rejection = ok & (F.col("_kind") == config.KIND_REJECTION)
    trip, rejection = F.col("_trip"), F.col("_rejection")

    def either(trip_value: Column, rejection_value: Column) -> Column:
        return F.when(is_trip, trip_value).when(is_rejection, rejection_value)

    return staged.select(
        "topic", "partition", "offset",
        F.when(ok, F.col("_kind")).alias("kind"),
        either(_text(trip["DatasetID"]), _text(rejection["DatasetID"])).alias("dataset_id"),
        either(_text(trip["RunID"]), _text(rejection["RunID"])).alias("run_id"),
        either(_text(trip["EventID"]), _text(rejection["EventID"])).alias("event_id"),
        F.when(is_trip, _text(trip["SourceSHA256"])).alias("source_sha256"),
        either(_count(trip["SourceRowNumber"]), _count(rejection["SourceRowNumber"])).alias("source_row_number"),
        F.when(is_trip, F.col("_pickup")).alias("pickup_at"),
        F.when(is_trip, F.col("_dropoff")).alias("dropoff_at"),
        F.when(is_trip, _count(trip["PickupZoneID"])).alias("pickup_zone_id"),
        F.when(is_trip, trip["DropoffZoneID"]).alias("dropoff_zone_id"),
        F.when(is_trip, _count(trip["DistanceMilliMiles"])).alias("distance_milli_miles"),
        F.when(is_trip, trip["FareCents"]).alias("fare_cents"),
        F.when(is_rejection, _text(rejection["ReasonCode"])).alias("reason_code"),
        F.when(is_rejection, _text(rejection["Detail"])).alias("detail"),
        F.when(is_rejection, _text(rejection["ValidationPolicyVersion"])).alias("validation_policy_version"),
        "error", "key", "value", "timestamp",
    )


def alert_decode(records: DataFrame) -> DataFrame:
    """Route records as the alerts consumer does: trip fields, or a failure class.

    ``failure`` is DECODE, UNSUPPORTED_VERSION, MISSING_TRIP or UNKNOWN_KIND; ``skip`` marks
    rejection records, which this consumer ignores. A TRIP with a stray rejection body is
    processed. Keeps key, value and timestamp.
    """
    parsed = parse_envelopes(records)
    version, kind = _text(F.col("_version")), _text(F.col("_kind"))
    failure = (
        F.when(F.col("decode_failed"), F.lit(DECODE))
        .when(version != config.ENVELOPE_VERSION, F.lit(UNSUPPORTED_VERSION))
        .when((kind == config.KIND_TRIP) & F.col("_trip").isNull(), F.lit(MISSING_TRIP))
        .when(~kind.isin(config.KIND_TRIP, config.KIND_REJECTION), F.lit(UNKNOWN_KIND))
    )
    staged = parsed.withColumn("failure", failure)
    is_trip = F.col("failure").isNull() & (F.col("_kind") == config.KIND_TRIP)
    trip = F.col("_trip")
    return staged.select(
        "topic", "partition", "offset", "key", "value", "timestamp", "failure",
        (F.col("failure").isNull() & (F.col("_kind") == config.KIND_REJECTION)).alias("skip"),
        is_trip.alias("is_trip"),
        F.when(is_trip, _text(trip["DatasetID"])).alias("dataset_id"),
        F.when(is_trip, _text(trip["RunID"])).alias("run_id"),
        F.when(is_trip, _text(trip["EventID"])).alias("event_id"),
        F.when(is_trip, F.col("_pickup")).alias("pickup_at"),
        F.when(is_trip, F.col("_dropoff")).alias("dropoff_at"),
        F.when(is_trip, _count(trip["DistanceMilliMiles"])).alias("distance_milli_miles"),
        F.when(is_trip, trip["FareCents"]).alias("fare_cents"),
    )


def rfc3339_text(instant: Column) -> Column:
    """An instant as RFC 3339 UTC text, with six fraction digits only when not all zero."""
    micros = F.unix_micros(instant)
    wall = F.timestamp_add("MICROSECOND", micros, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    fraction = F.pmod(micros, F.lit(1_000_000))
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(base, F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))
                    .otherwise(F.lit("")), F.lit("Z"))


def _required(column: Column, name: str) -> Column:
    return F.when(column.isNotNull() & (column != ""), column).otherwise(
        F.raise_error(F.lit(f"{name} must not be empty")).cast("string"))


def with_identity(written: DataFrame) -> DataFrame:
    """Add ``event_id`` and ``kind`` to the (key, value) rows that ``encode_envelopes`` gave."""
    return written.select("key", "value", F.col("key").cast("string").alias("event_id"),
                          F.get_json_object(F.col("value").cast("string"), "$.kind").alias("kind"))


def encode_envelopes(normalized: DataFrame, dataset_id: Column, run_id: Column,
                     version: str = config.ENVELOPE_VERSION) -> DataFrame:
    """key, value, event_id, kind of each normalized row, as the log stores them.

    Accepted rows become TRIP envelopes with only a trip body, rejections SOURCE_REJECTION
    envelopes with only a rejection body. Null trip values are written as null. An empty
    dataset, run or event id raises an error.
    """
    accepted = F.col("reason_code").isNull()
    dataset_id = _required(dataset_id, "dataset id")
    run_id = _required(run_id, "run id")
    event = _required(F.col("event_id"), "event id")
    trip = F.struct(
        dataset_id.alias("DatasetID"), run_id.alias("RunID"), event.alias("EventID"),
        F.col("source_sha256").alias("SourceSHA256"), F.col("source_row_number").alias("SourceRowNumber"),
        rfc3339_text(F.col("pickup_at")).alias("PickupAt"), rfc3339_text(F.col("dropoff_at")).alias("DropoffAt"),
        F.col("pickup_zone_id").alias("PickupZoneID"), F.col("dropoff_zone_id").alias("DropoffZoneID"),
        F.col("distance_milli_miles").alias("DistanceMilliMiles"), F.col("fare_cents").alias("FareCents"),
    )
    rejection = F.struct(
        dataset_id.alias("DatasetID"), run_id.alias("RunID"), event.alias("EventID"),
        F.col("source_row_number").alias("SourceRowNumber"), F.col("reason_code").alias("ReasonCode"),
        F.col("detail").alias("Detail"), F.col("validation_policy_version").alias("ValidationPolicyVersion"),
    )
    options = {"ignoreNullFields": "false"}
    trip_json = F.to_json(F.struct(F.lit(version).alias("schema_version"), F.lit(config.KIND_TRIP).alias("kind"),
                                   trip.alias("trip")), options)
    rejection_json = F.to_json(F.struct(F.lit(version).alias("schema_version"),
                                        F.lit(config.KIND_REJECTION).alias("kind"),
                                        rejection.alias("rejection")), options)
    return normalized.select(
        event.cast("binary").alias("key"),
        F.when(accepted, trip_json).otherwise(rejection_json).cast("binary").alias("value"),
        F.col("event_id"),
        F.when(accepted, F.lit(config.KIND_TRIP)).otherwise(F.lit(config.KIND_REJECTION)).alias("kind"),
    )
