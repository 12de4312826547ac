"""The log envelope: encoding and decoding round trip, and routing of malformed records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tripledger import schemas
from tripledger.operators import envelopes

SHA = "ab" * 32
EVENT = "cd" * 32


def records(spark, values):
    rows = [("trips.raw-events.v1", 0, i, EVENT.encode(), None if v is None else v.encode(), dt.datetime(2025, 1, 1), 1)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LOG_RECORD)


def trip_body(**changes):
    body = {"DatasetID": "d1", "RunID": "r1", "EventID": EVENT, "SourceSHA256": SHA, "SourceRowNumber": 7,
            "PickupAt": "2024-05-01T10:00:00Z", "DropoffAt": "2024-05-01T10:20:00.250000Z", "PickupZoneID": 132,
            "DropoffZoneID": None, "DistanceMilliMiles": 2500, "FareCents": 1875}
    body.update(changes)
    return body


def envelope(kind="TRIP", version="raw-event:v1", **bodies):
    return json.dumps({"schema_version": version, "kind": kind, **bodies})


def test_round_trip_keeps_every_field(spark):
    normalized = spark.createDataFrame(
        [(EVENT, SHA, 7, None, None, dt.datetime(2024, 5, 1, 10, 0, 0, 123456), dt.datetime(2024, 5, 1, 10, 20),
          132, None, 2500, None, "nyc-yellow-validation:v1"),
         ("ef" * 32, SHA, 8, "INVALID_FARE", "value must be finite", None, None, None, None, None, None,
          "nyc-yellow-validation:v1")],
        "event_id string, source_sha256 string, source_row_number bigint, reason_code string, detail string, "
        "pickup_at timestamp, dropoff_at timestamp, pickup_zone_id int, dropoff_zone_id int, "
        "distance_milli_miles bigint, fare_cents bigint, validation_policy_version string")
    encoded = envelopes.encode_envelopes(normalized, F.lit("d1"), F.lit("r1"))
    log = encoded.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), "key", "value",
                         F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))
    decoded = {r.event_id: r for r in envelopes.decode_envelopes(log).collect()}
    trip = decoded[EVENT]
    assert trip.error is None and trip.kind == "TRIP"
    assert trip.pickup_at == dt.datetime(2024, 5, 1, 10, 0, 0, 123456)
    assert (trip.pickup_zone_id, trip.dropoff_zone_id, trip.distance_milli_miles, trip.fare_cents) == (132, None, 2500, None)
    assert (trip.dataset_id, trip.run_id, trip.source_sha256, trip.source_row_number) == ("d1", "r1", SHA, 7)
    rejection = decoded["ef" * 32]
    assert rejection.kind == "SOURCE_REJECTION"
    assert (rejection.reason_code, rejection.detail, rejection.validation_policy_version) == (
        "INVALID_FARE", "value must be finite", "nyc-yellow-validation:v1")


def test_routing_of_odd_records(spark):
    lower_camel = {k[0].lower() + k[1:]: v for k, v in trip_body().items()}
    values = [
        envelope(trip=trip_body()),                                    # clean
        envelope(trip=lower_camel),                                    # keys in another case
        envelope(trip=trip_body(Extra="x")),                           # unknown field ignored
        envelope(trip=trip_body())[:60],                               # truncated
        envelope(trip=trip_body()).replace('"', "'"),                  # single quotes
        envelope(version="raw-event:v2", trip=trip_body()),            # unsupported version
        envelope(kind="trip", trip=trip_body()),                       # lower-case kind
        envelope(trip=trip_body(), rejection={"ReasonCode": "X"}),     # both bodies
        envelope(),                                                    # no body
        None,                                                          # null value
        envelope(trip=trip_body(PickupAt="yesterday")),                # unreadable time
    ]
    got = [r.error for r in envelopes.decode_envelopes(records(spark, values)).orderBy("offset").collect()]
    assert got == [None, None, None, "DECODE", "DECODE", "UNSUPPORTED_VERSION", "UNKNOWN_KIND", "WRONG_BODY",
                   "WRONG_BODY", "DECODE", "DECODE"]


def test_absent_fields_take_contract_defaults(spark):
    body = trip_body()
    for key in ("RunID", "FareCents", "DistanceMilliMiles"):
        body.pop(key)
    row = envelopes.decode_envelopes(records(spark, [envelope(trip=body)])).first()
    assert (row.run_id, row.fare_cents, row.distance_milli_miles) == ("", None, 0)
