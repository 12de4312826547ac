"""Threshold alert rules: parameters, matching, alert identity and deduplication.

Rules are configuration rows (rule_id, rule_version, kind, parameters JSON, enabled). Every
enabled version fires. A rule's threshold is the JSON number under its kind's key, truncated
toward zero; a missing key, empty or null parameters, or a non-number gives the default.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger import config
from tripledger.operators.joins import small_dimension

# Up to so many enabled rules are broadcast to every task; more are met by a shuffle join.
MAX_BROADCAST_RULES = 100_000
_MAX_LONG = (1 << 63) - 1
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_number(schema_text: Column) -> Column:
    return schema_text.isin(*_NUMBER_TYPES) | schema_text.startswith("DECIMAL")


def _truncated(number: Column) -> Column:
    """A JSON number as a bigint, toward zero; numbers beyond its range give its nearest end."""
    wide = F.try_variant_get(number, "$", "double")
    return (F.when(wide >= float(_MAX_LONG), F.lit(_MAX_LONG)).when(wide <= -float(_MAX_LONG), F.lit(-_MAX_LONG))
            .when(wide == F.floor(wide), F.coalesce(F.try_variant_get(number, "$", "bigint"), wide.try_cast("bigint")))
            .otherwise(wide.try_cast("bigint")))


def rule_threshold(kind: Column, parameters: Column) -> Column:
    """The threshold of a rule of ``kind`` from its JSON parameters, or the kind's default."""
    parsed = F.try_parse_json(parameters)
    result = None
    for rule_kind, (key, default) in config.RULE_PARAMETERS.items():
        field = F.try_variant_get(parsed, f"$.{key}", "variant")
        number = F.when(_is_number(F.schema_of_variant(field)), _truncated(field))
        value = F.coalesce(number, F.lit(default).cast("bigint"))
        result = F.when(kind == rule_kind, value) if result is None else result.when(kind == rule_kind, value)
    return result


def enabled_rules(rules: DataFrame) -> DataFrame:
    """Enabled rule versions with their threshold, broadcast when they are few enough."""
    enabled = rules.filter(F.col("enabled") & F.col("kind").isin(*config.RULE_PARAMETERS)).select(
        "rule_id", "rule_version", "kind", rule_threshold(F.col("kind"), F.col("parameters")).alias("threshold"))
    return small_dimension(enabled, MAX_BROADCAST_RULES)


def duration_seconds(pickup: Column, dropoff: Column) -> Column:
    """Whole seconds from pickup to dropoff, rounded toward negative infinity."""
    micros = F.unix_micros(dropoff) - F.unix_micros(pickup)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def high_fare(trips: DataFrame, threshold_cents: int = 10000) -> DataFrame:
    return trips.filter(F.col("fare_cents") > threshold_cents)


def long_distance(trips: DataFrame, threshold_milli_miles: int = 50000) -> DataFrame:
    return trips.filter(F.col("distance_milli_miles") > threshold_milli_miles)


def unusual_duration(trips: DataFrame, max_duration_seconds: int = 10800) -> DataFrame:
    seconds = duration_seconds(F.col("pickup_at"), F.col("dropoff_at"))
    return trips.withColumn("duration_seconds", seconds).filter(
        (F.col("duration_seconds") < 0) | (F.col("duration_seconds") > max_duration_seconds))


def alert_id(event_id: Column, rule_id: Column, rule_version: Column) -> Column:
    """SHA-256 hex of event id, rule id and version joined by vertical bars."""
    return F.sha2(F.concat_ws("|", event_id, rule_id, rule_version.cast("string")), 256)


def trip_metrics(trips: DataFrame) -> DataFrame:
    """(kind, metric) of each trip: the number that the rules of each kind compare with their threshold."""
    return trips.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), metric.cast("bigint").alias("metric")) for kind, metric in (
            ("HIGH_FARE", F.col("fare_cents")), ("LONG_DISTANCE", F.col("distance_milli_miles")),
            ("UNUSUAL_DURATION", duration_seconds(F.col("pickup_at"), F.col("dropoff_at"))))])).alias("_m")).select("_m.*")


# Values of a metric are first counted in ranges of so many units, then one by one within a range.
_RANGE = 1 << 16


def count_matches(histogram: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule version with ``matches``, the trips it matches whether or not it is enabled.

    ``histogram`` has kind, metric and n, the trips with that value, one row each, as stored. Thresholds
    are sorted in among the values and read off a running total, so no trip meets a rule. The
    total runs over ranges of values first, so that no task has to sort all values of a kind.
    """
    versions = rules.withColumn("_threshold", rule_threshold(F.col("kind"), F.col("parameters")))
    # A negative duration is always a match, so no threshold below zero matches more than all.
    versions = versions.withColumn("_threshold", F.when(
        F.col("kind") == "UNUSUAL_DURATION", F.greatest("_threshold", F.lit(-1))).otherwise(F.col("_threshold")))
    thresholds = versions.filter("_threshold is not null").select(
        "kind", F.col("_threshold").alias("metric"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("asked"))
    marked = histogram.filter("metric is not null").select("kind", "metric", "n", F.lit(False).alias("asked")).unionByName(
        thresholds.distinct()).withColumn("range", F.shiftright("metric", _RANGE.bit_length() - 1))
    higher = Window.partitionBy("kind").orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = marked.groupBy("kind", "range").agg(F.sum("n").alias("n"), F.max("asked").alias("asked")).select(
        "kind", "range", "asked", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above")).filter("asked")
    # Equal values come after the threshold, as only larger ones match.
    within = Window.partitionBy("kind", "range").orderBy(F.col("metric").desc(), F.col("asked").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    read_off = marked.withColumn("_larger", F.sum("n").over(within)).filter("asked").join(
        ranges.drop("asked"), ["kind", "range"]).select(
        "kind", F.col("metric").alias("_threshold"), (F.col("above") + F.col("_larger")).alias("_over"))
    negative = histogram.filter("kind = 'UNUSUAL_DURATION' and metric < 0").groupBy("kind").agg(
        F.sum("n").alias("_negative"))
    return (versions.join(read_off, ["kind", "_threshold"], "left").join(F.broadcast(negative), "kind", "left")
            .withColumn("matches", F.coalesce("_over", F.lit(0)) + F.coalesce("_negative", F.lit(0)))
            .select(*rules.columns, "matches"))


def backtest(before: DataFrame, after: DataFrame, histogram: DataFrame) -> DataFrame:
    """Per rule version in ``after``: its matches, and how many alerts it adds to or takes from those of ``before``."""
    keys = ["rule_id", "rule_version"]
    known = before.select(*keys, F.col("enabled").alias("enabled_before")).dropDuplicates(keys)
    was, now = F.coalesce("enabled_before", F.lit(False)), F.coalesce("enabled_after", F.lit(False))
    return (count_matches(histogram, after.dropDuplicates(keys)).withColumnRenamed("enabled", "enabled_after")
            .join(known, keys, "left").select(
                *keys, "enabled_before", "enabled_after", "matches",
                F.when(now & ~was, F.col("matches")).when(was & ~now, -F.col("matches"))
                .otherwise(F.lit(0)).cast("bigint").alias("alert_change")))


def evaluate_rules(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per trip and matching enabled rule version, with alert id and JSON reason.

    Each trip meets the rules of each kind through an equi-join on the kind; only matches leave
    the join.
    """
    seconds = duration_seconds(F.col("pickup_at"), F.col("dropoff_at"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), metric.alias("metric")) for kind, metric in (
        ("HIGH_FARE", F.col("fare_cents")), ("LONG_DISTANCE", F.col("distance_milli_miles")),
        ("UNUSUAL_DURATION", seconds))])
    measured = trips.withColumn("_m", F.explode(kinds)).select("*", "_m.kind", "_m.metric").drop("_m")
    matched = measured.join(enabled_rules(rules), "kind").filter(
        F.when(F.col("kind") == "UNUSUAL_DURATION", (F.col("metric") < 0) | (F.col("metric") > F.col("threshold")))
        .otherwise(F.col("metric") > F.col("threshold")))
    return matched.withColumn("alert_id", alert_id(F.col("event_id"), F.col("rule_id"), F.col("rule_version"))) \
        .withColumn("payload", F.concat(F.lit('{"reason":"'), F.col("kind"), F.lit(' threshold exceeded"}'))) \
        .drop("metric", "threshold")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert id: the fields of its first delivery in arrival order, created then."""
    first = alerts.groupBy("alert_id").agg(F.min(F.struct(
        F.struct("timestamp", "partition", "offset").alias("order"), "event_id", "rule_id", "rule_version",
        "dataset_id", "payload", F.col("timestamp").alias("created_at"))).alias("_f"))
    return first.select("alert_id", "_f.event_id", "_f.rule_id", "_f.rule_version", "_f.dataset_id",
                        "_f.payload", "_f.created_at")


RULE_CHANGE_RESULT = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("verdict", T.StringType()),
    T.StructField("rule_id", T.StringType()), T.StructField("rule_version", T.IntegerType()),
    T.StructField("enabled_after", T.BooleanType()),
    # The rule row written (OK creations and status changes), for the updated table.
    T.StructField("kind", T.StringType()), T.StructField("parameters", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    # The change's place in the order of application within its rule.
    T.StructField("step", T.LongType()),
])


def _parameter_ok(kind: str, parameters: str | None) -> bool:
    import json

    if parameters is None:
        return True
    try:
        parsed = json.loads(parameters)
    except ValueError:
        return False
    if not isinstance(parsed, dict):
        return False
    key = config.RULE_PARAMETERS[kind][0]
    if key not in parsed:
        return True
    value = parsed[key]
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _apply_changes_of_one_rule(rules: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Fold one rule id's changes in request order over its existing versions."""
    versions = {int(v): bool(e) for v, e in zip(rules["rule_version"], rules["enabled"])}
    out = []
    ordered = changes.sort_values(["requested_at", "change_id"])
    for step, change in enumerate(ordered.itertuples(index=False)):
        rule_id = change.rule_id
        version = None if pd.isna(change.rule_version) else int(change.rule_version)
        row = dict(change_id=int(change.change_id), verdict="OK", rule_id=rule_id, rule_version=None,
                   enabled_after=None, kind=None, parameters=None, created_at=None, step=step)
        if change.action == "CREATE":
            kind = None if change.kind is None or pd.isna(change.kind) else str(change.kind).upper()
            params = None if change.parameters is None or pd.isna(change.parameters) else str(change.parameters)
            if rule_id is None or str(rule_id).strip() == "" or kind not in config.RULE_PARAMETERS \
                    or not _parameter_ok(kind, params):
                row["verdict"] = "INVALID"
            elif version is not None and version in versions:
                row["verdict"] = "CONFLICT"
            else:
                version = version if version is not None else (max(versions) + 1 if versions else 1)
                enabled = True if change.enabled is None or pd.isna(change.enabled) else bool(change.enabled)
                versions[version] = enabled
                row.update(rule_version=version, enabled_after=enabled, kind=kind,
                           parameters=params if params is not None else "{}", created_at=change.requested_at)
        elif change.action in ("ENABLE", "DISABLE"):
            target = version if version is not None else (max(versions) if versions else None)
            if target is None or target not in versions:
                row["verdict"] = "NOT_FOUND"
            else:
                versions[target] = change.action == "ENABLE"
                row.update(rule_version=target, enabled_after=versions[target])
        else:
            row["verdict"] = "INVALID"
        out.append(row)
    return pd.DataFrame(out, columns=[f.name for f in RULE_CHANGE_RESULT.fields])


def apply_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Verdict of every change, applied in (requested_at, change_id) order per rule id.

    Changes of one rule id only touch that rule, so rules and changes are co-grouped by rule
    id and each group is folded in order in a pandas task.
    """
    keyed_rules = rules.select("rule_id", "rule_version", "enabled")
    keyed_changes = changes.select("change_id", "requested_at", "action", "rule_id", "rule_version", "kind",
                                   "parameters", "enabled")

    def fold(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if right.empty:
            return pd.DataFrame(columns=[f.name for f in RULE_CHANGE_RESULT.fields])
        return _apply_changes_of_one_rule(left, right)

    return keyed_rules.groupBy("rule_id").cogroup(keyed_changes.groupBy("rule_id")).applyInPandas(
        fold, RULE_CHANGE_RESULT)


def updated_rules(rules: DataFrame, results: DataFrame) -> DataFrame:
    """The rule table after the accepted changes: new versions added, statuses switched."""
    ok = results.filter(F.col("verdict") == "OK")
    created = ok.filter(F.col("kind").isNotNull()).select(
        "rule_id", "rule_version", "kind", "parameters", F.col("enabled_after").alias("enabled"), "created_at")
    last_status = ok.groupBy("rule_id", "rule_version").agg(
        F.max_by("enabled_after", "step").alias("_enabled"))
    table = rules.select("rule_id", "rule_version", "kind", "parameters", "enabled", "created_at").unionByName(created)
    return (table.join(last_status, ["rule_id", "rule_version"], "left")
            .withColumn("enabled", F.coalesce(F.col("_enabled"), F.col("enabled"))).drop("_enabled"))
