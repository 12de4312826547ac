"""Jobs over raw trip files: scan, identity, normalization and source-side reports.

Each job takes a Spark session and a data folder holding the tables by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger import config
from tripledger.operators import normalize as norm
from tripledger.operators import defects, occupancy, stats
from tripledger.operators.joins import small_dimension
from tripledger.sources import tables, trip_files, zone_lookup
from tripledger.sources.store import TableStore

RAW_TABLES = (tables.TRIP_RECORDS, tables.TRIP_RECORDS_TEXT)


def raw_rows(spark: SparkSession, data_dir: str, table: str, further: tuple[str, ...] = ()) -> DataFrame:
    """Scanned rows of one trip table with their file hash, and the ``further`` columns if any."""
    path = tables.table_path(data_dir, table)
    rows = trip_files.scan_trip_source(spark, path, (*config.REQUIRED_TRIP_COLUMNS, *further))
    return trip_files.with_source_hash(spark, rows, path).drop("source_path")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_lookup.load_zone_lookup(spark, tables.table_path(data_dir, tables.ZONE_LOOKUP))


def _wall_time(instant: Column, time_zone: str) -> Column:
    """The wall-clock time of an instant in ``time_zone``, whatever the session's zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")))


def _stored(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Counts written once, for steps that use them several times."""
    store = TableStore(spark, config.new_run_dir(spark, "counts"))
    store.write("counts", counts, "all")
    return store.read_batch("counts", "all")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def scan_trip_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six required columns of trip_records with each row's file and position."""
    return trip_files.scan_trip_source(spark, tables.table_path(data_dir, tables.TRIP_RECORDS))


def fingerprint_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, name, size and SHA-256 of every raw trip file."""
    return trip_files.fingerprint_sources(spark, [tables.table_path(data_dir, t) for t in RAW_TABLES])


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event id of every raw row of both trip tables."""
    return _union([
        norm.assign_event_ids(raw_rows(spark, data_dir, t)).select("source_sha256", "source_row_number", "event_id")
        for t in RAW_TABLES])


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC pickup and dropoff instants, or reason codes, of every raw row."""
    return _union([norm.localize_timestamps(raw_rows(spark, data_dir, t)) for t in RAW_TABLES])


def to_fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in milli-miles and fare in cents, or reason codes, of every raw row."""
    return _union([norm.to_fixed_point(raw_rows(spark, data_dir, t)) for t in RAW_TABLES])


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and dropoff zone ids, or reason codes, of every raw row."""
    approved = zones(spark, data_dir)
    return _union([norm.validate_zones(raw_rows(spark, data_dir, t), approved) for t in RAW_TABLES])


def normalize_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return norm.normalize_trips(raw_rows(spark, data_dir, table), zones(spark, data_dir))


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips and rejections of trip_records."""
    return normalize_table(spark, data_dir, tables.TRIP_RECORDS)


def normalize_text_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trips and rejections of the older export with text amounts and zone ids."""
    return normalize_table(spark, data_dir, tables.TRIP_RECORDS_TEXT)


def normalize_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip tables normalized, each by its own schema, then united."""
    approved = zones(spark, data_dir)
    return _union([norm.normalize_trips(raw_rows(spark, data_dir, t), approved) for t in RAW_TABLES])


def load_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated zone lookup."""
    return zones(spark, data_dir)


def accepted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.accepted(normalize_trips(spark, data_dir))


def inspect_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: total, accepted and rejected rows, and rows per rejection reason."""
    # One row per file and reason is left after the first step, so every row is normalized once.
    counts = normalize_trips(spark, data_dir).groupBy("source_sha256", "reason_code").agg(F.count(F.lit(1)).alias("n"))
    reason, n = F.col("reason_code"), F.col("n")
    reasons = F.collect_list(F.when(reason.isNotNull(), F.struct("reason_code", "n")))
    return counts.groupBy("source_sha256").agg(
        F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.when(reason.isNull(), n)), F.lit(0)).alias("accepted_rows"),
        F.coalesce(F.sum(F.when(reason.isNotNull(), n)), F.lit(0)).alias("rejected_rows"),
        F.map_from_entries(F.sort_array(reasons)).alias("reason_counts"))


def _local_day(rows: DataFrame, time_zone: str) -> Column:
    """The calendar date in ``time_zone`` of a raw row's pickup, or else of its dropoff."""
    days = []
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        kind = rows.schema[name].dataType.typeName()
        if kind == "timestamp_ntz":
            days.append(F.to_date(name))
        elif kind == "timestamp":
            days.append(F.to_date(_wall_time(F.col(name), time_zone)))
    return F.coalesce(*days, F.lit(None).cast("date"))


def rejection_trend(spark: SparkSession, data_dir: str, time_zone: str = config.SOURCE_TIME_ZONE) -> DataFrame:
    """Rejected rows per local day and reason over all trip files, with their share of the day's rows."""
    approved, files = zones(spark, data_dir), []
    for table in (*RAW_TABLES, *tables.MONTHLY_TRIP_RECORDS):
        rows = raw_rows(spark, data_dir, table)
        files.append(norm.normalize_trips(rows.withColumn("day", _local_day(rows, time_zone)), approved, keep=("day",))
                     .groupBy("day", "reason_code").agg(F.count(F.lit(1)).alias("n")))
    counts = _union(files).groupBy("day", "reason_code").agg(F.sum("n").alias("rejections"))
    # One row per day and reason is left, so a day's window is short.
    trend = counts.withColumn("source_rows", F.sum("rejections").over(Window.partitionBy("day")))
    return trend.filter("reason_code is not null").withColumn("share", F.col("rejections") / F.col("source_rows"))


# What makes two rows the same trip, whatever file and row they come from.
TRIP_CONTENT = ("pickup_at", "dropoff_at", "pickup_zone_id", "dropoff_zone_id", "distance_milli_miles", "fare_cents")
# Trips that one task compares; it holds them in memory.
TRIPS_PER_TASK = 200_000


def trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip content, source_sha256, n): how many accepted rows of each trip file hold each trip.

    Files with equal bytes have one hash, and count once. Rows are dealt by trip over as many tasks as their
    number needs, which serves every later step per trip too, so a task's memory does not grow with the files.
    """
    approved, trips, n_rows = zones(spark, data_dir), [], 0
    for table in (*RAW_TABLES, *tables.MONTHLY_TRIP_RECORDS):
        path = tables.table_path(data_dir, table)
        rows = trip_files.scan_trip_source(spark, path)
        n_rows += rows.count()  # from the files' footers
        trips.append(norm.accepted(norm.normalize_trips(
            trip_files.with_source_hash(spark, rows, path), approved, keep=("source_path",))).select(
            *TRIP_CONTENT, "source_sha256", "source_path"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_rows // TRIPS_PER_TASK))
    per_file = _union(trips).repartition(tasks, *TRIP_CONTENT).groupBy(
        *TRIP_CONTENT, "source_sha256", "source_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*TRIP_CONTENT, "source_sha256").agg(F.max("n").alias("n"))


def consolidate_trips(by_file: DataFrame) -> DataFrame:
    """One row per trip of ``trips_by_file``: its repeats within one file count, its further files do not."""
    return by_file.groupBy(*TRIP_CONTENT).agg(F.max("n").alias("copies"), F.count(F.lit(1)).alias("files"))


def file_overlaps(by_file: DataFrame) -> DataFrame:
    """Per pair of files that share trips: how many, and how many rows of each file hold them.

    Trips are first counted per set of files that hold them. There are few different sets, so the pairs
    within a set are listed once, not for every trip.
    """
    held = by_file.groupBy(*TRIP_CONTENT).agg(F.array_sort(F.collect_list(F.struct("source_sha256", "n"))).alias("held"))
    shared = held.filter(F.size("held") > 1).select(F.col("held.source_sha256").alias("files"), F.posexplode("held"))
    per_set = shared.groupBy("files", "pos").agg(F.count(F.lit(1)).alias("trips"), F.sum("col.n").alias("rows"))
    sets = per_set.groupBy("files").agg(F.max("trips").alias("trips"),
                                        F.array_sort(F.collect_list(F.struct("pos", "rows"))).alias("rows"))
    first = sets.select("files", "trips", "rows", F.posexplode("files").alias("i", "first_sha256"))
    pairs = first.select("i", "first_sha256", "trips", "rows", F.posexplode("files").alias("j", "second_sha256"))
    rows_of = lambda place: F.col("rows")[F.col(place)]["rows"]
    return pairs.filter("i < j").groupBy("first_sha256", "second_sha256").agg(
        F.sum("trips").alias("shared_trips"), F.sum(rows_of("i")).alias("first_rows"),
        F.sum(rows_of("j")).alias("second_rows"))


def source_file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that several trip files share, which totals over files would count several times."""
    return file_overlaps(trips_by_file(spark, data_dir))


def consolidate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of all files, with those delivered in several files counted once."""
    return consolidate_trips(trips_by_file(spark, data_dir))


def taxis_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, over the trips of all files: how many taxis carried passengers, at the peak and how long."""
    return occupancy.trips_in_service(consolidate_trip_files(spark, data_dir))


def locate_feed_defects(spark: SparkSession, data_dir: str, time_zone: str = config.SOURCE_TIME_ZONE) -> DataFrame:
    """Per vendor and reason, the day on which its share of rejected rows changed most."""
    approved, files = zones(spark, data_dir), []
    for table in (*RAW_TABLES, *tables.MONTHLY_TRIP_RECORDS):
        rows = raw_rows(spark, data_dir, table, ("VendorID",))
        rows = rows.withColumn("day", _local_day(rows, time_zone)).withColumn(
            "vendor_id", F.col("VendorID").cast("bigint"))
        files.append(norm.normalize_trips(rows, approved, keep=("vendor_id", "day"))
                     .groupBy("vendor_id", "day", "reason_code").agg(F.count(F.lit(1)).alias("n")))
    counts = _union(files).groupBy("vendor_id", "day", "reason_code").agg(F.sum("n").alias("n"))
    return defects.change_days(_stored(spark, counts))


def source_hourly_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone statistics per raw file, straight from its accepted rows."""
    return stats.hourly_zone_stats(accepted_trips(spark, data_dir), group="source_sha256")


def _with_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    boroughs = small_dimension(zones(spark, data_dir).select(F.col("zone_id").alias("pickup_zone_id"), "borough"))
    return accepted_trips(spark, data_dir).join(boroughs, "pickup_zone_id", "left")


def borough_daily_totals(spark: SparkSession, data_dir: str, time_zone: str = config.SOURCE_TIME_ZONE) -> DataFrame:
    """Accepted trips per pickup borough and local calendar day of pickup."""
    trips = _with_borough(spark, data_dir)
    wall = _wall_time(F.col("pickup_at"), time_zone)
    return trips.groupBy("borough", F.to_date(wall).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("distance_milli_miles").alias("total_distance_milli_miles"),
        F.coalesce(F.sum("fare_cents"), F.lit(0).cast("bigint")).alias("total_fare_cents"),
        F.count("fare_cents").alias("fare_observed_count"),
        F.count_distinct("pickup_zone_id").alias("zone_count"))


def _duration_micros() -> Column:
    return F.unix_micros("dropoff_at") - F.unix_micros("pickup_at")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duration percentiles per pickup borough, in milliseconds to two places."""
    trips = _with_borough(spark, data_dir).select("borough", _duration_micros().alias("micros"))
    return exact_percentiles(trips, "borough", "micros", (0.50, 0.95, 0.99), scale=1000.0)


# Values are first ranked in coarse buckets of 2**20 units (about a second of microseconds).
_BUCKET_BITS = 20


def exact_percentiles(rows: DataFrame, group: str, value: str, quantiles: tuple[float, ...],
                      scale: float) -> DataFrame:
    """Per group: n, the value at index min(floor(n*p), n-1) of the ascending values, min, max, mean.

    Values are integers. Exact, in three aggregation steps that never hold a whole group in
    one task: rows are counted per distinct value (combined map-side); the counts are summed
    per coarse bucket of values and the buckets ranked per group by a running sum (a group
    has at most as many buckets as its value range spans, not as many as its rows); then
    only the buckets holding a wanted index are ranked value by value. Results are divided by
    ``scale`` and rounded half away from zero to two places.
    """
    from pyspark.sql import Window

    names = [f"p{int(round(q * 100))}" for q in quantiles]
    bucket = F.shiftright(F.col(value), _BUCKET_BITS)
    # The group key wrapped in a struct is never null, so a null group joins like any other.
    label = group
    rows = rows.select(F.struct(F.col(group).alias("g")).alias("_group"), F.col(value))
    group = "_group"
    counted = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", bucket)
    # Everything below derives from ``counted``, so the input is read and shuffled once.
    summary = counted.groupBy(group).agg(
        F.sum("_n").alias("samples"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.sum(F.col(value).cast("decimal(38,0)") * F.col("_n")).alias("_sum"))

    def running(order: str, partition: list[str], count: str) -> DataFrame:
        window = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
        return F.sum(count).over(window)

    buckets = counted.groupBy(group, "_bucket").agg(F.sum("_n").alias("_bn"))
    buckets = buckets.withColumn("_upto", running("_bucket", [group], "_bn")).withColumn(
        "_before", F.col("_upto") - F.col("_bn"))
    wanted = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(q).alias("q")) for n, q in zip(names, quantiles)])
    targets = summary.select(group, "samples", F.explode(wanted).alias("_w")).select(
        group, F.col("_w.name").alias("_name"),
        F.least(F.floor(F.col("samples") * F.col("_w.q")), F.col("samples") - 1).cast("bigint").alias("_target"))
    chosen = targets.join(buckets, group).filter(
        (F.col("_before") <= F.col("_target")) & (F.col("_target") < F.col("_upto"))).select(
        group, "_name", "_target", "_bucket", F.col("_before").alias("_bucket_before"))
    candidates = counted.join(chosen, [group, "_bucket"])
    ranked = candidates.withColumn("_upto", F.col("_bucket_before") + running(value, [group, "_name"], "_n")).withColumn(
        "_before", F.col("_upto") - F.col("_n"))
    picked = ranked.filter((F.col("_before") <= F.col("_target")) & (F.col("_target") < F.col("_upto")))
    chosen_values = picked.groupBy(group).pivot("_name", names).agg(F.first(value))
    result = summary.join(chosen_values, group, "left")

    def fixed(column):
        return F.round(F.col(column).cast("decimal(38,6)") / F.lit(scale), 2).cast("double")

    return result.select(
        F.col("_group.g").alias(label), "samples", *[fixed(name).alias(f"{name}_ms") for name in names],
        fixed("_min").alias("min_ms"), fixed("_max").alias("max_ms"),
        F.round(F.col("_sum") / F.col("samples") / F.lit(scale), 2).cast("double").alias("avg_ms"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 20000) -> DataFrame:
    """Approximate p50, p90 and p99 trip durations in seconds per pickup zone."""
    trips = accepted_trips(spark, data_dir).withColumn("seconds", _duration_micros() / F.lit(1_000_000.0))
    # The estimate takes the element at rank ceil(n x p), counted from 1; the summary wants the
    # next one when n x p is whole.
    estimate = F.percentile_approx("seconds", [p + 1e-9 for p in (0.5, 0.9, 0.99)], accuracy)
    return trips.groupBy("pickup_zone_id").agg(F.count(F.lit(1)).alias("trips"), estimate.alias("_p")).select(
        "pickup_zone_id", "trips", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"))


# Reference SQL of load_zone_lookup over the zone_lookup table, for tests.
APPROVED_ZONES_SQL = """
select cast(LocationID as integer) as zone_id, cast(Borough as varchar) as borough, cast(Zone as varchar) as zone,
       cast(service_zone as varchar) as service_zone
from zone_lookup
"""
