"""Catalog views and pages: dataset status, keyset pages and offset pages.

Pages are per-request reports over small catalogs or one dataset's rows; they are planned as
top-k (``TakeOrderedAndProject``) or, per group, as a window limited to the first rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger import config


class PageRequestError(ValueError):
    """A page parameter is out of range."""


def check_limit(limit: int, low: int, high: int) -> int:
    if not isinstance(limit, int) or limit < low or limit > high:
        raise PageRequestError(f"limit must be between {low} and {high}")
    return limit


def dataset_status(datasets: DataFrame, runs: DataFrame) -> DataFrame:
    """Per dataset: whether any run COMPLETED, and the state of its latest run (created_at, id)."""
    per_dataset = runs.groupBy("dataset_id").agg(
        F.bool_or(F.col("state") == config.COMPLETED).alias("has_completed_run"),
        F.max_by("state", F.struct("created_at", "id")).alias("latest_run_state"))
    joined = datasets.select(F.col("id").alias("dataset_id")).join(per_dataset, "dataset_id", "left")
    return joined.select("dataset_id", F.coalesce("has_completed_run", F.lit(False)).alias("has_completed_run"),
                         "latest_run_state")


def keyset_page(rows: DataFrame, order: Sequence[str], limit: int, after: Sequence | None = None,
                partition: Sequence[str] = ()) -> DataFrame:
    """Rows strictly before ``after`` in descending ``order``, the first ``limit`` per partition.

    Adds ``position`` (from 1) and ``has_more`` (a further row follows). One extra row is
    fetched to decide ``has_more``.
    """
    key = F.struct(*[F.col(c) for c in order])
    if after is not None:
        bound = F.struct(*[F.lit(v) for v in after])
        rows = rows.filter(key < bound)
    return _first_rows(rows, [F.col(c).desc() for c in order], limit, partition)


def _top(rows: DataFrame, ordering: list[Column], count: int, partition: Sequence[str]) -> DataFrame:
    """The first ``count`` rows per partition with ``position`` from 1.

    Without a partition this is a distributed top-k (each task keeps its first rows, then one
    merge); per partition the row-number filter is planned as a window group limit, which also
    pre-limits every task before the shuffle.
    """
    if partition:
        window = Window.partitionBy(*partition).orderBy(*ordering)
        return rows.withColumn("position", F.row_number().over(window)).filter(F.col("position") <= count)
    top = rows.orderBy(*ordering).limit(count)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*ordering)))


def _first_rows(rows: DataFrame, ordering: list[Column], limit: int, partition: Sequence[str]) -> DataFrame:
    ranked = _top(rows, ordering, limit + 1, partition)
    seen = F.max("position").over(Window.partitionBy(*partition)) if partition else F.max("position").over(
        Window.partitionBy())
    return (ranked.withColumn("has_more", seen > limit).filter(F.col("position") <= limit)
            .withColumn("position", F.col("position").cast("int")))


def first_rows(rows: DataFrame, ordering: list[Column], limit: int, partition: Sequence[str] = ()) -> DataFrame:
    """The first ``limit`` rows per partition in ``ordering``, with ``position`` from 1."""
    return _top(rows, ordering, limit, partition).withColumn("position", F.col("position").cast("int"))


def dataset_overview(datasets: DataFrame, runs: DataFrame, hourly: DataFrame, rejections: DataFrame,
                     alerts: DataFrame) -> DataFrame:
    """Per registered dataset: its runs' status, its totals, and how many rejections and alerts are stored.

    The last three are stored tables. Each is summed per dataset first, so one of them never multiplies
    the figures of another.
    """
    totals = hourly.groupBy("dataset_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("trip_count", "total_distance_milli_miles", "total_fare_cents")],
        F.count_distinct("pickup_zone_id").alias("zone_count"))
    rows = datasets.select(F.col("id").alias("dataset_id"), "filename").join(dataset_status(datasets, runs), "dataset_id")
    for counted in (totals, *[table.groupBy("dataset_id").agg(F.count(F.lit(1)).alias(name))
                              for name, table in (("rejections", rejections), ("alerts", alerts))]):
        rows = rows.join(counted, "dataset_id", "left")
    figures = ("trip_count", "total_distance_milli_miles", "total_fare_cents", "zone_count", "rejections", "alerts")
    return rows.select("dataset_id", "filename", "has_completed_run", "latest_run_state",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])
