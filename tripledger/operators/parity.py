"""Comparison of two sets of stored tables, row for row, repeats counted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "table_name string, left_rows bigint, right_rows bigint, left_only bigint, right_only bigint"


def _differences(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: how many rows both sides have, and how many of each have no equal row on the other."""
    counted = lambda side, a, b: side.select("*", F.lit(a).alias("_left"), F.lit(b).alias("_right"))
    copies = counted(left, 1, 0).union(counted(right, 0, 1)).groupBy(*left.columns).agg(
        F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    total = lambda count: F.coalesce(F.sum(count), F.lit(0))
    surplus = F.col("_left") - F.col("_right")
    return copies.agg(total("_left").alias("left_rows"), total("_right").alias("right_rows"),
                      total(F.greatest(surplus, F.lit(0))).alias("left_only"),
                      total(F.greatest(-surplus, F.lit(0))).alias("right_only")).select(F.lit(name).alias("table_name"), "*")


def table_parity(spark: SparkSession, left: Mapping[str, DataFrame], right: Mapping[str, DataFrame],
                 ignore: Sequence[str] = ()) -> DataFrame:
    """Per table: row counts of both sides, rows of each side without an equal row on the other.

    Rows are compared on every column but ``ignore``, as multisets, so a row repeated on one side only
    counts as a difference. ``ok`` holds when the counts agree and both differences are empty. Each table
    is read once, and all tables are compared in one query.
    """
    compared = []
    for name in left:
        columns = [c for c in left[name].columns if c not in ignore]
        compared.append(_differences(name, left[name].select(*columns), right[name].select(*columns)))
    rows = reduce(DataFrame.unionByName, compared, spark.createDataFrame([], _SCHEMA))
    return rows.withColumn("ok", (F.col("left_rows") == F.col("right_rows")) & (F.col("left_only") == 0)
                           & (F.col("right_only") == 0))
