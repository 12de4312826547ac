"""Since when rows of a feed have been rejected more, or less, than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gains this close are ties, of which the earliest day counts.
TIE = 1e-6


def _log_likelihood(k: Column, n: Column) -> Column:
    """Of k rejected rows among n, each rejected with probability k/n."""
    term = lambda part: F.when(part > 0, part * F.ln(part / n)).otherwise(F.lit(0.0))
    return term(k) + term(n - k)


def change_days(counts: DataFrame) -> DataFrame:
    """Per vendor and rejection reason, the day that best splits its rows into two shares of rejections.

    ``counts`` has vendor_id, day, reason_code (null for accepted rows) and n, the number of such rows,
    one row each. Rows without a vendor or day are left out, and so are vendors with a single day. Only
    days are put in order, so a vendor with most of all rows costs no more than another.
    """
    known = counts.filter("vendor_id is not null and day is not null")
    days = known.groupBy("vendor_id", "day").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.when(
            F.col("reason_code").isNotNull(), F.struct("reason_code", "n")))).alias("rejected"))
    reasons = known.filter("reason_code is not null").select("vendor_id", "reason_code").distinct()
    daily = days.join(reasons, "vendor_id").select(
        "vendor_id", "reason_code", "day", "n",
        F.coalesce(F.try_element_at("rejected", F.col("reason_code")), F.lit(0)).alias("k"))
    series = Window.partitionBy("vendor_id", "reason_code")
    earlier = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "vendor_id", "reason_code", "day", F.sum("n").over(earlier).alias("n0"), F.sum("k").over(earlier).alias("k0"),
        F.sum("n").over(series).alias("n_all"), F.sum("k").over(series).alias("k_all")).filter("n0 is not null")
    n1, k1 = F.col("n_all") - F.col("n0"), F.col("k_all") - F.col("k0")
    gain = (_log_likelihood(F.col("k0"), F.col("n0")) + _log_likelihood(k1, n1)
            - _log_likelihood(F.col("k_all"), F.col("n_all")))
    scored = splits.select("vendor_id", "reason_code", F.col("day").alias("change_day"),
                           (F.col("k0") / F.col("n0")).alias("share_before"), (k1 / n1).alias("share_after"),
                           gain.alias("gain"))
    best = scored.withColumn("largest", F.max("gain").over(series)).filter(F.col("gain") >= F.col("largest") - TIE)
    first = best.groupBy("vendor_id", "reason_code").agg(
        F.min(F.struct("change_day", "share_before", "share_after", "gain")).alias("s"))
    return first.select("vendor_id", "reason_code", "s.change_day", "s.share_before", "s.share_after",
                        F.round("s.gain", 6).alias("gain"))
