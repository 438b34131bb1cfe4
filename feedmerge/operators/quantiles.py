"""Exact per-group medians without holding a group in one task.

A quantile sketch (mergeable, built with partial aggregation) brackets the
two middle ranks of every group between two values lo and hi: the sketch's
rank error is at most n/accuracy, so asking it for the ranks a few errors
below and above the middle gives a bracket that is guaranteed to contain
them.  A second pass counts, per group, the values below lo and gathers the
distinct values inside [lo, hi] with their multiplicities; only those few
values per group (about 4n/accuracy of them) are ordered, and a running count
finds the values at the two middle ranks exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str, out: str = "median",
                 accuracy: int = ACCURACY) -> DataFrame:
    """``group_cols`` plus the exact median of the non-NULL ``value`` per group
    (the mean of the two middle values for an even count).  Groups without a
    value are absent."""
    keys = list(group_cols)
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    margin = 2.0 / accuracy
    bounds = values.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("v", F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin))),
                            accuracy).alias("b"),
        F.min("v").alias("lowest"), F.max("v").alias("highest"))
    bounds = bounds.select(*keys, "n",
                           F.when(F.lit(0.5 - margin) <= 0, F.col("lowest")).otherwise(F.col("b")[0]).alias("lo"),
                           F.when(F.lit(0.5 + margin) >= 1, F.col("highest")).otherwise(F.col("b")[1]).alias("hi"))
    tagged = values.join(bounds, keys)
    below = tagged.groupBy(*keys).agg(F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"),
                                      F.first("n").alias("n"))
    inside = tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))) \
        .groupBy(*keys, "v").agg(F.count("*").alias("copies"))
    order = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, keys).withColumn("upto", F.col("below") + F.sum("copies").over(order))
    ranked = ranked.withColumn("from", F.col("upto") - F.col("copies") + 1)
    lower_rank = F.floor((F.col("n") + 1) / 2)
    upper_rank = F.ceil((F.col("n") + 1) / 2)
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when((F.col("from") <= lower_rank) & (lower_rank <= F.col("upto")), F.col("v"))).alias("a"),
        F.min(F.when((F.col("from") <= upper_rank) & (upper_rank <= F.col("upto")), F.col("v"))).alias("b"))
    missed = F.raise_error(F.lit("the sketch's bracket misses the median")).cast("double")
    return picked.select(*keys, ((F.coalesce("a", missed) + F.coalesce("b", missed)) / 2).alias(out))
