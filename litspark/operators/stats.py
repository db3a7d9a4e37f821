"""Exact order statistics computed from value histograms.

A median over a group is usually planned as a sort of the whole group in one
task.  Here each group's values are first counted per distinct value (a partial
aggregate), and the middle positions are found on that histogram, whose size is
bounded by the number of distinct values rather than by the group's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """``group + [out]``: the middle value, or the mean of the two middle values."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group)
    hist = (hist.withColumn("_cum", F.sum("_c").over(upto))
            .withColumn("_n", F.sum("_c").over(total)))
    # 1-based positions of the two middle values (the same position for an odd count).
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def covers(pos):
        return (F.col("_cum") - F.col("_c") < pos) & (pos <= F.col("_cum"))

    mids = hist.filter(covers(lo) | covers(hi))
    return mids.groupBy(*group).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2.0)
        .cast("double").alias(out))
