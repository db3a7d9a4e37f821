"""Approximate aggregates with bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a 1% target
  relative standard deviation;
* distinct counts over any span: one stored HyperLogLog sketch per group, merged as needed;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is at most ``count / accuracy``;
* heavy hitters: Spark's ``approx_top_k``, a frequent-items sketch with at most
  ``capacity`` counters, so the error is bounded by the sketch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
HEAVY_HITTER_CAPACITY = 10000
#: Two to this power registers per stored sketch: a standard error of 0.8%.
SKETCH_REGISTERS = 14


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """``(group, out)``: estimated distinct non-NULL ``value`` count per group."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(out)))


def distinct_sketches(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, sketch)``: a mergeable summary of the distinct non-NULL values of each group."""
    return (df.filter(F.col(value).isNotNull() & F.col(group).isNotNull())
            .groupBy(group).agg(F.hll_sketch_agg(value, SKETCH_REGISTERS).alias("sketch")))


def distinct_over_spans(sketches: DataFrame, group: str, first: str, last: str, out: str) -> DataFrame:
    """``(first, last, out)``: estimated distinct values over every span of groups, both ends included.

    From each first group on, sketches are merged one after the other, so a span costs one merge.
    """
    spans = sketches.select(F.col(group).alias(first)).join(
        sketches.withColumnRenamed(group, last), F.col(first) <= F.col(last))
    so_far = Window.partitionBy(first).orderBy(last).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(first, last, F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias(out))


def approx_quantiles_by(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """``(group, *probs)``: approximate quantiles (actual values) of ``value`` per group."""
    qs = F.percentile_approx(value, list(probs.values()), QUANTILE_ACCURACY)
    out = df.filter(F.col(value).isNotNull()).groupBy(group).agg(qs.alias("_q"))
    return out.select(group, *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(probs)])


def heavy_hitters(items: DataFrame, column: str, k: int, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``(column, approx_n)``: the ``k`` items with the largest estimated counts (non-NULL items)."""
    top = items.filter(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(capacity)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").cast("double").alias("approx_n"))
