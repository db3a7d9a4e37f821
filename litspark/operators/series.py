"""Top-k leaderboards as they stood after every step of a growing history.

Input: per-key increments ``(key, step, n_inc[, detail])`` -- how many rows a
key gained at each step.  A key's running count changes only at the steps
where it gains rows, so the history is kept as change points (one row per key
and changing step) rather than as keys times steps.

To rank every step without expanding every key to every step, a lower bound
of each step's k-th largest count is taken from the final top-k keys: any k
keys' counts at a step bound the k-th largest from below.  A key can only be
in a step's top k when its count reaches that bound, and because bounds never
decrease, most change points drop out after one equi-join; the few that remain
are expanded over the steps they cover and ranked per step with a per-group
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litspark.operators.ranking import top_n_per_group


def change_points(increments: DataFrame, last_step: int, with_detail: bool) -> DataFrame:
    """``(key, step, until, n[, detail])``: running count from ``step`` up to ``until`` (inclusive)."""
    agg = [F.sum("n_inc").alias("n_inc")]
    if with_detail:
        agg.append(F.min("detail").alias("detail"))
    per_step = increments.groupBy("key", "step").agg(*agg)
    upto = Window.partitionBy("key").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("key").orderBy("step")
    out = (per_step.withColumn("n", F.sum("n_inc").over(upto).cast("long"))
           .withColumn("until", F.coalesce(F.lead("step").over(nxt) - 1, F.lit(last_step))))
    cols = ["key", "step", "until", "n"]
    if with_detail:
        out = out.withColumn("detail", F.min("detail").over(upto))
        cols.append("detail")
    return out.select(*cols)


def _expand(points: DataFrame) -> DataFrame:
    """One row per step a change point covers: ``(key, t, n, ...)``."""
    return points.withColumn("t", F.explode(F.sequence("step", "until")))


def running_top_k(increments: DataFrame, last_step: int, k: int, with_detail: bool = False) -> DataFrame:
    """``(t, rank, key, n[, detail])``: the top ``k`` keys by running count at every step ``t``.

    Order: count descending, then key ascending.  Steps before a key's first
    increment do not list it; a step lists fewer than ``k`` keys when fewer exist.
    """
    points = change_points(increments, last_step, with_detail)
    final = points.filter(F.col("until") == last_step)
    leaders = final.orderBy(F.desc("n"), F.asc("key")).limit(k).select("key")
    leader_counts = _expand(points.join(leaders, "key", "left_semi")).select("key", "t", "n")
    # k-th largest leader count per step; fewer than k leaders so far bound nothing (0).
    ranked_leaders = top_n_per_group(leader_counts, ["t"], [F.desc("n"), F.asc("key")], k, "_r")
    bound = (ranked_leaders.groupBy("t").agg(F.count(F.lit(1)).alias("_c"), F.min("n").alias("_m"))
             .select("t", F.when(F.col("_c") >= k, F.col("_m")).otherwise(F.lit(0)).alias("bound")))
    # A change point whose count is below the bound at its first step is below it throughout.
    alive = (points.join(bound.withColumnRenamed("t", "step"), "step", "left")
             .filter(F.col("n") >= F.coalesce("bound", F.lit(0))).drop("bound"))
    cands = (_expand(alive).join(bound, "t", "left")
             .filter(F.col("n") >= F.coalesce("bound", F.lit(0))).drop("bound", "step", "until"))
    return top_n_per_group(cands, ["t"], [F.desc("n"), F.asc("key")], k)
