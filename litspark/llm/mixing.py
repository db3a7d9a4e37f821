"""Mixing sources to target weights by budgets that flow down a tree.

The tree has a level for each grouping column, say domain, language and source.  A node shares its
token budget among its children by weight.  A child cannot take more than its documents
give in ``max_epochs`` passes; what it leaves goes to its siblings first.  A node's own limit is
the sum over its leaves, so only what all siblings together cannot use moves to the level above.

Each leaf replays its documents in one seeded order, epoch after epoch, and takes the prefix that
fits its budget.  Orders are cut into slices by hash: running totals of whole slices settle
nearly all documents, and only one slice per leaf is summed row by row, so a source with a third
of all rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litspark.llm.tables import known_id, stored, whole_text

SLICES = 4096


def _share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``budget``: each parent's ``parent_budget`` filled into its children up to ``capacity``.

    Sorted by capacity over weight, the children that fill up come first; the others share the
    rest by weight.
    """
    family = Window.partitionBy(*parents)
    ratio = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    nodes = nodes.withColumn("ratio", ratio)
    upward = family.orderBy("ratio", "capacity", *[c for c in nodes.columns if c.startswith("level_")])
    full = F.col("capacity") * F.col("weight_left") <= F.col("weight") * (F.col("parent_budget") - F.col("used"))
    return (nodes
            .withColumn("used", F.coalesce(F.sum("capacity").over(upward.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("full", full & (F.col("weight") > 0))
            .withColumn("rest", F.col("parent_budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0))
                        .over(family))
            .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).when(F.col("open") > 0, F.greatest(
                F.lit(0.0), F.col("rest") * F.col("weight") / F.col("open"))).otherwise(0.0))
            .drop("ratio", "used", "weight_left", "full", "rest", "open"))


def _weight(column: str, weights: dict[str, float], parents: list[str]) -> Column:
    named = {name: weight for name, weight in weights.items() if name != "*"}
    out = F.lit(1.0)
    if "*" in weights:
        others = F.sum(F.when(F.col(column).isin(list(named)), 0).otherwise(1)).over(Window.partitionBy(*parents))
        out = F.lit(float(weights["*"])) / others
    for name, weight in named.items():
        out = F.when(F.col(column) == name, float(weight)).otherwise(out)
    return out


def plan_mix(docs: DataFrame, levels: list[tuple[str, dict[str, float]]], total_tokens: int | None = None,
             max_epochs: int = 4, id_col: str = "doc_id", text_col: str = "text", seed: int = 5) -> DataFrame:
    """``(id, level_0.., n_tokens, copies)``: how often each document appears in the mix.

    ``levels`` gives, from the root down, a SQL expression and the weights of its values; ``"*"`` is the
    weight that all others share evenly (without it each has 1), and null counts as the value ``"none"``.  Tokens are
    words.  ``total_tokens`` defaults to what the documents hold.  Documents without words take part
    in whole epochs only.  Rows that repeat an id each count.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = stored(docs.select(
        F.col(id_col).alias("_id"), *[F.coalesce(F.expr(c).cast("string"), F.lit("none")).alias(n)
                                      for n, (c, _) in zip(names, levels)],
        F.regexp_count(whole_text(text_col), F.lit(r"[^ \t-\r]+")).cast("long").alias("n_tokens"),
        order.alias("place"), F.pmod(F.shiftrightunsigned(order, 40), F.lit(SLICES)).cast("int").alias("slice")), "mix")
    slices = stored(rows.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("tokens")), "mix-slices")
    leaves = slices.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    capacity = F.sum(F.col("tokens") * F.lit(float(max_epochs))).alias("capacity")
    root = leaves.agg(capacity, F.sum("tokens").cast("double").alias("held"))
    wanted = F.lit(float(total_tokens)) if total_tokens is not None else F.col("held")
    parents = root.select(F.lit(0).alias("root"), F.least(wanted, F.col("capacity")).alias("parent_budget"))
    path = ["root"]
    for name, (_, weights) in zip(names, levels):
        keys = [*path[1:], name]
        nodes = (leaves.groupBy(*keys).agg(capacity).withColumn("root", F.lit(0))
                 .join(parents, path).withColumn("weight", _weight(name, weights, path)))
        path.append(name)
        parents = _share(nodes, path[:-1]).select(*path, F.col("budget").alias("parent_budget"))
    budgets = parents.join(leaves, names).select(
        *names, F.when(F.col("tokens") > 0, F.floor(F.col("parent_budget") / F.col("tokens") + 1e-9)).otherwise(0)
        .cast("int").alias("epochs"), "parent_budget", F.col("tokens").alias("leaf_tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")) - F.col("tokens")
    decided = (slices.withColumn("before", before).join(budgets, names)
               .withColumn("left", F.col("parent_budget") - F.col("epochs") * F.col("leaf_tokens") - F.col("before"))
               .select(*names, "slice", "epochs", "left",
                       ((F.col("left") > 0) & (F.col("left") < F.col("tokens"))).alias("cut"),
                       ((F.col("left") > 0) & (F.col("left") >= F.col("tokens"))).alias("whole")))
    rows = rows.join(stored(decided, "mix-decisions"), [*names, "slice"])
    result = [F.col("_id").alias(id_col), *names, "n_tokens"]
    running = F.sum("n_tokens").over(Window.partitionBy(*names, "slice").orderBy("place", "_id")
                                     .rowsBetween(Window.unboundedPreceding, 0))
    settled = rows.filter(~F.col("cut")).select(*result, (F.col("epochs") + F.col("whole").cast("int")).alias("copies"))
    edge = rows.filter("cut").withColumn("running", running).select(
        *result, (F.col("epochs") + (F.col("running") <= F.col("left")).cast("int")).alias("copies"))
    return settled.unionByName(edge)


def draw_mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of a mix, with all their columns; one chosen for several epochs is as many rows."""
    copies = plan.groupBy(known_id(id_col).alias("_key")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    return (docs.join(copies, known_id(id_col) == F.col("_key"))
            .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
